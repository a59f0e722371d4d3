SELECT folder_year, archive_name, count(line_id) AS n_rows, count(DISTINCT reg_ans) AS n_companies,
       coalesce(sum(ValorDespesas), 0)::DECIMAL(28, 2) AS total
FROM archive_periods LEFT JOIN joined_lines USING (folder_year, archive_name)
GROUP BY ALL
