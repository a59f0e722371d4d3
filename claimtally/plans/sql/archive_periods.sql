SELECT folder_year, archive_name, Trimestre, Ano, count(*) AS n_lines,
       folder_year = max(folder_year) OVER ()
           AND row_number() OVER (PARTITION BY folder_year ORDER BY archive_name DESC) <= 3 AS latest
FROM typed_lines
GROUP BY folder_year, archive_name, Trimestre, Ano
