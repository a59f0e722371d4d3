WITH before_join AS (
    SELECT folder_year, archive_name, count(*) AS n_read, count(*) FILTER (is_claim) AS n_claims,
           count(*) FILTER (is_claim AND ValorDespesas IS NULL) AS n_null_amount,
           count(*) FILTER (is_claim AND (reg_ans IN (SELECT reg_ans FROM companies)) IS NOT TRUE) AS n_orphan
    FROM typed_lines
    GROUP BY ALL
), after_join AS (
    SELECT *, is_valid AND RazaoSocial IS NOT NULL AND Trimestre IS NOT NULL AS is_used FROM joined_lines
)
SELECT b.*, count(line_id) AS n_joined, count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_valid AND NOT is_used) AS n_ungrouped, count(*) FILTER (is_used) AS n_consolidated,
       coalesce(sum(ValorDespesas) FILTER (is_used), 0)::DECIMAL(28, 2) AS total
FROM before_join b LEFT JOIN after_join USING (folder_year, archive_name)
GROUP BY ALL
