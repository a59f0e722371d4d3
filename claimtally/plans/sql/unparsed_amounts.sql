WITH failed AS (
    SELECT 'vl_saldo_inicial' AS column_name, vl_saldo_inicial AS text, is_claim, line_id
    FROM typed_lines WHERE opening IS NULL
    UNION ALL
    SELECT 'vl_saldo_final', vl_saldo_final, is_claim, line_id FROM typed_lines WHERE closing IS NULL
)
SELECT column_name, regexp_replace(text, '[0-9]+', '9', 'g') AS shape, count(*) AS n_lines,
       count(*) FILTER (is_claim) AS n_claims, min(line_id) AS first_line_id
FROM failed
GROUP BY ALL
