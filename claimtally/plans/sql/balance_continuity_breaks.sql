WITH last_lines AS (
    SELECT * FROM typed_lines
    WHERE Trimestre <= 4
    QUALIFY line_id = max(line_id) OVER (PARTITION BY reg_ans, cd_conta, Ano, Trimestre)
)
SELECT reg_ans, cd_conta, Ano, b.Trimestre, b.line_id, b.opening, a.closing AS previous_closing,
       (b.opening::DECIMAL(28, 2) - a.closing)::DECIMAL(28, 2) AS gap
FROM last_lines a JOIN last_lines b USING (reg_ans, cd_conta, Ano)
WHERE b.Trimestre = a.Trimestre + 1 AND b.opening != a.closing
