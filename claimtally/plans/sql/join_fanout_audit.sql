WITH repeated AS (
    SELECT reg_ans, count(*) AS n_registry_rows, count(DISTINCT CNPJ) AS n_tax_ids
    FROM companies
    WHERE reg_ans IS NOT NULL
    GROUP BY reg_ans
    HAVING count(*) > 1
)
SELECT r.*, count(line_id) AS n_lines, count(line_id) * (n_registry_rows - 1) AS extra_lines,
       (coalesce(sum(ValorDespesas), 0) * (n_registry_rows - 1))::DECIMAL(28, 2) AS extra_amount
FROM repeated r LEFT JOIN claims_lines USING (reg_ans)
GROUP BY r.reg_ans, n_registry_rows, n_tax_ids
