SELECT line_id, registry_row, reg_ans, CNPJ, Trimestre, Ano, ValorDespesas,
       CASE WHEN reg_ans IS NULL THEN 'no_registration' WHEN registry_row IS NULL THEN 'unregistered'
            WHEN NOT is_valid THEN 'invalid_tax_id' WHEN RazaoSocial IS NULL THEN 'no_name'
            WHEN Trimestre IS NULL THEN 'no_quarter' WHEN ValorDespesas IS NULL THEN 'no_amount' END AS reason
FROM claims_lines LEFT JOIN companies USING (reg_ans)
WHERE reason IS NOT NULL
