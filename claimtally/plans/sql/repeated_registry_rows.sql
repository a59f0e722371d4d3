SELECT registry_row, CNPJ, row_number() OVER (PARTITION BY CNPJ ORDER BY registry_row)::INT AS record_no,
       count(*) OVER (PARTITION BY CNPJ) AS n_records, reg_ans AS RegistroANS, RazaoSocial, Modalidade, UF,
       row_number() OVER (PARTITION BY CNPJ, reg_ans, RazaoSocial, Modalidade, UF ORDER BY registry_row) > 1 AS is_copy
FROM companies
WHERE CNPJ IS NOT NULL
QUALIFY n_records > 1
