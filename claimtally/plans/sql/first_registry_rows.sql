SELECT CNPJ, registry_row, reg_ans AS RegistroANS, RazaoSocial, Modalidade, UF
FROM companies
WHERE CNPJ IS NOT NULL
QUALIFY registry_row = min(registry_row) OVER (PARTITION BY CNPJ)
