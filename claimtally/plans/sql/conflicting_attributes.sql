SELECT CNPJ,
       concat_ws(', ', CASE WHEN count(DISTINCT reg_ans) > 1 THEN 'REGISTRO_OPERADORA' END,
                       CASE WHEN count(DISTINCT Modalidade) > 1 THEN 'Modalidade' END,
                       CASE WHEN count(DISTINCT UF) > 1 THEN 'UF' END) AS Colunas_Inconsistentes,
       count(*) AS Total_Registros
FROM companies
WHERE CNPJ IS NOT NULL
GROUP BY CNPJ
HAVING Colunas_Inconsistentes != ''
