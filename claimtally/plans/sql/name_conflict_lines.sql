SELECT * FROM expense_lines
WHERE CNPJ IN (SELECT CNPJ FROM expense_lines GROUP BY CNPJ HAVING count(DISTINCT RazaoSocial) > 1)
