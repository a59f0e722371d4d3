SELECT left(CNPJ, 8) AS cnpj_root, Ano, Trimestre, count(DISTINCT CNPJ) AS n_tax_ids,
       sum(ValorDespesas)::DECIMAL(28, 2) AS total,
       first(CNPJ ORDER BY ValorDespesas DESC, CNPJ, RazaoSocial) AS lead_cnpj,
       first(RazaoSocial ORDER BY ValorDespesas DESC, CNPJ, RazaoSocial) AS lead_name
FROM consolidate_expenses
GROUP BY ALL
