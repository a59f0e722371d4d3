SELECT tax_id_text AS CNPJ, reg_ans AS REG_ANS, RazaoSocial, count(*) AS n_lines,
       coalesce(sum(ValorDespesas), 0)::DECIMAL(28, 2) AS held_total,
       min(filed_at)::DATE AS first_filed, max(filed_at)::DATE AS last_filed
FROM joined_lines
WHERE NOT is_valid
GROUP BY ALL
