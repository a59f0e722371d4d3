SELECT Ano, Trimestre, count(DISTINCT CNPJ) AS n_tax_ids, coalesce(sum(ValorDespesas), 0)::DECIMAL(28, 2) AS total,
       count(DISTINCT CNPJ) FILTER (CNPJ LIKE '0%') AS n_zero_led,
       coalesce(sum(ValorDespesas) FILTER (CNPJ LIKE '0%'), 0)::DECIMAL(28, 2) AS zero_led_total,
       count(DISTINCT CNPJ) FILTER (NOT valid_unpadded) AS n_padded,
       coalesce(sum(ValorDespesas) FILTER (NOT valid_unpadded), 0)::DECIMAL(28, 2) AS padded_total
FROM joined_lines
WHERE is_valid
GROUP BY ALL
