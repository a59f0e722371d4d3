SELECT CNPJ, RazaoSocial, round(stddev_samp(ValorDespesas), 2) AS DesvioPadrao FROM consolidate_expenses GROUP BY ALL
