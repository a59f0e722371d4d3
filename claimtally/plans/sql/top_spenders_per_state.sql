WITH spenders AS (
    SELECT Ano, Trimestre, UF, CNPJ, sum(ValorDespesas)::DECIMAL(28, 2) AS total
    FROM enriched_expense_history
    GROUP BY ALL
)
SELECT Ano, Trimestre, UF, row_number() OVER (market ORDER BY total DESC, CNPJ)::INT AS place, CNPJ, total,
       (sum(total) OVER market)::DECIMAL(28, 2) AS state_total,
       CASE WHEN state_total > 0 THEN total::DOUBLE / state_total::DOUBLE END AS share
FROM spenders
WINDOW market AS (PARTITION BY Ano, Trimestre, UF)
QUALIFY place <= 5
