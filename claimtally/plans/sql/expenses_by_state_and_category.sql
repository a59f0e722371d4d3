WITH cells AS (
    SELECT Ano, Trimestre, ['state_category', 'state', 'category', 'all'][grouping(UF, Modalidade) + 1] AS breakdown,
           UF, Modalidade, count(DISTINCT CNPJ) AS n_companies, sum(ValorDespesas)::DECIMAL(28, 2) AS total
    FROM enriched_expense_history
    GROUP BY Ano, Trimestre, CUBE (UF, Modalidade)
), divided AS (
    SELECT *, (abs(total) * 100)::HUGEINT // n_companies AS cents, (abs(total) * 100)::HUGEINT % n_companies AS rest
    FROM cells
)
SELECT * EXCLUDE (cents, rest),
       ((sign(total) * (cents + (2 * rest + cents % 2 > n_companies)::INT))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
           AS mean_per_company
FROM divided
