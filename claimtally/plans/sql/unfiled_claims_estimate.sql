WITH dated AS (
    SELECT *, make_date(Ano, 1, 1) + to_months(3 * Trimestre) AS quarter_end
    FROM typed_lines
    WHERE is_claim AND Trimestre BETWEEN 1 AND 4 AND ValorDespesas IS NOT NULL
), known AS (
    SELECT *, coalesce(epoch_us(filed_at) - epoch_us(quarter_end), 0) AS delay,
           epoch_us(TIMESTAMP '2026-02-15') - epoch_us(quarter_end) AS age
    FROM dated
    WHERE age > 0 AND (filed_at IS NULL OR filed_at < TIMESTAMP '2026-02-15')
), ages AS (
    SELECT Ano, Trimestre, age, lag(age) OVER (ORDER BY age DESC) AS previous_age,
           count(*) AS n_filed, sum(ValorDespesas)::DECIMAL(28, 2) AS filed_total
    FROM known
    GROUP BY Ano, Trimestre, age
), steps AS (
    SELECT q.*, count(*) FILTER (delay < q.previous_age) / nullif(count(*) FILTER (delay < q.age), 0) AS step
    FROM ages q LEFT JOIN known older ON older.age > q.age
    GROUP BY ALL
)
SELECT Ano, Trimestre, n_filed, filed_total, product(coalesce(step, 1)) OVER (ORDER BY age DESC) AS factor,
       n_filed * (factor - 1) AS unfiled_lines, filed_total * (factor - 1) AS unfiled_total
FROM steps
