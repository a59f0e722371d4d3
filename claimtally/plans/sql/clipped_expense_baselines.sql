WITH RECURSIVE passes AS (
    SELECT Modalidade, Ano, ValorDespesas AS total, 0 AS pass FROM enriched_expense_history WHERE ValorDespesas > 0
    UNION ALL
    SELECT Modalidade, Ano, total, pass + 1
    FROM (
        SELECT *, min(total) OVER peers < max(total) OVER peers
                      AND abs(ln(total) - avg(ln(total)) OVER peers) > 3 * stddev_samp(ln(total)) OVER peers AS is_far
        FROM passes
        WINDOW peers AS (PARTITION BY Modalidade, Ano)
    )
    QUALIFY NOT is_far AND bool_or(is_far) OVER (PARTITION BY Modalidade, Ano)
)
SELECT Modalidade, Ano, max(count(*)) OVER peers AS n_totals, count(*) AS n_kept, pass AS n_rounds,
       min(total) AS low, max(total) AS high, exp(avg(ln(total))) AS typical
FROM passes
GROUP BY Modalidade, Ano, pass
WINDOW peers AS (PARTITION BY Modalidade, Ano)
QUALIFY pass = max(pass) OVER peers
