WITH moments AS (
    SELECT CNPJ, RazaoSocial, count(*) AS n_quarters,
           count(*) * sum(t * y) - sum(t) * sum(y) AS sty,
           count(*) * sum(t * t) - sum(t) * sum(t) AS stt,
           count(*) * sum(y * y) - sum(y) * sum(y) AS syy
    FROM (SELECT *, (Ano * 4 + Trimestre)::HUGEINT AS t, (ValorDespesas * 100)::HUGEINT AS y FROM consolidate_expenses)
    WHERE Trimestre <= 4
    GROUP BY ALL
    HAVING count(*) >= 3
), divided AS (
    SELECT *, abs(sty) // stt AS cents, abs(sty) % stt AS rest FROM moments
)
SELECT CNPJ, RazaoSocial, n_quarters,
       ((sign(sty) * (cents + (2 * rest + cents % 2 > stt)::INT))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS slope,
       round(sqrt((syy * stt - sty * sty)::DOUBLE / stt::DOUBLE / n_quarters / (n_quarters - 2)) / 100, 2)
           AS residual_sd
FROM divided
