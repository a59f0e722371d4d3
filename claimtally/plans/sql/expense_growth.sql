WITH series AS (
    SELECT *, Ano * 4 + Trimestre AS quarter FROM consolidate_expenses WHERE Trimestre <= 4
), compared AS (
    SELECT CNPJ, RazaoSocial, a.Trimestre, a.Ano, a.ValorDespesas,
           max(b.ValorDespesas) FILTER (a.quarter - b.quarter = 1) AS previous_total,
           max(b.ValorDespesas) FILTER (a.quarter - b.quarter = 4) AS year_ago_total,
           sum(b.ValorDespesas) FILTER (a.quarter - b.quarter BETWEEN 0 AND 3)::DECIMAL(28, 2) AS trailing_total,
           count(*) FILTER (a.quarter - b.quarter BETWEEN 0 AND 3)::INT AS n_trailing
    FROM series a JOIN series b USING (CNPJ, RazaoSocial)
    GROUP BY ALL
)
SELECT * EXCLUDE (trailing_total, n_trailing),
       (ValorDespesas - previous_total)::DOUBLE / nullif(abs(previous_total), 0)::DOUBLE AS quarter_growth,
       (ValorDespesas - year_ago_total)::DOUBLE / nullif(abs(year_ago_total), 0)::DOUBLE AS year_growth,
       trailing_total, n_trailing
FROM compared
