WITH totals AS (
    SELECT reg_ans, Ano, Trimestre, coalesce(sum(ValorDespesas), 0)::DECIMAL(28, 2) AS ValorDespesas
    FROM claims_lines
    WHERE reg_ans IS NOT NULL AND Trimestre <= 4
    GROUP BY ALL
)
SELECT t.*, snapshot_date, CNPJ, RazaoSocial, Modalidade, UF
FROM totals t
LEFT JOIN editions e ON e.reg_ans = t.reg_ans AND snapshot_date <= last_day(make_date(Ano, Trimestre * 3, 1))
QUALIFY row_number() OVER (PARTITION BY t.reg_ans, Ano, Trimestre ORDER BY snapshot_date DESC, snapshot_row) = 1
