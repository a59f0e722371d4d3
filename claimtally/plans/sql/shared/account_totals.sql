-- The consolidation of every account. The mean is rounded half-even in whole cents.
WITH sums AS (
    SELECT descricao, is_claim, CNPJ, RazaoSocial, Trimestre, Ano, count(*) AS n_lines,
           coalesce(sum(ValorDespesas), 0)::DECIMAL(28, 2) AS total, nullif(count(ValorDespesas), 0) AS n
    FROM typed_lines JOIN companies USING (reg_ans)
    WHERE descricao IS NOT NULL AND is_valid AND RazaoSocial IS NOT NULL AND Trimestre IS NOT NULL
    GROUP BY ALL
), divided AS (
    SELECT *, (abs(total) * 100)::HUGEINT // n AS cents, (abs(total) * 100)::HUGEINT % n AS rest FROM sums
)
SELECT descricao, is_claim, CNPJ, RazaoSocial, Trimestre, Ano, total AS ValorDespesas,
       ((sign(total) * (cents + (2 * rest + cents % 2 > n)::INT))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)
           AS MediaTrimestral,
       n_lines
FROM divided
