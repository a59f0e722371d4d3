WITH sums AS (
    SELECT CNPJ, RazaoSocial, Trimestre, Ano,
           coalesce(sum(ValorDespesas), 0)::DECIMAL(28, 2) AS total, nullif(count(ValorDespesas), 0) AS n
    FROM joined_lines
    SEMI JOIN (SELECT * FROM archive_periods WHERE latest) USING (folder_year, archive_name)
    WHERE is_valid AND RazaoSocial IS NOT NULL AND Trimestre IS NOT NULL
    GROUP BY ALL
), divided AS (
    SELECT *, (abs(total) * 100)::HUGEINT // n AS cents, (abs(total) * 100)::HUGEINT % n AS rest FROM sums
)
SELECT CNPJ, t.RazaoSocial, Trimestre, Ano, total AS ValorDespesas,
       ((sign(total) * (cents + (2 * rest + cents % 2 > n)::INT))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)
           AS MediaTrimestral,
       coalesce(RegistroANS, 'Registro sem match no cadastro') AS RegistroANS,
       coalesce(Modalidade, 'Registro sem match no cadastro') AS Modalidade,
       coalesce(UF, 'Registro sem match no cadastro') AS UF
FROM divided t LEFT JOIN first_registry_rows USING (CNPJ)
