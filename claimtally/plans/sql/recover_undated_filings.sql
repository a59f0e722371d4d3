WITH undated AS (
    SELECT * FROM typed_lines WHERE reg_ans IS NOT NULL AND (Trimestre IS NULL OR Trimestre > 4)
), matches AS (
    SELECT u.line_id, d.Ano, d.Trimestre + 1 AS Trimestre
    FROM undated u JOIN typed_lines d USING (reg_ans, cd_conta)
    WHERE d.Trimestre IN (1, 2, 3) AND d.closing = u.opening AND u.opening != 0
    UNION
    SELECT u.line_id, d.Ano, d.Trimestre - 1
    FROM undated u JOIN typed_lines d USING (reg_ans, cd_conta)
    WHERE d.Trimestre IN (2, 3, 4) AND d.opening = u.closing AND u.closing != 0
), best AS (
    SELECT folder_year, archive_name, reg_ans, m.Ano, m.Trimestre, count(*) AS n
    FROM matches m JOIN undated USING (line_id)
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY n = max(n) OVER (PARTITION BY folder_year, archive_name, reg_ans)
), filings AS (
    SELECT folder_year, archive_name, reg_ans, count(*) AS n_lines,
           coalesce(sum(ValorDespesas) FILTER (is_claim), 0)::DECIMAL(28, 2) AS claims_total
    FROM undated
    GROUP BY ALL
)
SELECT f.*, coalesce(max(n), 0) AS n_support,
       if(count(*) = 1, max(Ano), NULL) AS Ano, if(count(*) = 1, max(Trimestre), NULL) AS Trimestre
FROM filings f LEFT JOIN best USING (folder_year, archive_name, reg_ans)
GROUP BY ALL
