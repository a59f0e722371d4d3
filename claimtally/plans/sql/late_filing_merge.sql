WITH sides AS (
    SELECT CNPJ, RazaoSocial, Trimestre, Ano, bool_and(is_late) AS only_late, bool_or(is_late) AS any_late,
           sum(coalesce(ValorDespesas, 0)) FILTER (NOT is_late)::DECIMAL(28, 2) AS published_total
    FROM (SELECT *, coalesce(filed_at >= TIMESTAMP '2026-02-15', false) AS is_late FROM joined_lines)
    GROUP BY ALL
)
SELECT t.*, published_total,
       CASE WHEN only_late THEN 'inserted' WHEN any_late THEN 'updated' ELSE 'kept' END AS merge_action
FROM consolidate_expenses t JOIN sides USING (CNPJ, RazaoSocial, Trimestre, Ano)
