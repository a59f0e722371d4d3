WITH descriptions AS (
    SELECT descricao, count(*) AS n_lines, count(DISTINCT reg_ans) AS n_companies,
           coalesce(sum(ValorDespesas), 0)::DECIMAL(28, 2) AS total
    FROM typed_lines
    WHERE NOT is_claim
    GROUP BY descricao
)
SELECT descricao,
       levenshtein(upper(regexp_replace(strip_accents(descricao), '[^A-Za-z0-9]', '', 'g')),
                   'DESPESASCOMEVENTOSSINISTROS')::INT AS distance,
       n_lines, n_companies, total
FROM descriptions
WHERE distance <= 2
