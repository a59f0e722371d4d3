WITH RECURSIVE holdings AS (
    SELECT reg_ans, CASE WHEN is_valid THEN CNPJ END AS tax_key FROM companies WHERE reg_ans IS NOT NULL
    UNION
    SELECT reg_ans, CASE WHEN is_valid THEN CNPJ END FROM editions
), reach AS (
    SELECT reg_ans, reg_ans AS other FROM holdings
    UNION
    SELECT reach.reg_ans, b.reg_ans
    FROM reach JOIN holdings a ON a.reg_ans = reach.other JOIN holdings b ON b.tax_key = a.tax_key
)
SELECT reach.reg_ans, min(other) AS cluster_id, count(DISTINCT other) AS n_registrations,
       count(DISTINCT tax_key) AS n_tax_ids
FROM reach JOIN holdings ON holdings.reg_ans = reach.other
GROUP BY ALL
