WITH folded AS (
    SELECT CNPJ, upper(regexp_replace(strip_accents(RazaoSocial), '[^A-Za-z0-9]', '', 'g')) AS name
    FROM first_registry_rows
    WHERE name != ''
)
SELECT a.CNPJ AS CNPJ1, b.CNPJ AS CNPJ2, levenshtein(a.name, b.name)::INT AS distance
FROM folded a JOIN folded b ON a.CNPJ < b.CNPJ AND abs(length(a.name) - length(b.name)) <= 2
WHERE distance <= 2
