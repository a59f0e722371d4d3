-- The key and verdict of every tax ID that holds a digit.
WITH texts AS (
    SELECT cnpj AS text FROM company_registry UNION SELECT cnpj FROM registry_snapshots
), keyed AS (
    SELECT text, regexp_replace(text, '[^0-9]', '', 'g') AS digits,
           if(length(digits) < 14, lpad(digits, 14, '0'), digits) AS tax_key
    FROM texts
    WHERE regexp_matches(text, '[0-9]')
), weighed AS (
    SELECT *, string_split(tax_key, '')::INT[] AS d,
           list_dot_product(d[1:12], [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INT % 11 AS r1,
           list_dot_product(d[1:13], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])::INT % 11 AS r2
    FROM keyed
)
SELECT text, tax_key, length(digits) = 14 AS is_whole,
       CASE WHEN length(tax_key) > 14 THEN 'too_long'
            WHEN list_min(d) = list_max(d) THEN 'same_digits'
            WHEN d[13] != if(r1 < 2, 0, 11 - r1) THEN 'first_check'
            WHEN d[14] != if(r2 < 2, 0, 11 - r2) THEN 'second_check'
            ELSE 'valid' END AS verdict
FROM weighed
