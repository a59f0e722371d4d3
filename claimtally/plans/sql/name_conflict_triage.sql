SELECT CNPJ, RazaoSocial1, RazaoSocial2,
       levenshtein(upper(regexp_replace(strip_accents(RazaoSocial1), '[^A-Za-z0-9]', '', 'g')),
                   upper(regexp_replace(strip_accents(RazaoSocial2), '[^A-Za-z0-9]', '', 'g')))::INT AS distance,
       CASE WHEN distance IS NULL THEN 'missing_name' WHEN distance = 0 THEN 'formatting'
            WHEN distance <= 2 THEN 'typo' ELSE 'different' END AS kind
FROM name_conflict_pairs
