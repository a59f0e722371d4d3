-- The amount that each balance text stands for, rounded half-even in whole numbers.
WITH texts AS (
    SELECT vl_saldo_inicial AS text FROM ledger_lines UNION SELECT vl_saldo_final FROM ledger_lines
), numbers AS (
    SELECT text, try_cast(replace(trim(text, ' '), ',', '.') AS DECIMAL(36, 19)) * 100 AS exact_cents
    FROM texts
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
), split AS (
    SELECT text, floor(exact_cents)::HUGEINT AS cents, exact_cents - floor(exact_cents)::DECIMAL(19, 0) AS rest
    FROM numbers
)
SELECT text,
       try_cast((cents + (rest > 0.5 OR rest = 0.5 AND cents % 2 != 0)::INT)::DECIMAL(30, 0) * 0.01 AS DECIMAL(18, 2))
           AS amount
FROM split
