WITH filed AS (
    SELECT DISTINCT reg_ans, Ano * 4 + Trimestre - 1 AS quarter FROM claims_lines WHERE Trimestre <= 4
), due AS (
    SELECT reg_ans, unnest(generate_series(min(quarter), (SELECT max(quarter) FROM filed))) AS quarter
    FROM filed SEMI JOIN companies USING (reg_ans)
    GROUP BY reg_ans
), absent AS (
    SELECT *, quarter - row_number() OVER (PARTITION BY reg_ans ORDER BY quarter) AS run
    FROM due ANTI JOIN filed USING (reg_ans, quarter)
)
SELECT reg_ans, (min(quarter) // 4)::INT AS from_year, (min(quarter) % 4 + 1)::INT AS from_quarter,
       count(*)::INT AS n_quarters, max(quarter) = (SELECT max(quarter) FROM filed) AS ongoing
FROM absent
GROUP BY reg_ans, run
