WITH quartiles AS (
    SELECT reg_ans, count(*) AS n, list_sort(list(ValorDespesas))[ceil(count(*) / 4)::INT] AS q1,
           list_sort(list(ValorDespesas))[ceil(3 * count(*) / 4)::INT] AS q3
    FROM claims_lines
    WHERE ValorDespesas IS NOT NULL
    GROUP BY reg_ans
)
SELECT line_id, reg_ans, ValorDespesas, q1, q3, if(ValorDespesas < 0, 'negative', 'high') AS reason
FROM claims_lines JOIN quartiles USING (reg_ans)
WHERE ValorDespesas < 0 OR n >= 8 AND ValorDespesas > q3 + 3 * (q3::DECIMAL(28, 2) - q1)
