SELECT reg_ans, count(*) AS n_lines, coalesce(sum(ValorDespesas), 0)::DECIMAL(28, 2) AS total,
       (SELECT max(snapshot_date) FROM editions e WHERE e.reg_ans = l.reg_ans) AS last_listed
FROM claims_lines l ANTI JOIN companies USING (reg_ans)
GROUP BY reg_ans
