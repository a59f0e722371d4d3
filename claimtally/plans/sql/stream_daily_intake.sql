SELECT filed_at::DATE AS filing_day, count(*) AS n_lines,
       count(*) FILTER (if(Trimestre <= 4, filed_at::DATE - last_day(make_date(Ano, Trimestre * 3, 1)) > 90, false))
           AS n_late,
       count(*) FILTER (is_claim) AS n_claims, count(*) FILTER (is_claim AND ValorDespesas IS NULL) AS n_null_amount,
       coalesce(sum(ValorDespesas) FILTER (is_claim), 0)::DECIMAL(28, 2) AS claims_total
FROM typed_lines
WHERE filed_at IS NOT NULL
GROUP BY ALL
