SELECT line_id, Ano, Trimestre, row_number() OVER (stratum ORDER BY sha256('audit:' || line_id), line_id)::INT AS place,
       reg_ans, ValorDespesas, count(*) OVER stratum / least(count(*) OVER stratum, 100) AS weight
FROM claims_lines
WINDOW stratum AS (PARTITION BY Ano, Trimestre)
QUALIFY place <= 100
