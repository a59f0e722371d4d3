SELECT reg_ans, CNPJ, RazaoSocial, Modalidade, UF,
       min(snapshot_date) OVER registration AS first_listed, max(snapshot_date) OVER registration AS last_listed,
       count(DISTINCT snapshot_date) OVER registration AS n_editions
FROM editions
WINDOW registration AS (PARTITION BY reg_ans)
QUALIFY row_number() OVER (PARTITION BY reg_ans ORDER BY snapshot_date DESC, snapshot_row) = 1
