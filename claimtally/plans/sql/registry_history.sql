WITH calendar AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS edition
    FROM registry_snapshots
    GROUP BY snapshot_date
), listed AS (
    SELECT * FROM editions JOIN calendar USING (snapshot_date)
    QUALIFY row_number() OVER (PARTITION BY reg_ans, edition ORDER BY snapshot_row) = 1
), islands AS (
    SELECT *, edition - row_number() OVER (PARTITION BY reg_ans, CNPJ, RazaoSocial, Modalidade, UF ORDER BY edition)
                  AS island
    FROM listed
), runs AS (
    SELECT reg_ans, CNPJ, RazaoSocial, Modalidade, UF, island, min(snapshot_date) AS valid_from,
           max(edition) + 1 AS edition
    FROM islands
    GROUP BY ALL
)
SELECT reg_ans, row_number() OVER (PARTITION BY reg_ans ORDER BY valid_from)::INT AS version_no, valid_from,
       snapshot_date AS valid_to, CNPJ, RazaoSocial, Modalidade, UF
FROM runs LEFT JOIN calendar USING (edition)
