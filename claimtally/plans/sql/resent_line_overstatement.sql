WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY folder_year, archive_name, registration_text, cd_conta,
                                              vl_saldo_inicial, vl_saldo_final) > 1 AS is_extra
    FROM typed_lines
    WHERE is_claim
)
SELECT reg_ans, Trimestre, Ano, count(*) FILTER (is_extra) AS n_extra,
       coalesce(sum(ValorDespesas) FILTER (is_extra), 0)::DECIMAL(28, 2) AS overstated,
       coalesce(sum(ValorDespesas), 0)::DECIMAL(28, 2) AS total
FROM marked
GROUP BY ALL
HAVING n_extra > 0
