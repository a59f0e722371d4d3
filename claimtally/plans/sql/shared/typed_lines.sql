-- Every ledger line with its registration key, period and amounts.
SELECT l.* EXCLUDE (reg_ans),
       l.reg_ans AS registration_text,
       nullif(ltrim(trim(l.reg_ans, ' '), '0'), '') AS reg_ans,
       nullif(try_cast(regexp_extract(archive_name, '([0-9])T([0-9]{4})', 1) AS INT), 0) AS Trimestre,
       coalesce(try_cast(regexp_extract(archive_name, '([0-9])T([0-9]{4})', 2) AS INT), folder_year) AS Ano,
       o.amount AS opening,
       c.amount AS closing,
       try_cast(c.amount::DECIMAL(28, 2) - o.amount AS DECIMAL(18, 2)) AS ValorDespesas,
       coalesce(descricao = 'Despesas com Eventos / Sinistros', false) AS is_claim
FROM ledger_lines l
LEFT JOIN amounts o ON o.text = l.vl_saldo_inicial
LEFT JOIN amounts c ON c.text = l.vl_saldo_final
