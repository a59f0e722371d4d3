-- The registry's earlier editions, without rows that lack a registration key.
SELECT snapshot_row, snapshot_date, ltrim(trim(registro_operadora, ' '), '0') AS reg_ans,
       tax_key AS CNPJ, razao_social AS RazaoSocial, modalidade AS Modalidade, uf AS UF,
       coalesce(verdict = 'valid', false) AS is_valid
FROM registry_snapshots r LEFT JOIN tax_ids t ON t.text = r.cnpj
WHERE ltrim(trim(registro_operadora, ' '), '0') != ''
