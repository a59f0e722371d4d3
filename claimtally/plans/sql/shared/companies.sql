-- The current registry with keys and validity.
SELECT registry_row, nullif(ltrim(trim(registro_operadora, ' '), '0'), '') AS reg_ans, r.cnpj AS tax_id_text,
       tax_key AS CNPJ, razao_social AS RazaoSocial, modalidade AS Modalidade, uf AS UF,
       coalesce(t.verdict, 'missing') AS verdict,
       coalesce(t.verdict = 'valid', false) AS is_valid,
       coalesce(t.verdict = 'valid' AND is_whole, false) AS valid_unpadded
FROM company_registry r LEFT JOIN tax_ids t ON t.text = r.cnpj
