SELECT row_number() OVER (ORDER BY CNPJ, RazaoSocial, Trimestre, Ano) AS record_no,
       concat_ws(';', CNPJ,
                 if(regexp_matches(RazaoSocial, '[;"\r\n]'),
                    '"' || replace(RazaoSocial, '"', '""') || '"', RazaoSocial),
                 Trimestre, Ano, replace(ValorDespesas::TEXT, '.', ','),
                 coalesce(replace(MediaTrimestral::TEXT, '.', ','), '')) AS record_text
FROM consolidate_expenses
