SELECT folder_year, archive_name,
       row_number() OVER (PARTITION BY folder_year, archive_name ORDER BY line_id, registry_row)::INT AS place,
       line_id, registry_row, reg_ans, CNPJ, RazaoSocial, ValorDespesas, Trimestre, Ano
FROM joined_lines
QUALIFY place <= 10
