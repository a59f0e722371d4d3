SELECT line_id, registry_row, reg_ans, CNPJ, RazaoSocial, ValorDespesas, Trimestre, Ano FROM joined_lines
