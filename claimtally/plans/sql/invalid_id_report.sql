SELECT DISTINCT tax_id_text AS CNPJ, reg_ans AS REG_ANS, RazaoSocial FROM joined_lines WHERE NOT is_valid
