SELECT line_id, reg_ans, Trimestre, Ano, opening, closing, ValorDespesas FROM typed_lines WHERE is_claim
