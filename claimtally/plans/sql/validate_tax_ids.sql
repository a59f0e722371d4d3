SELECT registry_row, CNPJ, verdict, is_valid, valid_unpadded FROM companies
