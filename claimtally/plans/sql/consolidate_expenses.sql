SELECT * EXCLUDE (descricao, is_claim, n_lines) FROM account_totals WHERE is_claim
