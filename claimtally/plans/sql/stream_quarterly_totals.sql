SELECT * EXCLUDE (descricao, is_claim) FROM account_totals WHERE is_claim
