SELECT * EXCLUDE (is_claim, n_lines) FROM account_totals
