-- Claims lines paired with every matching registry row, with all columns of both.
SELECT * FROM typed_lines JOIN companies USING (reg_ans) WHERE is_claim
