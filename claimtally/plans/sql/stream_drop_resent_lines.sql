SELECT DISTINCT folder_year, archive_name, reg_ans, cd_conta, descricao, vl_saldo_inicial, vl_saldo_final
FROM ledger_lines
