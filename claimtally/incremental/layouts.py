"""DDL schema fragments shared by the stored tables."""

COMPANY_QUARTER_DDL = "CNPJ string, RazaoSocial string, Trimestre int, Ano int"
COMPANY_RECORD_DDL = "CNPJ string, RazaoSocial string, Modalidade string, UF string"

# Store sums and counts instead of means so that partial aggregates can be merged exactly.
SUMS_DDL = "total decimal(28,2), n_amounts bigint, n_lines bigint"

FAILURE_DDL = "member_name string, status string, detail string"
