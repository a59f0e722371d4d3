"""Constants defined by the source file formats and by report consumers."""

# Description of the ledger account under which claims are booked.
CLAIMS_ACCOUNT = "Despesas com Eventos / Sinistros"

# Number of archives that a quarterly run covers.
ARCHIVES_PER_RUN = 3

# Source header aliases for each column, in priority order.
LEDGER_HEADERS = {
    "reg_ans": (
        "REGISTRO_OPERADORA",
        "REG_ANS",
        "CD_REGISTRO_ANS",
        "REGISTRO_ANS",
        "CD_REG_ANS",
    ),
    "descricao": ("DESCRICAO",),
    "vl_saldo_inicial": ("VL_SALDO_INICIAL",),
    "vl_saldo_final": ("VL_SALDO_FINAL",),
}
REGISTRY_HEADERS = {
    "registro_operadora": (
        "REG_ANS",
        "REGISTRO_ANS",
        "CD_REGISTRO_ANS",
        "REGISTRO_OPERADORA",
    ),
    "cnpj": ("CNPJ", "CD_CNPJ"),
    "razao_social": ("Razao_Social", "NM_RAZAO_SOCIAL"),
    "modalidade": ("Modalidade",),
    "uf": ("UF",),
}
# Legacy registry editions have an extra alias for the registration number and a different priority order.
LEGACY_REGISTRY_HEADERS = REGISTRY_HEADERS | {
    "registro_operadora": (
        "REGISTRO_OPERADORA",
        "RegistroANS",
        "REG_ANS",
        "REGISTRO_ANS",
        "CD_REGISTRO_ANS",
    ),
}

# Expected encodings of the source files.
LEDGER_ENCODING = "iso-8859-1"
REGISTRY_ENCODING = "utf-8"

# Publication timestamp of the 2025 totals.
PUBLICATION_CUTOFF = "2026-02-15 00:00:00"

# Labels used in the report output.
UNMATCHED_TEXT = "Registro sem match no cadastro"
CONFLICT_TAG = " [INCONSISTENTE]"

# Names of the six reports; {base} is chosen by the caller.
REPORT_BASE_NAME = "despesas"
CONSOLIDATED_REPORT = "{base}"
VOLATILITY_REPORT = "{base}_desvio_padrao"
INVALID_IDS_REPORT = "{base}_cnpjs_invalidos"
NAME_PAIRS_REPORT = "{base}_cnpjs_duplicados"
REGISTRY_CONFLICTS_REPORT = "{base}_operadoras_inconsistencias"
ENRICHED_REPORT = "dados_processados_com_operadoras"

# Composite keys for an archive, a company, a period and a row of the consolidated table.
ARCHIVE_KEY = ("folder_year", "archive_name")
COMPANY_KEY = ("CNPJ", "RazaoSocial")
PERIOD_KEY = ("Trimestre", "Ano")
COMPANY_QUARTER_KEY = (*COMPANY_KEY, *PERIOD_KEY)

# A ledger line's opening and closing balance.
BALANCE_COLUMNS = ("vl_saldo_inicial", "vl_saldo_final")

# Ledger columns for a line's account, company and amount. The dated variant adds those that determine its period.
CLAIM_COLUMNS = ("reg_ans", "descricao", *BALANCE_COLUMNS)
DATED_CLAIM_COLUMNS = (*ARCHIVE_KEY, *CLAIM_COLUMNS)

# Company attributes stored in the registry for each registration.
COMPANY_RECORD_COLUMNS = (*COMPANY_KEY, "Modalidade", "UF")
