"""Data quality jobs that report dropped, duplicated and suspicious records in the consolidation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimtally.conventions import (
    ARCHIVE_KEY,
    BALANCE_COLUMNS,
    CLAIM_COLUMNS,
    DATED_CLAIM_COLUMNS,
)
from claimtally.operators import claims, dating, ledger_audit, names, reconciliation
from claimtally.plans.inputs import Inputs
from claimtally.sinks.batches import BatchStore, Table
from claimtally.workspace import new_folder

VALIDATED_LINES = Table(
    "lines",
    """line_id bigint, registry_row bigint, reg_ans string, CNPJ string, RazaoSocial string, Trimestre int, Ano int,
       ValorDespesas decimal(18,2), reason string, table string""",
    partition_by=("table",),
    rebuilt=True,
)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, fanned-out and dropped rows at each consolidation stage, per archive."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.compute_stage_counts(
        inputs.ledger(*DATED_CLAIM_COLUMNS), inputs.companies
    )


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split claims lines into those included in the totals and those rejected, and return the rejected lines.

    Writes a new version of the ``judged/lines`` table in a single pass, with the partitions ``table=accepted`` and
    ``table=quarantine``. Each rejected line includes its rejection reason.
    """
    inputs = Inputs(spark, data_dir)
    store = BatchStore(spark, f"{output_dir or new_folder(spark, 'tables')}/judged")
    validated = reconciliation.validate_lines(inputs.lines, inputs.companies)
    routed = validated.withColumn(
        "table", when(col("reason").isNull(), "accepted").otherwise("quarantine")
    )
    store.commit(store.next_label(), {VALIDATED_LINES: routed})
    return (
        store.read(VALIDATED_LINES)
        .filter(col("table") == "quarantine")
        .drop("table", "RazaoSocial")
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the extra lines and amounts that duplicate registration numbers produce in the registry join."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.compute_join_fanout(
        claims.get_undated_claims(inputs.ledger(*CLAIM_COLUMNS)), inputs.companies
    )


def orphan_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations missing from the current registry, whose claims are dropped, and when they were last listed."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_orphan_registrations(
        claims.get_undated_claims(inputs.ledger(*CLAIM_COLUMNS)),
        inputs.companies,
        inputs.editions,
    )


def leading_zero_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the valid companies and claims lost per quarter if tax IDs are read as numbers or left unpadded."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.leading_zero_impact(inputs.filings, inputs.companies)


def name_conflict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of distinct legal names that file claims under the same tax ID."""
    inputs = Inputs(spark, data_dir)
    filings = claims.get_claims_filings(inputs.lines, order=claims.TABLE_ORDER)
    return names.find_conflict_pairs(
        filings, names.find_conflict_candidates(inputs.companies)
    )


def name_conflict_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify conflicting name pairs as formatting differences, typos or different names."""
    return names.classify_name_pairs(name_conflict_pairs(spark, data_dir))


def name_conflict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all expense lines of tax IDs that appear under multiple names, for manual review."""
    inputs = Inputs(spark, data_dir)
    return names.find_conflict_lines(inputs.lines, inputs.companies)


def account_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspellings of the claims description and the amounts the exact-match filter drops as a result."""
    return ledger_audit.find_account_near_misses(
        Inputs(spark, data_dir).ledger(*CLAIM_COLUMNS)
    )


def unparsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unparseable balances by pattern, to show which number formats cause amounts to be dropped."""
    return ledger_audit.unparsed_amounts(
        Inputs(spark, data_dir).ledger("line_id", "descricao", *BALANCE_COLUMNS)
    )


def implausible_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims lines that are negative or high outliers for their company. They remain in the totals."""
    return ledger_audit.find_outlier_lines(
        claims.get_undated_claims(
            Inputs(spark, data_dir).ledger("line_id", *CLAIM_COLUMNS)
        )
    )


def resent_line_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much duplicate claims lines overstate each company's quarterly total."""
    return ledger_audit.compute_duplicate_overstatement(
        Inputs(spark, data_dir).ledger(*DATED_CLAIM_COLUMNS, "cd_conta")
    )


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose opening balance differs from the previous closing balance, which distorts the expense."""
    columns = ("line_id", *ARCHIVE_KEY, "reg_ans", "cd_conta", *BALANCE_COLUMNS)
    return ledger_audit.find_continuity_breaks(Inputs(spark, data_dir).ledger(*columns))


def missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of quarters in which a registered company filed no claims. These gaps distort its volatility."""
    inputs = Inputs(spark, data_dir)
    return ledger_audit.find_missing_quarters(
        inputs.ledger(*ARCHIVE_KEY, "reg_ans", "descricao"), inputs.companies
    )


def recover_undated_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the quarter of filings whose archive name has no valid one, and report the affected claims."""
    return dating.infer_filing_quarters(
        Inputs(spark, data_dir).ledger(*DATED_CLAIM_COLUMNS, "cd_conta")
    )
