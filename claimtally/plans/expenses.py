"""Jobs that transform ledger lines into expense lines and totals."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimtally.conventions import (
    ARCHIVE_KEY,
    ARCHIVES_PER_RUN,
    CLAIMS_ACCOUNT,
    DATED_CLAIM_COLUMNS,
    PERIOD_KEY,
)
from claimtally.operators import claims, consolidation, downloads, periods
from claimtally.plans.inputs import Inputs
from claimtally.sources.ledgers import with_archive_name, open_archives, open_files
from claimtally.workspace import materialize


def claims_lines(
    spark: SparkSession, data_dir: str, account: str = CLAIMS_ACCOUNT
) -> DataFrame:
    """Return the claims account's lines with parsed balances and the expense (closing minus opening balance)."""
    lines = claims.claims_lines(Inputs(spark, data_dir).lines, account)
    return lines.select(
        "line_id", "reg_ans", *PERIOD_KEY, "opening", "closing", "ValorDespesas"
    )


def expense_lines(
    spark: SparkSession, data_dir: str, account: str = CLAIMS_ACCOUNT
) -> DataFrame:
    """Join claims lines to the registry on registration number, adding the tax ID and name of every matching row."""
    inputs = Inputs(spark, data_dir)
    return claims.expense_lines(inputs.lines, inputs.companies, account)


def archive_periods(
    spark: SparkSession, data_dir: str, n_archives: int = ARCHIVES_PER_RUN
) -> DataFrame:
    """Parse the quarter and year from each archive name and flag the archives a quarterly run would cover."""
    return periods.summarize_archives(
        Inputs(spark, data_dir).ledger(*ARCHIVE_KEY), n_archives
    )


def preview_per_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten expense lines of each archive, to preview the data before validation."""
    inputs = Inputs(spark, data_dir)
    return claims.get_first_expense_lines(inputs.lines, inputs.companies)


def consolidate_every_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and mean per company and quarter for every account description, not just claims."""
    inputs = Inputs(spark, data_dir)
    return consolidation.consolidate_by_account(
        inputs.ledger(*DATED_CLAIM_COLUMNS), inputs.companies
    )


def consolidate_all_deliveries(
    spark: SparkSession, data_dir: str, account: str = CLAIMS_ACCOUNT
) -> DataFrame:
    """Compute the total and mean per company and quarter across all three ledger sources.

    The sources are the ledger lines table, standalone files of any format and each archive's current download.
    Each source is pre-aggregated by registration number before the union.
    """
    inputs = Inputs(spark, data_dir)
    sources = (
        open_files(
            with_archive_name(inputs.table("ledger_files")),
            ARCHIVE_KEY,
            mentioning=account,
        ),
        open_archives(
            downloads.get_current_downloads(inputs.table("quarter_archives")),
            ARCHIVE_KEY,
            mentioning=account,
        ),
    )
    source_filings = [
        claims.get_claims_filings(source.rows(), account) for source in sources
    ]
    return consolidation.compute_quarterly_totals(
        reduce(DataFrame.unionByName, source_filings, inputs.filings), inputs.companies
    )


def enriched_expense_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report for all periods: totals and means enriched with registration, category and state.

    Fails if the enrichment changes the row count.
    """
    inputs = Inputs(spark, data_dir)
    totals = materialize(inputs.totals)
    return consolidation.require_same_row_count(
        totals, consolidation.enrich(totals, inputs.companies)
    )


def expense_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of each company's quarterly claims totals."""
    return consolidation.compute_volatility(Inputs(spark, data_dir).totals)


def invalid_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List companies whose claims are excluded from the totals because their tax ID is invalid."""
    inputs = Inputs(spark, data_dir)
    filers = claims.with_registration_key(
        claims.filter_by_account(inputs.ledger("reg_ans", "descricao"))
    )
    return consolidation.find_invalid_tax_id_filers(filers, inputs.companies)
