"""Jobs that ingest source files and archives and report read failures."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.conventions import (
    ARCHIVE_KEY,
    CLAIMS_ACCOUNT,
    LEDGER_ENCODING,
    REGISTRY_ENCODING,
)
from claimtally.operators import claims, downloads, file_audit
from claimtally.plans.inputs import Inputs
from claimtally.sinks.audit import report_failures
from claimtally.sources.ledgers import (
    DELIMITED_SUFFIXES,
    WORKBOOK_SUFFIXES,
    with_archive_name,
    open_archives,
    open_files,
    filter_by_suffix,
)
from claimtally.sources.registry import registry_records
from claimtally.sources.reports import summary_rows
from claimtally.sources.tables import read_table
from claimtally.workspace import new_folder


def read_delimited_ledgers(
    spark: SparkSession, data_dir: str, ledger_encoding: str = LEDGER_ENCODING
) -> DataFrame:
    """Read all CSV and TXT ledgers into one DataFrame of raw strings, regardless of header layout."""
    files = filter_by_suffix(
        read_table(spark, data_dir, "ledger_files"), DELIMITED_SUFFIXES
    )
    return open_files(files, encoding=ledger_encoding).rows()


def read_workbook_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every XLSX ledger into one DataFrame of raw strings."""
    return open_files(
        filter_by_suffix(read_table(spark, data_dir, "ledger_files"), WORKBOOK_SUFFIXES)
    ).rows()


def read_archive_ledgers(
    spark: SparkSession, data_dir: str, ledger_encoding: str = LEDGER_ENCODING
) -> DataFrame:
    """Read the ledger records in all downloaded archives, with their source archive and member."""
    return open_archives(
        read_table(spark, data_dir, "quarter_archives"), encoding=ledger_encoding
    ).rows()


def read_registry_files(
    spark: SparkSession, data_dir: str, registry_encoding: str = REGISTRY_ENCODING
) -> DataFrame:
    """Read the registry CSV files into one DataFrame, preserving file order, accents and leading zeros.

    If a file is unreadable or lacks a column, the job fails with an error that names it.
    """
    return registry_records(
        read_table(spark, data_dir, "registry_files"), registry_encoding
    )


def read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse externally supplied CSV summaries with decimal commas into typed rows."""
    return summary_rows(read_table(spark, data_dir, "report_files"))


def ledger_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status of each ledger file, including the reason for any failure."""
    statuses = open_files(
        read_table(spark, data_dir, "ledger_files"), with_records=False
    ).outcomes()
    return statuses.select("file_id", "file_format", "status", "missing", "n_rows")


def archive_member_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status of each archive member, plus a row for each download that isn't a readable ZIP file."""
    statuses = open_archives(
        read_table(spark, data_dir, "quarter_archives"), with_records=False
    ).outcomes()
    return statuses.select("archive_id", "member_name", "status", "n_bytes", "n_rows")


def expense_lines_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    ledger_encoding: str = LEDGER_ENCODING,
) -> DataFrame:
    """Build company expense lines from standalone CSV, TXT and XLSX ledgers, parsing the period from each file name.

    A malformed file is skipped entirely and logged in ``_audit/failed_ledgers``.
    """
    inputs = Inputs(spark, data_dir)
    files = with_archive_name(inputs.table("ledger_files"))
    companies = inputs.companies
    ledgers = open_files(
        files, ["file_id", *ARCHIVE_KEY], mentioning=account, encoding=ledger_encoding
    ).materialized()
    report_failures(ledgers, output_dir or new_folder(spark, "ingestion"))
    return claims.expense_lines(
        ledgers.rows(), companies, account, ["file_id", "row_no"]
    )


def expense_lines_from_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    ledger_encoding: str = LEDGER_ENCODING,
) -> DataFrame:
    """Build company expense lines from the current download of each archive.

    Malformed members and unreadable archives are logged in ``_audit/failed_ledgers``.
    """
    inputs = Inputs(spark, data_dir)
    archives = inputs.table("quarter_archives")
    companies = inputs.companies
    current_downloads = downloads.get_current_downloads(archives)
    lineage_cols = ["archive_id", *ARCHIVE_KEY]
    ledgers = open_archives(
        current_downloads, lineage_cols, mentioning=account, encoding=ledger_encoding
    ).materialized()
    report_failures(ledgers, output_dir or new_folder(spark, "ingestion"))
    return claims.expense_lines(
        ledgers.rows(), companies, account, ["archive_id", "member_name", "row_no"]
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the header layouts of ledger files and the registration column each resolves to."""
    return file_audit.summarize_header_layouts(
        read_table(spark, data_dir, "ledger_files")
    )


def registration_column_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest header aliases: columns containing known registration numbers in files with no recognized one."""
    inputs = Inputs(spark, data_dir)
    return file_audit.find_registration_column_candidates(
        inputs.table("ledger_files"), inputs.companies
    )


def ledger_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding of each text ledger, to find those that are garbled when decoded as Latin-1."""
    return file_audit.detect_encodings(read_table(spark, data_dir, "ledger_files"))
