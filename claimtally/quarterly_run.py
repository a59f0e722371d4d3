"""The quarterly pipeline, which builds the six reports from selected ZIP archives and a registry."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from claimtally.conventions import (
    ARCHIVE_KEY,
    ARCHIVES_PER_RUN,
    CLAIMS_ACCOUNT,
    LEDGER_ENCODING,
    REGISTRY_ENCODING,
)
from claimtally.errors import BrokenArchiveError, ConfigurationError
from claimtally.operators import claims, registry
from claimtally.sinks.audit import report_failures
from claimtally.sinks.report_set import build_all_reports
from claimtally.sources import folders
from claimtally.sources.ledgers import OpenedLedgers, open_archives
from claimtally.sources.registry import read_ordered_registry
from claimtally.workspace import materialize, run_concurrently


def publish_archive_reports(
    select_archives: Callable[[], DataFrame],
    registry_files: DataFrame,
    output_dir: str,
    account: str = CLAIMS_ACCOUNT,
    ledger_encoding: str = LEDGER_ENCODING,
    registry_encoding: str = REGISTRY_ENCODING,
) -> DataFrame:
    """Publish the six reports for the selected archives (``url``, ``folder_year``, ``archive_name``, ``zip_bytes``).

    An invalid archive member is skipped and listed under ``_audit``. A corrupt archive would leave a whole
    quarter out, so it fails the run before anything is published. Returns the enriched report.
    """

    @cache
    def load_ledgers() -> OpenedLedgers:
        ledgers = open_archives(
            select_archives(),
            ["url", *ARCHIVE_KEY],
            mentioning=account,
            encoding=ledger_encoding,
        )
        return ledgers.materialized()

    def validate_archives() -> None:
        if (
            bad_archive := load_ledgers()
            .outcomes()
            .filter("status = 'bad_archive'")
            .select("url", "problem")
            .first()
        ):
            raise BrokenArchiveError(
                f"{bad_archive.url} is no readable ZIP file: {bad_archive.problem}"
            )

    def read_filings() -> DataFrame:
        filings = claims.get_claims_filings(
            load_ledgers().rows(), account, claims.DOWNLOAD_ORDER
        )
        return run_concurrently(spark, validate_archives, lambda: materialize(filings))[
            1
        ]

    spark = registry_files.sparkSession
    reports = build_all_reports(
        spark,
        read_filings,
        lambda: registry.companies(
            read_ordered_registry(registry_files, registry_encoding)
        ),
    )
    run_concurrently(
        spark,
        lambda: reports.publish(output_dir),
        lambda: report_failures(load_ledgers(), output_dir),
    )
    return reports.main


def report_on_downloads(
    spark: SparkSession,
    archive_dir: str,
    registry_path: str,
    output_dir: str,
    account: str = CLAIMS_ACCOUNT,
    n_archives: int = ARCHIVES_PER_RUN,
    ledger_encoding: str = LEDGER_ENCODING,
    registry_encoding: str = REGISTRY_ENCODING,
) -> DataFrame:
    """Publish the six reports from a folder's latest ZIP files and a registry file, without intermediate tables."""
    archives = folders.read_latest_archives(spark, archive_dir, n_archives)
    registry_files = folders.read_binary_files(spark, registry_path)
    # A mistyped path must not overwrite valid reports with empty ones.
    if archives.isEmpty():
        raise ConfigurationError(f"there is no ZIP file below {archive_dir}")
    if registry_files.isEmpty():
        raise ConfigurationError(f"there is no registry file at {registry_path}")
    return publish_archive_reports(
        lambda: archives,
        registry_files,
        output_dir,
        account,
        ledger_encoding,
        registry_encoding,
    )
