"""Idempotent jobs that incrementally update a table stored in ``output_dir``."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from claimtally.conventions import (
    DATED_CLAIM_COLUMNS,
    PUBLICATION_CUTOFF,
    REGISTRY_ENCODING,
)
from claimtally.incremental import (
    backfill,
    late_filings,
    legacy_registry,
    registry_refresh,
    republications,
)
from claimtally.operators import registry
from claimtally.plans.inputs import Inputs
from claimtally.sinks.audit import report_skipped_inputs
from claimtally.sinks.batches import BatchStore
from claimtally.sources.registry import registry_records
from claimtally.workspace import new_folder, short_lived_tables


def _open_store(spark: SparkSession, output_dir: str | None) -> BatchStore:
    return BatchStore(spark, output_dir or new_folder(spark, "tables"))


def resumable_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill expense lines from all archives into a table partitioned by period, and return a per-archive summary.

    The load stops after one archive to surface misconfiguration early, then resumes with the rest.
    """
    inputs = Inputs(spark, data_dir)
    store = _open_store(spark, output_dir)
    backfill.load(
        store, inputs.lines, inputs.companies, lines_per_batch=1, max_batches=1
    )
    reopened_store = BatchStore(spark, store.folder)
    backfill.load(reopened_store, inputs.lines, inputs.companies)
    return backfill.summarize_archives(reopened_store)


def late_filing_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = PUBLICATION_CUTOFF,
) -> DataFrame:
    """Publish the totals as of ``cutoff``, merge in late-arriving lines and show which rows changed."""
    inputs = Inputs(spark, data_dir)
    store = _open_store(spark, output_dir)
    late_filings.publish_and_merge(
        store,
        inputs.ledger("line_id", *DATED_CLAIM_COLUMNS, "filed_at"),
        inputs.companies,
        cutoff,
    )
    return late_filings.read_merged_totals(store)


def republished_archive_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert all downloads into a consolidated table in batches, keeping only the latest download per URL."""
    inputs = Inputs(spark, data_dir)
    store = _open_store(spark, output_dir)
    archives = inputs.table("quarter_archives")
    min_id, max_id = (
        archives.agg(F.min("archive_id"), F.max("archive_id")).fillna(0).first()
    )
    batch_bounds = [
        min_id + (max_id + 1 - min_id) * i // n_batches for i in range(n_batches + 1)
    ]
    for start, end in pairwise(batch_bounds):
        with short_lived_tables(spark):
            republications.apply(
                store,
                archives.filter(col("archive_id").between(start, end - 1)),
                inputs.companies,
            )
    return republications.read_current_totals(store)


def registry_refresh_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_encoding: str = REGISTRY_ENCODING,
) -> DataFrame:
    """Upsert the latest registry files into the stored company table, marking removed companies as retired.

    An empty store is first seeded from the current registry table.
    """
    inputs = Inputs(spark, data_dir)
    store = _open_store(spark, output_dir)
    incoming = registry.companies(
        registry_records(inputs.table("registry_files"), registry_encoding)
    )
    registry_refresh.merge(store, "initial", inputs.companies, "registry_row")
    registry_refresh.merge(
        store, store.next_label(), incoming, struct("file_id", "row_no")
    )
    return registry_refresh.read_merged_companies(store)


def import_legacy_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    legacy_encoding: str | None = None,
) -> DataFrame:
    """Load legacy registry snapshots (UTF-8 or Latin-1) into a stored table with validated tax IDs.

    The encoding is detected per file unless ``legacy_encoding`` overrides it. A malformed file is skipped and
    logged with the reason in ``_audit/set_aside``.
    """
    store = _open_store(spark, output_dir)
    legacy_registry.import_files(
        store, Inputs(spark, data_dir).table("legacy_registry_files"), legacy_encoding
    )
    report_skipped_inputs(
        store.read(legacy_registry.QUARANTINE),
        store.folder,
        "set_aside",
        "registry files",
    )
    return store.read(legacy_registry.EDITIONS)
