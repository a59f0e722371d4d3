"""Jobs that replay a table through a streaming job and return the table that it maintains.

The rows arrive in several batches and in no particular order. To stream from live files instead,
see :func:`claimtally.streaming.runner.start`.
"""

from pyspark.sql import DataFrame, SparkSession

from claimtally.plans.inputs import Inputs
from claimtally.sinks.batches import BatchStore
from claimtally.streaming import archives, ledger, registry
from claimtally.streaming.runner import StreamJob, replay
from claimtally.workspace import new_folder


def _run_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None, job: StreamJob
) -> BatchStore:
    return replay(spark, job, data_dir, output_dir or new_folder(spark, "stream"))


def stream_quarterly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update quarterly totals per company as ledger lines arrive."""
    job = ledger.build_quarterly_totals_job(Inputs(spark, data_dir).companies)
    return ledger.read_quarterly_totals(_run_replay(spark, data_dir, output_dir, job))


def stream_invalid_id_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the companies that file claims under an invalid tax ID, along with the excluded amounts."""
    job = ledger.build_invalid_id_alerts_job(Inputs(spark, data_dir).companies)
    return _run_replay(spark, data_dir, output_dir, job).read(ledger.ALERTS)


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate incoming ledger lines by filing day: volume, late filings, claims and unparseable amounts."""
    return _run_replay(
        spark, data_dir, output_dir, ledger.build_daily_intake_job()
    ).read(ledger.DAILY_INTAKE)


def stream_drop_resent_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ledger stream, dropping re-sent lines before they are stored."""
    return _run_replay(
        spark, data_dir, output_dir, ledger.build_deduplication_job()
    ).read(ledger.DISTINCT_LINES)


def stream_current_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest record for each company as registry snapshots arrive, possibly out of order."""
    return _run_replay(
        spark, data_dir, output_dir, registry.build_current_registry_job()
    ).read(registry.CURRENT_COMPANIES)


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest claims lines from newly downloaded archives exactly once, and summarize each ingested version."""
    return archives.summarize_ingested_versions(
        _run_replay(spark, data_dir, output_dir, archives.build_archive_ingest_job())
    )
