"""Data quality findings for a run's input, logged and written alongside the reports under ``_audit``."""

import logging

from pyspark.sql import DataFrame

from claimtally.operators import registry
from claimtally.sinks.reports import Report, publish
from claimtally.sources.ledgers import OpenedLedgers
from claimtally.workspace import run_concurrently

_log = logging.getLogger(__name__)


def _write(df: DataFrame, output_dir: str, name: str) -> str:
    return publish(df.sparkSession, f"{output_dir}/_audit", {name: Report(df)})[0]


def report_skipped_inputs(
    failures: DataFrame, output_dir: str, name: str, input_type: str
) -> None:
    """Write the skipped inputs to the audit report ``name``, and log a warning if there are any."""
    folder, n_failures = run_concurrently(
        failures.sparkSession,
        lambda: _write(failures.hint("rebalance"), output_dir, name),
        failures.count,
    )
    if n_failures:
        _log.warning(
            "%d %s could not be used; they are listed in %s",
            n_failures,
            input_type,
            folder,
        )


def report_failures(ledgers: OpenedLedgers, output_dir: str) -> None:
    """Report every dropped ledger and unreadable archive with its failure reason."""
    report_skipped_inputs(
        ledgers.failures(), output_dir, "failed_ledgers", "ledgers or archives"
    )


def report_conflict_counts(companies: DataFrame, output_dir: str) -> None:
    """Write and log how many tax IDs are duplicated in the registry and how many of those conflict."""
    summary = registry.summarize_conflicts(companies)
    _write(summary, output_dir, "registry_conflict_counts")
    n_duplicated, n_conflicting = summary.first()
    level = logging.WARNING if n_conflicting else logging.INFO
    _log.log(
        level,
        "%d tax IDs repeat in the registry, %d of them with conflicting records",
        n_duplicated,
        n_conflicting,
    )
