"""Publish quarterly totals and merge late-arriving ledger lines into them.

Each batch commits its line IDs atomically with its totals, so new lines are identified exactly,
regardless of arrival order or filing timestamps.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimtally.conventions import COMPANY_QUARTER_KEY
from claimtally.functions.money import TOTAL_TYPE
from claimtally.functions.periods import normalize_timestamp
from claimtally.incremental.layouts import COMPANY_QUARTER_DDL, SUMS_DDL
from claimtally.operators import claims, consolidation
from claimtally.sinks.batches import BatchStore, Table
from claimtally.workspace import materialize

TOTALS = Table(
    "totals",
    f"{COMPANY_QUARTER_DDL}, {SUMS_DDL}, published_total decimal(28,2), merge_action string",
    key=COMPANY_QUARTER_KEY,
)
MERGED_LINES = Table("absorbed_lines", "line_id bigint")


def _aggregate_claims(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    return consolidation.compute_quarterly_sums(
        claims.get_claims_filings(ledger), companies
    )


def publish(store: BatchStore, ledger: DataFrame, companies: DataFrame) -> bool:
    """Commit the ledger's totals as the published baseline. No-op if already published."""
    totals = _aggregate_claims(ledger, companies).withColumns(
        {"published_total": col("total"), "merge_action": lit("kept")}
    )
    return store.commit(
        "published", {TOTALS: totals, MERGED_LINES: claims.filter_by_account(ledger)}
    )


def merge(
    store: BatchStore, label: str, late_ledger: DataFrame, companies: DataFrame
) -> bool:
    """Merge a batch of late lines into the stored totals. Idempotent per ``label``.

    Only the late lines are read, and only the affected totals are written.
    """
    joined = (
        _aggregate_claims(late_ledger, companies)
        .alias("late")
        .join(store.read(TOTALS).alias("old"), [*COMPANY_QUARTER_KEY], "left")
    )
    upserts = joined.selectExpr(
        *COMPANY_QUARTER_KEY,
        f"cast(late.total + coalesce(old.total, 0) AS {TOTAL_TYPE}) AS total",
        "late.n_amounts + coalesce(old.n_amounts, 0) AS n_amounts",
        "late.n_lines + coalesce(old.n_lines, 0) AS n_lines",
        "published_total",
        "if(published_total IS NULL, 'inserted', 'updated') AS merge_action",
    )
    return store.commit(
        label, {TOTALS: upserts, MERGED_LINES: claims.filter_by_account(late_ledger)}
    )


def merge_new_lines(store: BatchStore, ledger: DataFrame, companies: DataFrame) -> bool:
    """Merge claims lines whose IDs are not yet in the store, and return whether there were any."""
    new_lines = materialize(
        claims.filter_by_account(ledger).join(
            store.read(MERGED_LINES), "line_id", "left_anti"
        )
    )
    return not new_lines.isEmpty() and merge(
        store, store.next_label(), new_lines, companies
    )


def publish_and_merge(
    store: BatchStore, ledger: DataFrame, companies: DataFrame, cutoff: str
) -> None:
    """Publish lines with a null or pre-cutoff filing time, unless already published, then merge the rest.

    Lines that arrive after publication are merged even if filed before the cutoff. The store records its first
    cutoff and rejects a different one.
    """
    cutoff_ts = normalize_timestamp(cutoff)
    store.require_setting("cutoff", cutoff_ts)
    is_late = col("filed_at") >= lit(cutoff_ts).cast("timestamp_ntz")
    if publish(store, ledger.filter(col("filed_at").isNull() | ~is_late), companies):
        merge(store, store.next_label(), ledger.filter(is_late), companies)
    else:
        merge_new_lines(store, ledger, companies)


def read_merged_totals(store: BatchStore) -> DataFrame:
    """Return the current totals with their published totals and merge actions."""
    totals = consolidation.with_total_and_mean(store.read(TOTALS))
    return totals.select(
        *consolidation.CONSOLIDATED_COLUMNS, "published_total", "merge_action"
    )
