"""Incrementally update the consolidated table when archives are re-downloaded or republished.

Each applied download's partial sums are stored and then subtracted when it is superseded, so earlier
archives are never reread.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimtally.conventions import ARCHIVE_KEY, CLAIMS_ACCOUNT, COMPANY_QUARTER_KEY
from claimtally.incremental.layouts import COMPANY_QUARTER_DDL, FAILURE_DDL, SUMS_DDL
from claimtally.operators import claims, consolidation
from claimtally.operators.downloads import get_current_catalog, recency
from claimtally.sinks.batches import BatchStore, Table
from claimtally.sources.ledgers import open_archives
from claimtally.workspace import materialize

TOTALS = Table(
    "totals",
    f"{COMPANY_QUARTER_DDL}, {SUMS_DDL}",
    key=COMPANY_QUARTER_KEY,
    deleted_when="n_lines = 0",
)
APPLIED_DOWNLOADS = Table(
    "applied_downloads",
    "url string, archive_id bigint, fetched_at timestamp_ntz",
    key=("url",),
)
CONTRIBUTIONS = Table(
    "contributions", f"archive_id bigint, {COMPANY_QUARTER_DDL}, {SUMS_DDL}"
)
QUARANTINE = Table("set_aside", f"archive_id bigint, url string, {FAILURE_DDL}")


def apply(
    store: BatchStore,
    downloads: DataFrame,
    companies: DataFrame,
    account: str = CLAIMS_ACCOUNT,
) -> bool:
    """Apply each URL's latest download if it is newer than the stored one, and return whether any were applied.

    An unreadable download is quarantined and contributes no rows, but still supersedes the previous one. Batches
    can be replayed or arrive out of order.
    """
    applied = store.read(APPLIED_DOWNLOADS).select("url", recency().alias("replaced"))
    candidates = get_current_catalog(downloads).join(applied, "url", "left")
    pending = materialize(
        candidates.filter(col("replaced").isNull() | (recency() > col("replaced")))
    )
    if pending.isEmpty():
        return False

    archives = downloads.select("archive_id", "zip_bytes").join(pending, "archive_id")
    extracted = open_archives(
        archives, ["archive_id", "url", *ARCHIVE_KEY], mentioning=account
    ).materialized()
    filings = claims.filings(
        claims.get_undated_claims(extracted.rows(), account), by=["archive_id"]
    )
    new_sums = materialize(
        consolidation.compute_quarterly_sums(filings, companies, by=["archive_id"])
    )

    old_sums = store.read(CONTRIBUTIONS).join(
        pending.select("replaced.archive_id"), "archive_id", "left_semi"
    )
    retractions = old_sums.withColumns(
        {name: -col(name) for name in ("total", "n_amounts", "n_lines")}
    )
    deltas = new_sums.unionByName(retractions).drop("archive_id")
    affected = store.read(TOTALS).join(
        deltas.select(*COMPANY_QUARTER_KEY).distinct(),
        [*COMPANY_QUARTER_KEY],
        "left_semi",
    )
    totals = consolidation.merge_partial_sums(affected.unionByName(deltas))
    return store.commit(
        store.next_label(),
        {
            TOTALS: totals,
            APPLIED_DOWNLOADS: pending,
            CONTRIBUTIONS: new_sums,
            QUARANTINE: extracted.failures(),
        },
    )


def read_current_totals(store: BatchStore) -> DataFrame:
    """Return the consolidated totals, based on the currently applied download of each URL."""
    return consolidation.with_total_and_mean(store.read(TOTALS)).select(
        *consolidation.CONSOLIDATED_COLUMNS
    )
