"""Handle repeated archive downloads: select the latest, find catalog gaps and detect restatements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, struct, when

from claimtally.conventions import ARCHIVE_KEY, CLAIMS_ACCOUNT
from claimtally.functions.money import money_sum
from claimtally.operators import claims
from claimtally.operators.ranking import last_per_key, with_group_row_number
from claimtally.sources.blocks import is_readable_zip
from claimtally.sources.ledgers import open_archives
from claimtally.workspace import materialize

_DOWNLOAD_ORDER = ("fetched_at", "archive_id")


def recency() -> Column:
    """Return the sort key for a URL's downloads; the latest download has the highest value."""
    return struct(*_DOWNLOAD_ORDER)


def get_current_catalog(downloads: DataFrame) -> DataFrame:
    """Return the metadata of each URL's latest download, without reading ``zip_bytes``."""
    return last_per_key(downloads.drop("zip_bytes"), ["url"], recency())


def with_zip_bytes(catalog: DataFrame, downloads: DataFrame) -> DataFrame:
    """Join ``zip_bytes`` onto catalog rows.

    The catalog is materialized first, so Spark knows its actual size and, if it is small, avoids shuffling the bytes.
    If it has the downloads' ``folder_year`` and ``archive_name``, other years and names are pruned from the scan.
    Building that filter collects one row per year to the driver.
    """
    catalog = materialize(catalog)
    if set(ARCHIVE_KEY) <= set(catalog.columns):
        name_ranges = (
            catalog.groupBy("folder_year")
            .agg(F.min("archive_name"), F.max("archive_name"))
            .collect()
        )
        years, min_names, max_names = (
            zip(*name_ranges) if name_ranges else ([], [""], [""])
        )
        downloads = downloads.filter(col("folder_year").isin(*years))
        downloads = downloads.filter(
            col("archive_name").between(min(min_names), max(max_names))
        )
    return downloads.select("archive_id", "zip_bytes").join(catalog, "archive_id")


def get_current_downloads(downloads: DataFrame) -> DataFrame:
    """Each url's current download with its bytes. Older ones never count, even if this one is unreadable."""
    return with_zip_bytes(get_current_catalog(downloads), downloads)


def find_catalog_gaps(listed_archives: DataFrame, downloads: DataFrame) -> DataFrame:
    """Reconcile listed archives with the downloads by ``url``."""
    checked_downloads = downloads.select(
        "url", *_DOWNLOAD_ORDER, is_readable_zip("zip_bytes").alias("readable")
    )
    combined = checked_downloads.unionByName(listed_archives, allowMissingColumns=True)
    url_summary = combined.groupBy(col("url").alias("archive_url")).agg(
        bool_or(col("archive_id").isNull()).alias("listed"),
        count("archive_id").alias("n_downloads"),
        F.max(struct(*_DOWNLOAD_ORDER, "readable")).alias("current"),
    )
    status = (
        when(col("n_downloads") == 0, "not_downloaded")
        .when(~col("current.readable"), "broken")
        .when(~col("listed"), "not_listed")
        .otherwise("ok")
    )
    current_id = col("current.archive_id").alias("current_archive_id")
    return url_summary.select(
        "archive_url", "listed", "n_downloads", current_id, status.alias("status")
    )


def _pair_consecutive_downloads(downloads: DataFrame) -> DataFrame:
    """Return ``url``, ``archive_id`` and ``previous_archive_id`` for every download after a URL's first."""
    numbered = with_group_row_number(
        downloads.select("url", *_DOWNLOAD_ORDER),
        ["url"],
        _DOWNLOAD_ORDER,
        "no",
        "n_downloads",
    )
    previous = numbered.selectExpr(
        "url", "no + 1 AS no", "archive_id AS previous_archive_id"
    )
    return numbered.join(previous, ["url", "no"]).select(
        "url", "archive_id", "previous_archive_id"
    )


def find_restatements(downloads: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Find registrations whose claims total was added, withdrawn or restated between consecutive downloads of a URL.

    Archives downloaded only once are skipped, and every other download is read once.
    """
    download_pairs = materialize(_pair_consecutive_downloads(downloads))
    pair_members = download_pairs.select(
        struct("*").alias("step"),
        explode(array("archive_id", "previous_archive_id")).alias("archive_id"),
    )
    archives = with_zip_bytes(pair_members.select("archive_id").distinct(), downloads)
    ledger_rows = open_archives(archives, ["archive_id"], mentioning=account).rows()
    totals = (
        claims.get_undated_claims(ledger_rows, account)
        .filter(col("reg_ans").isNotNull())
        .groupBy("archive_id", "reg_ans")
        .agg(money_sum("ValorDespesas").alias("total"))
    )
    is_newer = col("archive_id") == col("step.archive_id")
    paired_totals = (
        totals.join(pair_members, "archive_id")
        .groupBy("step", "reg_ans")
        .agg(
            F.max(when(~is_newer, col("total"))).alias("old_total"),
            F.max(when(is_newer, col("total"))).alias("new_total"),
        )
    )
    return paired_totals.filter("old_total IS DISTINCT FROM new_total").selectExpr(
        "step.archive_id",
        "reg_ans",
        "step.url",
        "step.previous_archive_id",
        "old_total",
        "new_total",
        """CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'withdrawn' ELSE 'restated' END
           AS change_kind""",
    )
