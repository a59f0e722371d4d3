"""Select the archives that a quarterly run covers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from claimtally.conventions import ARCHIVE_KEY, ARCHIVES_PER_RUN, PERIOD_KEY
from claimtally.operators.claims import with_period
from claimtally.workspace import materialize


def _build_latest_archives_filter(df: DataFrame, count: int) -> Column:
    """Build a predicate for the last archives by name in the latest folder year. Collects up to ``count`` names."""
    latest_archives = (
        df.select(*ARCHIVE_KEY).distinct().orderBy(*map(desc, ARCHIVE_KEY)).take(count)
    )
    if not latest_archives:
        return lit(False)
    latest_year = latest_archives[0].folder_year
    names = [
        archive.archive_name
        for archive in latest_archives
        if archive.folder_year == latest_year
    ]
    return (col("folder_year") == latest_year) & col("archive_name").isin(names)


def filter_latest_archives(df: DataFrame, count: int = ARCHIVES_PER_RUN) -> DataFrame:
    """Keep rows from the latest year's last ``count`` archives by name, with no fallback to earlier years.

    The filter uses literals, which enables partition and row group pruning in the scan.
    """
    return df.filter(_build_latest_archives_filter(df, count))


def summarize_archives(ledger: DataFrame, count: int = ARCHIVES_PER_RUN) -> DataFrame:
    """Return each archive's period, line count and whether a quarterly run would cover it."""
    archives = materialize(
        ledger.groupBy(*ARCHIVE_KEY).agg(F.count("*").alias("n_lines"))
    )
    return with_period(archives).select(
        *ARCHIVE_KEY,
        *PERIOD_KEY,
        "n_lines",
        _build_latest_archives_filter(archives, count).alias("latest")
    )
