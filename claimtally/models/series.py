"""Convert quarterly totals to seasonally adjusted log levels, so that companies of any size are comparable."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    log,
    percentile,
    signum,
    struct,
    when,
)

from claimtally.conventions import COMPANY_KEY
from claimtally.operators.consolidation import enrich
from claimtally.operators.joins import skew_aware_join
from claimtally.operators.trends import build_quarterly_series
from claimtally.workspace import materialize

# Shrinkage prior: a category's seasonal effect gets half weight when estimated from this many company quarters.
_SEASON_PRIOR_ROWS = 10


def company_quarter_window() -> WindowSpec:
    """Return a per-company window ordered by quarter. Partition size is bounded by the number of calendar quarters."""
    return Window.partitionBy(*COMPANY_KEY).orderBy("quarter")


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return signum(value) * least(F.abs(value), lit(limit))


def median_over(value: Column | str, window: WindowSpec) -> Column:
    """Return the exact median of the non-null values in a window frame."""
    return percentile(value, 0.5).over(window)


def log_series(totals: DataFrame, companies: DataFrame) -> DataFrame:
    """Return calendar quarters with ``Modalidade`` and ``log_total``, which is null unless the total is positive."""
    series = enrich(build_quarterly_series(totals), companies).drop("RegistroANS", "UF")
    return materialize(series.withColumn("log_total", log("ValorDespesas")))


def deseasonalize(series: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Add ``season``, the seasonal effect per plan category and quarter, and ``level``, the adjusted log total.

    The seasonal effect is the mean deviation from a centred one-year moving average, estimated on ``learn_from``.
    """
    season_key = struct("Modalidade", "Trimestre").alias("slot")
    window_5q = company_quarter_window().rangeBetween(-2, 2)
    window_3q = company_quarter_window().rangeBetween(-1, 1)
    moving_avg = (
        F.sum("log_total").over(window_5q) + F.sum("log_total").over(window_3q)
    ) / 8
    offset = when(
        count("log_total").over(window_5q) == 5, col("log_total") - moving_avg
    )
    # Decimal sums are order-independent, so the result doesn't depend on the partitioning.
    offsets = learn_from.select(
        season_key, clip(offset, 0.5).cast("decimal(9,8)").alias("offset")
    )
    seasonality = offsets.groupBy("slot").agg(
        (F.sum("offset").cast("double") / (count("offset") + _SEASON_PRIOR_ROWS)).alias(
            "season"
        )
    )
    joined_df = skew_aware_join(
        series.select("*", season_key),
        materialize(seasonality),
        "slot",
        "left",
        split_left=COMPANY_KEY,
    )
    return (
        joined_df.drop("slot")
        .fillna({"season": 0.0})
        .withColumn("level", expr("log_total - season"))
    )
