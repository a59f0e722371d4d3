"""Estimate normal ranges of quarterly totals by iteratively removing outliers (sigma clipping)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    stddev_samp,
    struct,
)

from claimtally.operators.joins import skew_aware_join
from claimtally.workspace import materialize


def _compute_group_stats(values: DataFrame, n_sigma: float) -> DataFrame:
    """Compute per-group statistics and flag groups with a value over ``n_sigma`` standard deviations from the mean."""
    stats = values.groupBy("group", "n_totals").agg(
        count("*").alias("n_kept"),
        F.min("total").alias("low"),
        F.max("total").alias("high"),
        avg("value").alias("mean"),
        (stddev_samp("value") * n_sigma).alias("reach"),
    )
    has_outliers = expr(
        "low < high AND greatest(mean - ln(low), ln(high) - mean) > reach"
    )
    return stats.withColumn("clips", has_outliers)


def compute_sigma_clipped_ranges(
    totals: DataFrame, keys: Sequence[str], n_sigma: float = 3.0
) -> DataFrame:
    """Sigma-clip the logarithms of each group's positive totals until no outliers remain.

    A group's values are never collected. The retained totals always form a contiguous range, so each iteration is
    one aggregation over the groups that still have outliers, and only the ranges are materialized between iterations.
    """
    positive_totals = totals.filter(col("ValorDespesas") > 0)
    values = materialize(
        positive_totals.select(
            struct(*keys).alias("group"), col("ValorDespesas").alias("total")
        )
    )
    values = values.withColumn("value", log("total"))

    initial_stats = _compute_group_stats(values.withColumn("n_totals", lit(0)), n_sigma)
    group_stats = materialize(
        initial_stats.withColumns({"n_totals": col("n_kept"), "n_rounds": lit(0)})
    )
    n_iterations = 0
    while not (unconverged := group_stats.filter("clips")).isEmpty():
        n_iterations += 1
        values_with_stats = skew_aware_join(
            values, unconverged, "group", split_left=["total"]
        )
        inliers = values_with_stats.filter(
            "total BETWEEN low AND high AND abs(value - mean) <= reach"
        )
        updated_stats = _compute_group_stats(inliers, n_sigma).withColumn(
            "n_rounds", lit(n_iterations)
        )
        group_stats = materialize(
            group_stats.filter("NOT clips").unionByName(updated_stats)
        )
    return group_stats.select(
        "group.*",
        "n_totals",
        "n_kept",
        "n_rounds",
        "low",
        "high",
        exp("mean").alias("typical"),
    )
