"""Estimate claims not yet filed by applying the chain-ladder method to filing delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    expr,
    lag,
    lit,
    product,
    try_divide,
)

from claimtally.conventions import CLAIMS_ACCOUNT
from claimtally.functions.money import money_sum
from claimtally.functions.periods import normalize_timestamp, quarter_end
from claimtally.operators import claims

_PERIOD_ORDER = ("Ano", "Trimestre")


def estimate_unfiled_claims(
    ledger: DataFrame, cutoff: str, account: str = CLAIMS_ACCOUNT
) -> DataFrame:
    """Return filed claims and estimated unfiled claims for each quarter that ended before the cutoff.

    ``factor`` is the cumulative development factor, starting at 1 for the oldest quarter. From one quarter to the next
    it is multiplied by the growth in older quarters' line counts between those two ages. Lines filed at or after the
    cutoff are excluded, and lines without a filing timestamp are treated as filed at the end of their quarter.
    """
    cutoff_ts = lit(normalize_timestamp(cutoff)).cast("timestamp_ntz")
    filed_df = claims.filter_by_account(ledger, account).filter(
        col("filed_at").isNull() | (col("filed_at") < cutoff_ts)
    )
    dated_df = claims.with_period(
        claims.with_amounts(filed_df), fallback_year=lit(None)
    )
    lines = dated_df.withColumn("end", date_add(quarter_end(), 1)).filter(
        "ValorDespesas IS NOT NULL"
    )
    end_ts = col("end").cast("timestamp_ntz")
    # Find the latest quarter end for which a line with this delay would be filed before the cutoff. This reduces the
    # ledger to one row per quarter and day, so all downstream row counts are bounded by the date range.
    delay = coalesce("filed_at", end_ts) - end_ts
    known_through = (cutoff_ts - delay - expr("INTERVAL 1 MICROSECOND")).cast("date")
    daily_totals = (
        lines.filter(end_ts < cutoff_ts)
        .groupBy(*_PERIOD_ORDER, "end", known_through.alias("known_through"))
        .agg(count("*").alias("n"), F.sum("ValorDespesas").alias("total"))
    )

    # A line counts towards later quarters ending on or before known_through. A running sum of deltas gives the counts.
    deltas = daily_totals.selectExpr(
        "stack(2, end + 1, n, known_through + 1, -n) AS (end, change)"
    )
    date_window = Window.orderBy("end")
    quarters = (
        daily_totals.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*_PERIOD_ORDER, "end")
        .agg(
            F.sum("n").alias("n_filed"),
            money_sum("total").alias("filed_total"),
            F.sum("change").alias("change"),
        )
        .withColumn("at_this_age", coalesce(F.sum("change").over(date_window), lit(0)))
        .filter("n_filed > 0")
    )
    at_previous_age = lag(col("at_this_age") + col("n_filed")).over(date_window)
    link_ratios = quarters.withColumn(
        "step", coalesce(try_divide(at_previous_age, "at_this_age"), lit(1.0))
    )
    return link_ratios.withColumn(
        "factor", product("step").over(date_window)
    ).selectExpr(
        *_PERIOD_ORDER,
        "n_filed",
        "filed_total",
        "factor",
        "n_filed * (factor - 1) AS unfiled_lines",
        "filed_total * (factor - 1) AS unfiled_total",
    )
