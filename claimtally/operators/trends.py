"""Time series of company totals. Each company has one row per quarter, so window partitions stay small."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from claimtally.conventions import COMPANY_KEY, COMPANY_QUARTER_KEY
from claimtally.functions.money import TOTAL_TYPE, divide_to_cents, safe_ratio
from claimtally.functions.periods import is_calendar_quarter, quarter_index


def build_quarterly_series(totals: DataFrame) -> DataFrame:
    """Filter to valid calendar quarters and add the sequential index ``quarter``."""
    return totals.filter(is_calendar_quarter()).withColumn("quarter", quarter_index())


def compute_growth(totals: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth and trailing-year totals. Missing quarters aren't filled."""

    def lookback_window(max_lag: int, min_lag: int) -> WindowSpec:
        return (
            Window.partitionBy(*COMPANY_KEY)
            .orderBy("quarter")
            .rangeBetween(-max_lag, -min_lag)
        )

    def growth_rate(baseline_col: str) -> Column:
        return safe_ratio(col("ValorDespesas") - col(baseline_col), F.abs(baseline_col))

    with_prior_totals = build_quarterly_series(totals).withColumns(
        {
            "previous_total": F.max("ValorDespesas").over(lookback_window(1, 1)),
            "year_ago_total": F.max("ValorDespesas").over(lookback_window(4, 4)),
            "trailing_total": F.sum("ValorDespesas")
            .over(lookback_window(3, 0))
            .cast(TOTAL_TYPE),
            "n_trailing": count("*").over(lookback_window(3, 0)).cast("int"),
        }
    )
    return with_prior_totals.select(
        *COMPANY_QUARTER_KEY,
        "ValorDespesas",
        "previous_total",
        "year_ago_total",
        growth_rate("previous_total").alias("quarter_growth"),
        growth_rate("year_ago_total").alias("year_growth"),
        "trailing_total",
        "n_trailing",
    )


def fit_linear_trend(totals: DataFrame) -> DataFrame:
    """Compute the least-squares slope and residual standard deviation for each company with at least three quarters.

    The slope is kept as the fraction ``rise / run`` and the residuals are scaled by ``n * run``. This keeps the
    arithmetic in integer cents, so perfectly linear totals have zero residuals regardless of magnitude.
    """
    company_window = Window.partitionBy(*COMPANY_KEY)
    n = count("*").over(company_window).cast("decimal(5,0)")

    def center_and_scale(value: Column) -> Column:
        return value * n - F.sum(value).over(company_window)

    points = build_quarterly_series(totals).select(
        *COMPANY_KEY,
        n.alias("n"),
        "quarter",
        (col("ValorDespesas") * 100).cast("decimal(28,0)").alias("cents"),
        center_and_scale(col("quarter").cast("decimal(6,0)")).alias("time"),
    )
    fitted = points.filter("n >= 3").select(
        *COMPANY_KEY,
        "n",
        "time",
        center_and_scale(col("cents")).alias("level"),
        F.sum(col("time") * col("cents")).over(company_window).alias("rise"),
        F.sum(col("time") * col("quarter"))
        .over(company_window)
        .cast("bigint")
        .alias("run"),
    )
    residual = expr("double(level * run - rise * time) / double(n) / run / 100")
    company_stats = fitted.groupBy(*COMPANY_KEY, "n", "rise", "run").agg(
        F.sum(residual * residual).alias("squares")
    )
    return company_stats.withColumn("rise", expr("rise * 0.01")).select(
        *COMPANY_KEY,
        col("n").cast("bigint").alias("n_quarters"),
        divide_to_cents("rise", "run", TOTAL_TYPE).alias("slope"),
        expr("bround(sqrt(squares / double(n - 2)), 2) AS residual_sd"),
    )
