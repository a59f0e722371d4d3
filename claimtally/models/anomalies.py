"""Detect anomalous company quarters and rank them for review.

The baseline is estimated from the filings themselves: seasonality and noise per plan category, and growth and
noise per company. Each quarter is compared with both the preceding and the following quarters. Steady growth
deviates from neither side and a level shift from only one, while an error or an inflated claim deviates from
both. The quarter's ledger lines are used to distinguish errors from inflated claims.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    greatest,
    lag,
    lit,
    percentile_approx,
)

from claimtally.conventions import (
    ARCHIVE_KEY,
    COMPANY_KEY,
    COMPANY_QUARTER_KEY,
    PERIOD_KEY,
)
from claimtally.functions.money import money_sum, multiply_money
from claimtally.functions.periods import is_calendar_quarter
from claimtally.models.series import (
    clip,
    deseasonalize,
    log_series,
    median_over,
    company_quarter_window,
)
from claimtally.operators import claims
from claimtally.operators.consolidation import filter_valid_companies
from claimtally.operators.joins import skew_aware_join
from claimtally.operators.ledger_audit import deduplicate_claims
from claimtally.operators.ranking import with_global_row_number
from claimtally.workspace import materialize

# Standard outlier threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5

_QUALITY_ISSUE_COLUMNS = ("n_unreadable", "n_negative", "n_resent")
_MAD_TO_STDDEV = 1.4826
_NOISE_PRIOR_QUARTERS = 6
_NOISE_FLOOR = 0.02
# A non-positive total has no logarithm, so it is treated as a drop to 1% of the expected value.
_LOG_DROP_THRESHOLD = -4.6


def _aggregate_with_quality_counts(
    ledger: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute the consolidated totals with counts of unparseable, negative and duplicate lines."""
    filings = deduplicate_claims(ledger).groupBy("reg_ans", *ARCHIVE_KEY)
    filing_totals = filings.agg(
        money_sum(multiply_money("ValorDespesas", "count")).alias("total"),
        expr("sum(count) AS n_lines"),
        expr("sum(if(ValorDespesas IS NULL, count, 0)) AS n_unreadable"),
        expr("sum(if(ValorDespesas < 0, count, 0)) AS n_negative"),
        expr("sum(count - 1) AS n_resent"),
    )
    dated_df = claims.with_period(filing_totals).filter(is_calendar_quarter())
    quarters = claims.company_filings(
        dated_df, filter_valid_companies(companies)
    ).groupBy(*COMPANY_QUARTER_KEY)
    counts = (F.sum(name).alias(name) for name in ("n_lines", *_QUALITY_ISSUE_COLUMNS))
    return quarters.agg(money_sum("total").alias("ValorDespesas"), *counts)


def _with_deviations(levels: DataFrame) -> DataFrame:
    """Add each level's detrended deviation from the medians of the three preceding and three following quarters."""
    step = (col("level") - lag("level").over(company_quarter_window())) / (
        col("quarter") - lag("quarter").over(company_quarter_window())
    )
    # The median is robust to a level shift, which appears as a single large step.
    growth = coalesce(
        clip(median_over("step", Window.partitionBy(*COMPANY_KEY)), 0.25), lit(0.0)
    )
    trend_df = levels.withColumn("step", step).withColumn(
        "trend", growth * col("quarter")
    )

    def estimate_level(start: int, end: int) -> Column:
        return median_over(
            col("level") - col("trend"),
            company_quarter_window().rowsBetween(start, end),
        ) + col("trend")

    def deviation_from(expected_col: str) -> Column:
        return expr(
            f"coalesce(level, {expected_col} + {_LOG_DROP_THRESHOLD}) - {expected_col}"
        )

    expected_df = trend_df.withColumns(
        {"before": estimate_level(-3, -1), "after": estimate_level(1, 3)}
    )
    return expected_df.withColumns(
        {"from_before": deviation_from("before"), "from_after": deviation_from("after")}
    )


def _with_noise(deviations: DataFrame) -> DataFrame:
    """Add each company's noise estimate, shrunk towards its category's when the company has few quarters."""
    abs_deviation = F.abs("from_before")
    categories = deviations.groupBy("Modalidade").agg(
        percentile_approx(abs_deviation, 0.5).alias("category_noise")
    )
    joined_df = skew_aware_join(
        deviations, materialize(categories), "Modalidade", split_left=COMPANY_KEY
    )
    company_window = Window.partitionBy(*COMPANY_KEY)
    n_quarters = count(abs_deviation).over(company_window)
    weighted_mad = coalesce(
        median_over(abs_deviation, company_window) * n_quarters, lit(0.0)
    )
    shrunk_mad = (weighted_mad + col("category_noise") * _NOISE_PRIOR_QUARTERS) / (
        n_quarters + _NOISE_PRIOR_QUARTERS
    )
    return joined_df.withColumn(
        "noise", greatest(shrunk_mad * _MAD_TO_STDDEV, lit(_NOISE_FLOOR))
    )


def score_filings(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's calendar quarters with an ``expected`` total, ``score``, ``verdict`` and ``review_rank``.

    The score is the smaller of the two absolute deviations, divided by the company's noise. The verdict is one of:

    - ``likely_error``: anomalous, and unparseable, negative or duplicate lines move the total in that direction;
    - ``unexplained_spike`` or ``unexplained_drop``: anomalous, and not explained by such lines;
    - ``lasting_change``: a level shift from the preceding quarters, confirmed by the following ones;
    - ``normal``, or ``no_history`` if there is nothing to compare with.
    """
    series = log_series(_aggregate_with_quality_counts(ledger, companies), companies)
    deviations = _with_noise(
        materialize(_with_deviations(deseasonalize(series, learn_from=series)))
    )
    closest_estimate = expr(
        "if(before IS NULL OR abs(from_after) < abs(from_before), after, before)"
    )
    scored_df = deviations.withColumns(
        {
            "expected": bround(exp(closest_estimate + col("season")), 2),
            "score": expr(
                "bround(coalesce(least(abs(from_before), abs(from_after)) / noise, 0), 4)"
            ),
        }
    )
    verdict = expr(f"""
        CASE
          WHEN expected IS NULL THEN 'no_history'
          WHEN score < {ANOMALY_THRESHOLD} THEN
            if(abs(from_before) / noise >= {ANOMALY_THRESHOLD} AND abs(step) / noise >= {ANOMALY_THRESHOLD},
               'lasting_change', 'normal')
          WHEN ValorDespesas > expected THEN
            if(n_resent > 0 AND ValorDespesas < expected * (n_resent + 1.5), 'likely_error', 'unexplained_spike')
          ELSE if(n_unreadable + n_negative > 0, 'likely_error', 'unexplained_drop')
        END""")
    columns = (
        *COMPANY_KEY,
        *PERIOD_KEY,
        "ValorDespesas",
        "expected",
        "n_lines",
        *_QUALITY_ISSUE_COLUMNS,
        "score",
    )
    classified_df = materialize(scored_df.select(*columns, verdict.alias("verdict")))
    return with_global_row_number(
        classified_df, [desc("score"), *COMPANY_QUARTER_KEY], "review_rank"
    )
