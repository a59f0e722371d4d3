"""Forecast each company's next quarterly total.

The forecast is anchored on the median of the company's last four levels. A linear model, shared by all companies,
predicts the step from that anchor using recent levels and the company's growth. Seasonality is then added back.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    exp,
    expr,
    lag,
    lit,
    when,
)

from claimtally.conventions import COMPANY_KEY
from claimtally.models.series import (
    clip,
    deseasonalize,
    log_series,
    median_over,
    company_quarter_window,
)
from claimtally.workspace import materialize

MIN_HISTORY = 4

_FEATURES = (
    "last_step",
    "step_before",
    "year_ago_step",
    "recent_growth",
    "usual_growth",
    "long_run_step",
)

# A missing or mistyped line can change a total severalfold. Clip steps so that these outliers don't dominate the fit.
_MAX_STEP = 0.4


def _with_features(levels: DataFrame) -> DataFrame:
    """Add lag and growth features, computed only from earlier rows to avoid target leakage."""
    history_window = company_quarter_window().rowsBetween(Window.unboundedPreceding, -1)
    last_year = company_quarter_window().rowsBetween(-4, -1)
    year_before = company_quarter_window().rowsBetween(-8, -5)
    lagged_df = levels.withColumns(
        {
            "year_ago": F.max("level").over(
                company_quarter_window().rangeBetween(-4, -4)
            ),
            "anchor": median_over("level", last_year),
            "n_earlier": count("*").over(history_window),
            "baseline": lag("ValorDespesas").over(company_quarter_window()),
            "is_flat": lag("ValorDespesas").over(company_quarter_window())
            == lag("ValorDespesas", 2).over(company_quarter_window()),
        }
    )
    anchor = col("anchor")
    steps = (
        lag("level").over(company_quarter_window()) - anchor,
        lag("level", 2).over(company_quarter_window()) - anchor,
        col("year_ago") - anchor,
        anchor - median_over("level", year_before),
        median_over(expr("level - year_ago"), history_window),
        median_over("level", history_window) - anchor,
    )
    features = {name: clip(step, _MAX_STEP) for name, step in zip(_FEATURES, steps)}
    return lagged_df.withColumns(features).fillna(0.0, list(_FEATURES))


def _fit_step_model(train_df: DataFrame) -> Column:
    """Fit the step from the anchor and return it as a column expression, or 0 given fewer than two distinct labels."""
    labelled_df = train_df.withColumn(
        "label", clip(expr("level - anchor"), _MAX_STEP)
    ).dropna(subset="label")
    if labelled_df.select("label").distinct().limit(2).count() < 2:
        return lit(0.0)
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(labelled_df)
    model = LinearRegression(solver="normal", regParam=1e-3).fit(vectors)
    # Round the coefficients, since their last digits depend on the order in which partitions were summed.
    terms = [
        f"{weight:.6f}D * {name}" for name, weight in zip(_FEATURES, model.coefficients)
    ]
    return expr(" + ".join([f"{model.intercept:.6f}D", *terms]))


def backtest(totals: DataFrame, companies: DataFrame) -> DataFrame:
    """Forecast the latest quarter from earlier ones and return it with the ``actual`` total and a naive ``baseline``.

    Companies with no positive totals, or whose previous two totals are equal, fall back to the baseline.
    """
    series = log_series(totals, companies)
    is_target = col("quarter") == lit(series.agg(F.max("quarter")).first()[0])
    features = materialize(
        _with_features(deseasonalize(series, learn_from=series.filter(~is_target)))
    )
    step = _fit_step_model(
        features.filter(
            ~is_target & (col("n_earlier") >= MIN_HISTORY - 1) & ~col("is_flat")
        )
    )
    prediction = when(~col("is_flat"), exp(col("anchor") + step + col("season")))
    return features.filter(is_target & (col("n_earlier") >= MIN_HISTORY)).select(
        *COMPANY_KEY,
        "Ano",
        "Trimestre",
        col("ValorDespesas").alias("actual"),
        "baseline",
        coalesce(bround(prediction, 2), col("baseline").cast("double")).alias(
            "predicted"
        ),
    )
