"""Jobs that summarize, profile and model the claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimtally.conventions import (
    ARCHIVE_KEY,
    BALANCE_COLUMNS,
    CLAIM_COLUMNS,
    DATED_CLAIM_COLUMNS,
    PUBLICATION_CUTOFF,
)
from claimtally.models import anomalies, categories, forecast, peer_groups, unfiled
from claimtally.operators import (
    breakdowns,
    claims,
    clipping,
    consolidation,
    profiling,
    registry,
    trends,
)
from claimtally.plans.inputs import Inputs


def expenses_by_state_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each quarter's claims by state and plan category, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return breakdowns.aggregate_by_state_and_category(inputs.totals, inputs.companies)


def top_spenders_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by claims in each state and quarter, with their share of the total."""
    inputs = Inputs(spark, data_dir)
    return breakdowns.top_companies_by_claims(inputs.totals, inputs.companies)


def corporate_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly claims by corporate group, identified by the first eight digits of the tax ID."""
    return breakdowns.aggregate_by_corporate_group(Inputs(spark, data_dir).totals)


def expense_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's quarter-over-quarter and year-over-year claims growth and trailing-year totals."""
    return trends.compute_growth(Inputs(spark, data_dir).totals)


def trend_adjusted_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's linear trend and residual volatility, to distinguish steady growth from erratic claims."""
    return trends.fit_linear_trend(Inputs(spark, data_dir).totals)


def clipped_expense_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline range of quarterly claims per plan category and year, with outliers sigma-clipped."""
    inputs = Inputs(spark, data_dir)
    return clipping.compute_sigma_clipped_ranges(
        consolidation.enrich(inputs.totals, inputs.companies), ["Modalidade", "Ano"]
    )


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of claims line amounts per quarter."""
    return profiling.estimate_expense_quantiles(
        claims.get_undated_claims(Inputs(spark, data_dir).ledger(*DATED_CLAIM_COLUMNS))
    )


def approx_distinct_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company and account counts per archive, per year and overall."""
    return profiling.estimate_distinct_filers(
        Inputs(spark, data_dir).ledger(*ARCHIVE_KEY, "reg_ans", "cd_conta")
    )


def frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account descriptions that appear in at least one percent of a year's ledger lines."""
    return profiling.frequent_descriptions(
        Inputs(spark, data_dir).ledger("folder_year", "descricao")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic weighted sample of 100 claims lines per quarter that an external auditor can reproduce."""
    return profiling.audit_sample(Inputs(spark, data_dir).lines)


def forecast_quarterly_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each company's claims for the latest quarter with a model trained on earlier quarters."""
    inputs = Inputs(spark, data_dir)
    return forecast.backtest(inputs.totals, inputs.companies)


def infer_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a plan category for companies that lack one. Every fifth registry row is held out as a test set."""
    inputs = Inputs(spark, data_dir)
    companies = registry.first_rows(inputs.companies)
    lines = claims.get_undated_claims(inputs.ledger(*CLAIM_COLUMNS))
    return categories.propose(companies, lines, held_out=col("registry_row") % 5 == 0)


def company_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five peer groups by claims size and volatility, for setting review thresholds."""
    return peer_groups.assign_peer_groups(Inputs(spark, data_dir).totals)


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank company quarters for review, distinguishing likely errors and unexplained spikes from real growth."""
    inputs = Inputs(spark, data_dir)
    return anomalies.score_filings(
        inputs.ledger(*DATED_CLAIM_COLUMNS, "cd_conta"), inputs.companies
    )


def unfiled_claims_estimate(
    spark: SparkSession, data_dir: str, cutoff: str = PUBLICATION_CUTOFF
) -> DataFrame:
    """Estimate each quarter's unfiled claims as of ``cutoff``, based on the filing delays of earlier quarters."""
    ledger = Inputs(spark, data_dir).ledger(
        "archive_name", "descricao", *BALANCE_COLUMNS, "filed_at"
    )
    return unfiled.estimate_unfiled_claims(ledger, cutoff)
