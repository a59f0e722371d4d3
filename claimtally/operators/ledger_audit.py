"""Data quality audits of the ledger: lines dropped by exact matching and parsing, and anomalous lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lead,
    length,
    levenshtein,
    lit,
    regexp_replace,
    when,
)

from claimtally.conventions import (
    ARCHIVE_KEY,
    BALANCE_COLUMNS,
    CLAIMS_ACCOUNT,
    PERIOD_KEY,
)
from claimtally.functions.money import (
    TOTAL_TYPE,
    money_sum,
    parse_amount,
    multiply_money,
)
from claimtally.functions.periods import (
    is_calendar_quarter,
    period_from_index,
    quarter_index,
)
from claimtally.functions.text import fold
from claimtally.operators import claims
from claimtally.operators.columns import with_columns_evaluated_once
from claimtally.operators.joins import skew_aware_join
from claimtally.operators.ranking import with_group_row_number
from claimtally.operators.sizing import deal_groups
from claimtally.workspace import materialize


def find_account_near_misses(
    ledger: DataFrame, account: str = CLAIMS_ACCOUNT, max_edits: int = 2
) -> DataFrame:
    """Find other descriptions within ``max_edits`` of ``account`` after normalization, with their total amounts.

    Edit distance is computed once per distinct description, and only lines with a near match are parsed.
    """
    target = fold(lit(account))
    is_long_enough = length("descricao") >= length(target) - max_edits
    candidates = (
        ledger.select("descricao")
        .filter((col("descricao") != account) & is_long_enough)
        .distinct()
    )
    near_misses = with_columns_evaluated_once(
        candidates, distance=levenshtein(fold(col("descricao")), target, max_edits)
    ).filter("distance >= 0")
    lines = skew_aware_join(
        ledger, materialize(near_misses), "descricao", split_left=ledger.columns
    )
    parsed_lines = claims.with_amounts(claims.with_registration_key(lines))
    return parsed_lines.groupBy("descricao", "distance").agg(
        count("*").alias("n_lines"),
        count_distinct("reg_ans").alias("n_companies"),
        money_sum("ValorDespesas").alias("total"),
    )


def unparsed_amounts(ledger: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Count unparseable balances by format pattern, masking each run of digits as a single 9."""
    lines = ledger.select(
        "line_id", (col("descricao") == account).alias("is_claim"), *BALANCE_COLUMNS
    )
    raw_balances = lines.unpivot(
        ["line_id", "is_claim"], list(BALANCE_COLUMNS), "column_name", "text"
    )
    unparsed = raw_balances.filter(parse_amount("text").isNull())
    return unparsed.groupBy(
        "column_name", regexp_replace("text", "[0-9]+", "9").alias("shape")
    ).agg(
        count("*").alias("n_lines"),
        count_if("is_claim").alias("n_claims"),
        F.min("line_id").alias("first_line_id"),
    )


def compute_exact_quartiles(amounts: DataFrame) -> DataFrame:
    """Compute ``n``, ``q1`` and ``q3`` per registration, using the amounts at ranks ceil(n/4) and ceil(3n/4)."""
    # Breaking ties by line ID lets the range sort spread many equal amounts across partitions.
    ranked = with_group_row_number(
        amounts, ["reg_ans"], ["ValorDespesas", "line_id"], "place", "n"
    )
    return ranked.groupBy("reg_ans", "n").agg(
        expr("max(ValorDespesas) FILTER (WHERE place = (n + 3) div 4) AS q1"),
        expr("max(ValorDespesas) FILTER (WHERE place = (3 * n + 3) div 4) AS q3"),
    )


def find_outlier_lines(
    claims_lines: DataFrame, iqr_multiplier: int = 3, min_lines: int = 8
) -> DataFrame:
    """Find lines that are negative, or more than ``iqr_multiplier`` IQRs above their company's third quartile."""
    amounts = materialize(
        claims_lines.select("line_id", "reg_ans", "ValorDespesas").dropna()
    )
    with_quartiles = skew_aware_join(
        amounts,
        materialize(compute_exact_quartiles(amounts)),
        "reg_ans",
        split_left=["line_id"],
    )
    amount = col("ValorDespesas")
    q1 = col("q1")
    q3 = col("q3")
    reason = when(amount < 0, "negative").when(
        (col("n") >= min_lines) & (amount > q3 + (q3 - q1) * iqr_multiplier), "high"
    )
    return with_quartiles.select(
        "line_id", "reg_ans", amount, q1, q3, reason.alias("reason")
    ).filter("reason IS NOT NULL")


def deduplicate_claims(ledger: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Deduplicate claims lines on their raw text values, adding an occurrence ``count`` but no period columns."""
    deduplicated = (
        claims.filter_by_account(ledger, account)
        .groupBy(*ARCHIVE_KEY, "reg_ans", "cd_conta", *BALANCE_COLUMNS)
        .count()
    )
    return claims.with_amounts(claims.with_registration_key(deduplicated))


def compute_duplicate_overstatement(
    ledger: DataFrame, account: str = CLAIMS_ACCOUNT
) -> DataFrame:
    """Compute how much duplicate lines overstate the total of each affected company and quarter."""
    lines = claims.with_period(deduplicate_claims(ledger, account))
    n_duplicates = col("count") - 1
    quarters = lines.groupBy("reg_ans", *PERIOD_KEY).agg(
        F.sum(n_duplicates).alias("n_extra"),
        money_sum(multiply_money("ValorDespesas", n_duplicates)).alias("overstated"),
        money_sum(multiply_money("ValorDespesas", "count")).alias("total"),
    )
    return quarters.filter("n_extra > 0")


def find_continuity_breaks(ledger: DataFrame) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance in the same year.

    Only an account's last line in each quarter is used. One conditional aggregation pivots the four quarters,
    which takes a single shuffle and no sort. An account has few lines per year, so rows are shuffled before
    they are aggregated.
    """
    keyed = claims.with_registration_key(ledger).dropna(subset=["reg_ans", "cd_conta"])
    lines = claims.with_amounts(claims.with_period(keyed).filter(is_calendar_quarter()))

    def build_comparison(quarter: int) -> Column:
        return expr(
            f"""struct(
            {quarter} AS Trimestre,
            max(line_id) FILTER (WHERE Trimestre = {quarter}) AS line_id,
            max_by(opening, line_id) FILTER (WHERE Trimestre = {quarter}) AS opening,
            max_by(closing, line_id) FILTER (WHERE Trimestre = {quarter - 1}) AS previous_closing)"""
        )

    account_year_key = ("reg_ans", "cd_conta", "Ano")
    grouped = deal_groups(lines, account_year_key).groupBy(*account_year_key)
    account_years = grouped.agg(
        array(*map(build_comparison, (2, 3, 4))).alias("comparisons")
    )
    mismatches = account_years.select(*account_year_key, inline("comparisons")).filter(
        "opening != previous_closing"
    )
    return mismatches.withColumn(
        "gap", (col("opening") - col("previous_closing")).cast(TOTAL_TYPE)
    )


def find_missing_quarters(
    ledger: DataFrame, companies: DataFrame, account: str = CLAIMS_ACCOUNT
) -> DataFrame:
    """Find gaps in quarterly claims, from each registered company's first filing to the latest quarter on file."""
    filings = (
        claims.with_registration_key(claims.filter_by_account(ledger, account))
        .select("reg_ans", *ARCHIVE_KEY)
        .distinct()
    )
    dated_filings = claims.with_period(filings).filter(is_calendar_quarter())
    filed_quarters = materialize(
        dated_filings.select("reg_ans", quarter_index().alias("quarter"))
    )
    latest_quarter = filed_quarters.agg(F.max("quarter")).scalar()
    registered = filed_quarters.join(
        companies.select("reg_ans").distinct(), "reg_ans", "left_semi"
    )
    with_next_filing = registered.withColumn(
        "next", lead("quarter").over(Window.partitionBy("reg_ans").orderBy("quarter"))
    )
    gap_start = period_from_index(col("quarter") + 1)
    gaps = with_next_filing.select(
        "reg_ans",
        gap_start["Ano"].alias("from_year"),
        gap_start["Trimestre"].alias("from_quarter"),
        (coalesce(col("next") - 1, latest_quarter) - col("quarter")).alias(
            "n_quarters"
        ),
        col("next").isNull().alias("ongoing"),
    )
    return gaps.filter("n_quarters > 0")
