"""Infer the quarter of filings whose archive name has none by matching balances with adjacent quarters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    stack,
    struct,
    when,
)

from claimtally.conventions import ARCHIVE_KEY, CLAIMS_ACCOUNT
from claimtally.functions.money import money_sum
from claimtally.functions.periods import (
    is_calendar_quarter,
    period_from_index,
    quarter_index,
)
from claimtally.operators import claims
from claimtally.operators.joins import skew_aware_join
from claimtally.workspace import materialize

_FILING_KEY = (*ARCHIVE_KEY, "reg_ans")


def _balance_join_key(balance_type: str, amount_column: str) -> Column:
    """Build the join key for an account's opening or closing balance. Null for a null code or a null or zero amount."""
    join_key = struct(
        "reg_ans",
        "cd_conta",
        lit(balance_type).alias("end"),
        col(amount_column).alias("amount"),
    )
    return when(col("cd_conta").isNotNull() & (col(amount_column) != 0), join_key)


def _infer_quarters_by_balance_key(
    dated_lines: DataFrame, balance_keys: DataFrame
) -> DataFrame:
    """Collect the ``quarters`` that dated lines imply for each ``link`` in ``balance_keys``.

    A quarter's closing balance equals the next quarter's opening balance, except across a year boundary. The number
    of calendar quarters bounds the size of each collected set.
    """
    next_quarter = (
        when(col("Trimestre") < 4, _balance_join_key("opening", "closing")),
        quarter_index() + 1,
    )
    previous_quarter = (
        when(col("Trimestre") > 1, _balance_join_key("closing", "opening")),
        quarter_index() - 1,
    )
    candidates = dated_lines.select(
        stack(lit(2), *next_quarter, *previous_quarter).alias("link", "quarter")
    ).dropna()
    quarters = candidates.groupBy("link").agg(collect_set("quarter").alias("quarters"))
    return quarters.join(balance_keys, "link", "left_semi")


def infer_filing_quarters(
    ledger: DataFrame, account: str = CLAIMS_ACCOUNT
) -> DataFrame:
    """Return each filing that lacks a calendar quarter, with its claims total and the quarter with the most votes.

    A line votes for a quarter if its opening balance matches the account's closing balance in the previous quarter,
    or its closing balance matches the account's opening balance in the next. If there is a tie or there are no
    votes, no quarter is proposed.
    """
    ledger_rows = claims.with_period(
        claims.with_registration_key(ledger).filter("reg_ans IS NOT NULL")
    )
    is_dated = coalesce(is_calendar_quarter(), lit(False))
    claim_amount = when(col("descricao") == account, col("ValorDespesas"))
    undated = materialize(
        claims.with_amounts(ledger_rows.filter(~is_dated))
        .groupBy(
            *_FILING_KEY,
            _balance_join_key("opening", "opening").alias("opens"),
            _balance_join_key("closing", "closing").alias("closes")
        )
        .agg(count("*").alias("n_lines"), money_sum(claim_amount).alias("total"))
    )
    balance_keys = (
        undated.select(explode(array("opens", "closes")).alias("link"))
        .dropna()
        .distinct()
    )
    quarter_lookup = materialize(
        _infer_quarters_by_balance_key(
            claims.with_amounts(ledger_rows.filter(is_dated)), balance_keys
        )
    )

    matched = skew_aware_join(
        undated,
        quarter_lookup.toDF("opens", "by_opening"),
        "opens",
        "left",
        split_left=undated.columns,
    )
    matched = skew_aware_join(
        matched,
        quarter_lookup.toDF("closes", "by_closing"),
        "closes",
        "left",
        split_left=undated.columns,
    )
    # Prepend a null sentinel so that each line counts exactly once towards its filing's totals.
    candidate_quarters = expr(
        "array_distinct(concat(array(NULL), nvl(by_opening, array()), nvl(by_closing, array())))"
    )
    votes = (
        matched.withColumn("quarter", explode(candidate_quarters))
        .groupBy(*_FILING_KEY, "quarter")
        .agg(F.sum("n_lines").alias("n"), F.sum("total").alias("total"))
    )
    filings = votes.groupBy(*_FILING_KEY).agg(
        F.max("n").alias("n_lines"),
        money_sum(expr("if(quarter IS NULL, total, NULL)")).alias("claims_total"),
        expr(
            "sort_array(collect_list((n, quarter)) FILTER (WHERE quarter IS NOT NULL), false) AS ranked"
        ),
    )
    best = get("ranked", 0)
    runner_up = get("ranked", 1)
    inferred_period = period_from_index(
        when(best["n"] > coalesce(runner_up["n"], lit(0)), best["quarter"])
    )
    inferred_columns = {
        "n_support": coalesce(best["n"], lit(0)),
        "Ano": inferred_period["Ano"],
        "Trimestre": inferred_period["Trimestre"],
    }
    return filings.withColumns(inferred_columns).drop("ranked")
