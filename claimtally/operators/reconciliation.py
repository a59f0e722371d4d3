"""Reconcile line counts and amounts between the raw ledger and the consolidated totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from claimtally.conventions import ARCHIVE_KEY, CLAIMS_ACCOUNT, COMPANY_KEY, PERIOD_KEY
from claimtally.functions.money import money_sum, zero_if_null, multiply_money
from claimtally.operators import claims
from claimtally.operators.joins import skew_aware_join


def _sum_or_zero(expression: str, alias: str) -> Column:
    return expr(f"coalesce(sum({expression}), 0) AS {alias}")


def compute_stage_counts(
    ledger: DataFrame, companies: DataFrame, account: str = CLAIMS_ACCOUNT
) -> DataFrame:
    """Count the rows read, fanned out and dropped at each stage, per archive.

    Avoids a line-level join by multiplying each filing's counts by its number of registry matches of each kind.
    """
    registry_counts = companies.groupBy("reg_ans").agg(
        count("*").alias("all_rows"),
        expr("count_if(is_valid) AS valid_rows"),
        expr("count_if(is_valid AND RazaoSocial IS NOT NULL) AS named_rows"),
    )
    filings = skew_aware_join(
        claims.get_claims_filings(ledger, account),
        registry_counts,
        "reg_ans",
        "left",
        split_left=ARCHIVE_KEY,
    )
    filings = filings.withColumn(
        "usable_rows", expr("if(Trimestre IS NULL, 0, named_rows)")
    )
    input_counts = ledger.groupBy(*ARCHIVE_KEY).agg(count("*").alias("n_rows"))
    return (
        filings.unionByName(input_counts, allowMissingColumns=True)
        .groupBy(*ARCHIVE_KEY)
        .agg(
            _sum_or_zero("n_rows", "n_read"),
            _sum_or_zero("n_lines", "n_claims"),
            _sum_or_zero("n_lines - n_amounts", "n_null_amount"),
            _sum_or_zero("if(all_rows IS NULL, n_lines, 0)", "n_orphan"),
            _sum_or_zero("n_lines * all_rows", "n_joined"),
            _sum_or_zero("n_lines * (all_rows - valid_rows)", "n_invalid"),
            _sum_or_zero("n_lines * (valid_rows - usable_rows)", "n_ungrouped"),
            _sum_or_zero("n_lines * usable_rows", "n_consolidated"),
            money_sum(multiply_money("total", "usable_rows")).alias("total"),
        )
    )


def _aggregate_by_registration(claims_lines: DataFrame) -> DataFrame:
    return claims_lines.groupBy("reg_ans").agg(
        count("*").alias("n_lines"), money_sum("ValorDespesas").alias("total")
    )


def compute_join_fanout(claims_lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the extra lines and amount that each duplicate registration number adds in the registry join."""
    duplicate_keys = (
        companies.filter(col("reg_ans").isNotNull())
        .groupBy("reg_ans")
        .agg(
            count("*").alias("n_registry_rows"),
            count_distinct("CNPJ").alias("n_tax_ids"),
        )
        .filter("n_registry_rows > 1")
    )
    n_lines = coalesce("n_lines", lit(0))
    n_duplicates = col("n_registry_rows") - 1
    return duplicate_keys.join(
        _aggregate_by_registration(claims_lines), "reg_ans", "left"
    ).select(
        *duplicate_keys.columns,
        n_lines.alias("n_lines"),
        (n_lines * n_duplicates).alias("extra_lines"),
        zero_if_null(multiply_money("total", n_duplicates)).alias("extra_amount"),
    )


def find_orphan_registrations(
    claims_lines: DataFrame, companies: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find registrations with claims but no registry row; ``last_listed`` separates closed companies from typos."""
    unmatched = _aggregate_by_registration(claims_lines).join(
        companies.select("reg_ans").distinct(), "reg_ans", "left_anti"
    )
    last_listed = snapshots.groupBy("reg_ans").agg(
        F.max("snapshot_date").alias("last_listed")
    )
    return unmatched.join(last_listed, "reg_ans", "left")


def leading_zero_impact(filings: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the valid companies and amounts lost per quarter if tax IDs were read as numbers or left unpadded."""
    valid_companies = companies.filter("is_valid").select(
        "registry_row", "reg_ans", "CNPJ", "valid_unpadded"
    )
    was_padded = ~col("valid_unpadded")
    per_tax_key = (
        claims.company_filings(filings, valid_companies)
        .groupBy("Ano", "Trimestre", "CNPJ")
        .agg(
            F.sum("total").alias("amount"),
            F.sum(when(was_padded, col("total"))).alias("padded"),
        )
        .withColumn("zero_led", when(col("CNPJ").startswith("0"), col("amount")))
    )
    return per_tax_key.groupBy("Ano", "Trimestre").agg(
        count("amount").alias("n_tax_ids"),
        money_sum("amount").alias("total"),
        count("zero_led").alias("n_zero_led"),
        money_sum("zero_led").alias("zero_led_total"),
        count("padded").alias("n_padded"),
        money_sum("padded").alias("padded_total"),
    )


def validate_lines(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """Return every expense line and unmatched claims line with its first rejection ``reason``, or null if valid."""
    lookup = companies.select("reg_ans", "registry_row", *COMPANY_KEY, "is_valid")
    reason = expr("""
        CASE
          WHEN reg_ans IS NULL THEN 'no_registration'
          WHEN registry_row IS NULL THEN 'unregistered'
          WHEN NOT is_valid THEN 'invalid_tax_id'
          WHEN RazaoSocial IS NULL THEN 'no_name'
          WHEN Trimestre IS NULL THEN 'no_quarter'
          WHEN ValorDespesas IS NULL THEN 'no_amount'
        END""")
    return claims.join_claims_to_registry(ledger, lookup, how="left").select(
        "line_id",
        "registry_row",
        "reg_ans",
        *COMPANY_KEY,
        *PERIOD_KEY,
        "ValorDespesas",
        reason.alias("reason"),
    )
