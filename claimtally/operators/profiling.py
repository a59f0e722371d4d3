"""Single-pass ledger profiling. Tasks shuffle fixed-size sketches instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    least,
    lit,
    sha2,
    struct,
)

from claimtally.conventions import ARCHIVE_KEY
from claimtally.functions.money import AMOUNT_TYPE
from claimtally.operators import claims
from claimtally.operators.ranking import top_k

# Expected error: about 0.02% for ranks, about 0.6% for distinct counts, and under 0.1% of rows for frequencies.
_QUANTILE_SKETCH_SIZE = 16_384
_DISTINCT_SKETCH_BITS = 15
_TRACKED_DESCRIPTIONS = 4_096

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_expense_quantiles(undated_claims: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts per quarter.

    The KLL sketch stores integer cents, so every estimate is an amount present in the data.
    """
    cents = (col("ValorDespesas") * 100).cast("bigint")
    archive_sketches = (
        undated_claims.filter(col("ValorDespesas").isNotNull())
        .groupBy(*ARCHIVE_KEY)
        .agg(
            count("*").alias("n_lines"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quarter_sketches = (
        claims.with_period(archive_sketches)
        .groupBy("Ano", "Trimestre")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = (
        f"cast(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS {AMOUNT_TYPE}) AS {name}"
        for name, rank in _QUANTILES.items()
    )
    return quarter_sketches.selectExpr("Ano", "Trimestre", "n_lines", *estimates)


def estimate_distinct_filers(ledger: DataFrame) -> DataFrame:
    """Estimate distinct company and account counts per archive, per year and overall."""

    def estimate_cardinality(sketch_column: str) -> Column:
        return coalesce(
            hll_sketch_estimate(hll_union_agg(sketch_column)), lit(0)
        ).alias(sketch_column)

    account_hash = expr(
        "if(reg_ans IS NULL OR cd_conta IS NULL, NULL, xxhash64(reg_ans, cd_conta))"
    )
    archive_sketches = (
        claims.with_registration_key(ledger)
        .groupBy(*ARCHIVE_KEY)
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("reg_ans", _DISTINCT_SKETCH_BITS).alias("companies"),
            hll_sketch_agg(account_hash, _DISTINCT_SKETCH_BITS).alias("accounts"),
        )
    )
    # A rollup of empty input has no grand total, so add a zero-line placeholder archive and filter it out later.
    placeholder = ledger.sparkSession.range(1, numPartitions=1).toDF("n_lines")
    rolled_up = (
        archive_sketches.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*ARCHIVE_KEY)
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'archive' WHEN 1 THEN 'year' ELSE 'all' END AS breakdown"
            ),
            F.sum("n_lines").alias("n_lines"),
            estimate_cardinality("companies"),
            estimate_cardinality("accounts"),
        )
    )
    estimates = rolled_up.filter("n_lines > 0 OR breakdown = 'all'")
    return estimates.select(
        "breakdown", *ARCHIVE_KEY, "n_lines", "companies", "accounts"
    )


def frequent_descriptions(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find descriptions that appear on at least ``min_share`` of a year's lines.

    The threshold is lowered to 75% of that share so that sketch error can't cause false negatives.
    """
    threshold = 0.75 * min_share
    top_descriptions = expr(
        f"approx_top_k(descricao, {int(2 / min_share)}, {max(_TRACKED_DESCRIPTIONS, int(40 / min_share))})"
    )
    lines = ledger.filter(col("descricao").isNotNull())
    top_per_year = lines.groupBy("folder_year").agg(
        top_descriptions.alias("top"), count("*").alias("n_year")
    )
    frequencies = top_per_year.select(
        "folder_year", inline("top").alias("descricao", "n_estimate"), "n_year"
    )
    return frequencies.filter(col("n_estimate") >= col("n_year") * threshold)


def audit_sample(ledger: DataFrame, size: int = 100, salt: str = "audit:") -> DataFrame:
    """Draw a deterministic sample of claims lines, stratified by quarter, with sampling weights.

    Each quarter keeps the ``size`` lines with the lowest SHA-256 of ``salt`` and ``line_id``, so the sample
    is reproducible from the line IDs alone. Only sampled lines are parsed.
    """
    lines = claims.filter_by_account(ledger)
    stratum = struct("Ano", "Trimestre").alias("stratum")
    archive_counts = claims.with_period(lines.groupBy(*ARCHIVE_KEY).count())
    stratum_counts = archive_counts.groupBy(stratum).agg(
        F.sum("count").alias("n_lines")
    )

    sample_hash = sha2(concat(lit(salt), col("line_id").cast("string")), 256)
    hashed_lines = claims.with_period(lines).select(
        "*", stratum, sample_hash.alias("ticket")
    )
    sample = top_k(hashed_lines, ["stratum"], ["ticket", "line_id"], size).join(
        stratum_counts, "stratum"
    )
    weight = col("n_lines") / least("n_lines", lit(size))
    return claims.with_amounts(claims.with_registration_key(sample)).select(
        "line_id",
        "Ano",
        "Trimestre",
        "place",
        "reg_ans",
        "ValorDespesas",
        weight.alias("weight"),
    )
