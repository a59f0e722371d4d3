"""Aggregate filings into the consolidated table, compute its volatility and enrich it with registry attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bround,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    lpad,
    octet_length,
    spark_partition_id,
    stddev_samp,
    when,
)

from claimtally.conventions import (
    ARCHIVE_KEY,
    COMPANY_KEY,
    COMPANY_QUARTER_KEY,
    PERIOD_KEY,
    UNMATCHED_TEXT,
)
from claimtally.errors import RowCountError
from claimtally.functions.money import divide_to_cents, money_sum
from claimtally.operators import claims, registry
from claimtally.operators.columns import require_columns
from claimtally.operators.joins import skew_aware_join
from claimtally.operators.sizing import (
    deal_groups,
    max_rows_per_key,
    exceeds_task_capacity,
    scanned_bytes,
)
from claimtally.workspace import materialize, materialize_all, run_concurrently

CONSOLIDATED_COLUMNS = (*COMPANY_QUARTER_KEY, "ValorDespesas", "MediaTrimestral")
ENRICHMENT_COLUMNS = ("RegistroANS", "Modalidade", "UF")

# An account is identified by its dictionary code if its description is frequent, and otherwise by the description.
_ACCOUNT_KEY = ("_account_no", "descricao")
# Limits on the number and length of encoded descriptions. They bound the dictionary sent to every task.
_MAX_ENCODED_DESCRIPTIONS = 256
_MAX_ENCODED_DESCRIPTION_LENGTH = 256
# Groups a filing's lines by account and input split.
_PARTIAL_FILING_KEY = ("reg_ans", *PERIOD_KEY, *_ACCOUNT_KEY, "_split")
# Groups the lines that one task aggregates: an entire registration, or one salt bucket of a skewed one.
_BUCKET_KEY = ("reg_ans", "_lot")
_UNSPLIT_BUCKET = 0


def merge_partial_sums(
    partial_sums: DataFrame, keys: Sequence[str] = COMPANY_QUARTER_KEY
) -> DataFrame:
    """Merge partial ``total``, ``n_amounts`` and ``n_lines`` aggregates by ``keys``."""
    grouped = deal_groups(partial_sums, keys).groupBy(*keys)
    return grouped.agg(
        money_sum("total").alias("total"),
        F.sum("n_amounts").alias("n_amounts"),
        F.sum("n_lines").alias("n_lines"),
    )


def filter_valid_companies(companies: DataFrame) -> DataFrame:
    """Keep registry rows with a valid tax ID and a name. Only their claims are included in the totals."""
    return companies.filter("is_valid AND RazaoSocial IS NOT NULL").selectExpr(
        "registry_row", "reg_ans", *COMPANY_KEY
    )


def compute_quarterly_sums(
    filings: DataFrame, companies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum filings that have a valid tax ID, name and quarter, grouped by company, quarter and the ``by`` columns."""
    matched = claims.company_filings(
        filings.filter("Trimestre IS NOT NULL"),
        filter_valid_companies(companies),
        split_by=by,
    )
    return merge_partial_sums(matched, [*by, *COMPANY_QUARTER_KEY])


def with_total_and_mean(sums: DataFrame) -> DataFrame:
    """Add the report metrics: the total ``ValorDespesas`` and the mean per line ``MediaTrimestral``."""
    return sums.withColumns(
        {
            "ValorDespesas": col("total"),
            "MediaTrimestral": divide_to_cents("total", "n_amounts"),
        }
    )


def compute_quarterly_totals(
    filings: DataFrame, companies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the consolidated table: total and mean expense per tax key, name and quarter."""
    return with_total_and_mean(
        compute_quarterly_sums(filings, companies, by)
    ).selectExpr(*by, *CONSOLIDATED_COLUMNS)


def consolidate_by_account(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the consolidated table for all account descriptions at once.

    There are nearly as many totals as lines, so a large ledger is shuffled once, by registration, and each task both
    aggregates its lines and joins them to their company. Where company and registration map one-to-one, that sum is
    final. The remaining sums go through a second join and aggregation. If the ledger is small, or smaller than the
    registry, all sums take that general path, since the fast path would cost more than it saves.

    Skewed registrations are aggregated per input split, which spreads the largest filing across many tasks. Frequent
    descriptions are dictionary-encoded: the files store each once, but a shuffle would repeat it on every row.
    """
    lines = claims.with_amounts(
        claims.with_registration_key(ledger.filter(col("descricao").isNotNull()))
    )
    dated_lines = claims.with_period(lines.filter("reg_ans IS NOT NULL")).filter(
        "Trimestre IS NOT NULL"
    )
    dated_lines = dated_lines.withColumn("_split", spark_partition_id())
    if not exceeds_task_capacity(ledger) or scanned_bytes(ledger) < scanned_bytes(
        companies
    ):
        extra_keys = ("descricao", "_split")
        partitioned = deal_groups(
            _normalize_archive_names(dated_lines),
            ["reg_ans", *ARCHIVE_KEY, *extra_keys],
        )
        return compute_quarterly_totals(
            claims.filings(partitioned, by=extra_keys).drop("_split"),
            companies,
            by=["descricao"],
        )

    skewed_keys, company_lookup = materialize_all(
        _find_skewed_registrations(ledger), _flag_unique_registrations(companies)
    )
    dictionary = _find_frequent_descriptions(ledger)
    salted = _with_salt_bucket(
        _dictionary_encode_descriptions(dated_lines, dictionary), skewed_keys
    ).select(*_BUCKET_KEY, *PERIOD_KEY, *_ACCOUNT_KEY, "ValorDespesas")
    filings = claims.filings(
        _normalize_archive_names(deal_groups(salted, _BUCKET_KEY)),
        by=[*_ACCOUNT_KEY, "_lot"],
    )
    # A shuffle hash join avoids a sort. The build side is smaller than the ledger, and its unique keys partition evenly.
    joined = filings.join(
        company_lookup.hint("shuffle_hash"), list(_BUCKET_KEY), "left"
    )
    # Drop unsalted registrations with no valid registry row. Salted ones can only be checked by the later join.
    is_candidate = col("_sole").isNotNull() | (col("_lot") != _UNSPLIT_BUCKET)
    sums = materialize(joined.filter(is_candidate).drop("_lot", "_sole"))
    direct_totals = with_total_and_mean(sums.filter("CNPJ IS NOT NULL")).select(
        *_ACCOUNT_KEY, *CONSOLIDATED_COLUMNS
    )
    merged_totals = compute_quarterly_totals(
        sums.filter("CNPJ IS NULL").drop(*COMPANY_KEY), companies, by=_ACCOUNT_KEY
    )
    description = coalesce("descricao", get(dictionary, col("_account_no") - 1))
    return direct_totals.unionByName(merged_totals).select(
        description.alias("descricao"), *CONSOLIDATED_COLUMNS
    )


def _find_frequent_descriptions(ledger: DataFrame) -> Column:
    """Return the most frequent descriptions as an array literal, in descending order of frequency.

    Uses a fixed-size sketch over that column alone. Missed descriptions affect performance, not correctness.
    """
    top_descriptions = expr(
        f"approx_top_k(descricao, {_MAX_ENCODED_DESCRIPTIONS}, {4 * _MAX_ENCODED_DESCRIPTIONS}).item"
    )
    [descriptions] = (
        ledger.filter(octet_length("descricao") <= _MAX_ENCODED_DESCRIPTION_LENGTH)
        .select(top_descriptions)
        .first()
    )
    return lit(descriptions).cast("array<string>")


def _dictionary_encode_descriptions(lines: DataFrame, dictionary: Column) -> DataFrame:
    """Replace descriptions in ``dictionary`` with their 1-based index, ``_account_no``. Others are kept, with index 0."""
    encoded = lines.withColumn(
        "_account_no", array_position(dictionary, col("descricao"))
    )
    return encoded.withColumn(
        "descricao", when(col("_account_no") == 0, col("descricao"))
    )


def _normalize_archive_names(dated_lines: DataFrame) -> DataFrame:
    """Give all lines of a quarter one canonical archive name, such as ``3T2025``, so they aggregate together."""
    archive_name = concat_ws("T", "Trimestre", lpad("Ano", 4, "0"))
    return dated_lines.withColumns(
        {"folder_year": col("Ano"), "archive_name": archive_name}
    ).drop(*PERIOD_KEY)


def _flag_unique_registrations(companies: DataFrame) -> DataFrame:
    """Return each valid registration with its bucket and a ``_sole`` flag. Company columns are null unless it is true.

    ``_sole`` marks a one-to-one mapping: the registration has one valid registry row, and its company has no other.
    """
    valid_companies = filter_valid_companies(companies)
    per_company = valid_companies.groupBy(*COMPANY_KEY).agg(
        F.min("reg_ans").alias("reg_ans"), count("*").alias("n_rows")
    )
    single_row_companies = per_company.filter("n_rows = 1").drop("n_rows")
    # Union and aggregate instead of joining, so a registration with many registry rows is reduced before the shuffle.
    combined = valid_companies.select("reg_ans", lit(1).alias("n_rows")).unionByName(
        single_row_companies, allowMissingColumns=True
    )
    is_one_to_one = (F.sum("n_rows") == 1) & F.min("CNPJ").isNotNull()
    company_columns = (
        when(is_one_to_one, F.min(name)).alias(name) for name in COMPANY_KEY
    )
    registrations = (
        combined.filter("reg_ans IS NOT NULL")
        .groupBy("reg_ans")
        .agg(is_one_to_one.alias("_sole"), *company_columns)
    )
    return registrations.withColumn("_lot", lit(_UNSPLIT_BUCKET))


def _find_skewed_registrations(ledger: DataFrame) -> DataFrame:
    """Find registrations with too many lines for one task, reading only the registration column."""
    counts = claims.with_registration_key(ledger).groupBy("reg_ans").count()
    return counts.filter(col("count") > max_rows_per_key(ledger)).select(
        "reg_ans", lit(True).alias("_large")
    )


def _with_salt_bucket(lines: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Add the salt bucket ``_lot``. Skewed registrations get odd salts, which never collide with ``_UNSPLIT_BUCKET``."""
    flagged = skew_aware_join(
        lines, skewed_keys, "reg_ans", "left", split_left=_PARTIAL_FILING_KEY
    )
    salt = F.hash(*_PARTIAL_FILING_KEY).bitwiseOR(1)
    return flagged.withColumn(
        "_lot", when(col("_large"), salt).otherwise(_UNSPLIT_BUCKET)
    )


def compute_volatility(totals: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of each company's quarterly totals; null for a single quarter.

    The company's minimum total is subtracted before casting to double, so small variations in large totals
    are not lost to floating-point rounding.
    """
    offset_from_min = col("ValorDespesas") - F.min("ValorDespesas").over(
        Window.partitionBy(*COMPANY_KEY)
    )
    offsets = totals.select(*COMPANY_KEY, offset_from_min.cast("double").alias("swing"))
    return offsets.groupBy(*COMPANY_KEY).agg(
        bround(stddev_samp("swing"), 2).alias("DesvioPadrao")
    )


def get_rejected_companies(companies: DataFrame) -> DataFrame:
    """Return registry rows without a valid tax ID, keeping the raw ID so it can be looked up in the registry."""
    return companies.filter("NOT is_valid").selectExpr(
        "tax_id_text AS CNPJ", "reg_ans AS REG_ANS", "RazaoSocial"
    )


def find_invalid_tax_id_filers(filings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the distinct companies whose filings are excluded from the totals because of an invalid tax ID."""
    return get_rejected_companies(
        claims.filter_companies_with_filings(filings, companies)
    ).distinct()


def enrich(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Add registration, category and state from each tax key's first registry row.

    Null attributes, whether from an unmatched key or a null in the matched row, are filled with ``UNMATCHED_TEXT``.
    """
    require_columns(rows, ["CNPJ"], "the table to enrich")
    attributes = registry.first_rows(companies).select("CNPJ", *ENRICHMENT_COLUMNS)
    joined = skew_aware_join(rows, attributes, "CNPJ", "left", split_left=rows.columns)
    return joined.select(
        *rows.columns,
        *(coalesce(c, lit(UNMATCHED_TEXT)).alias(c) for c in ENRICHMENT_COLUMNS),
    )


def require_same_row_count(before: DataFrame, after: DataFrame) -> DataFrame:
    """Materialize and return ``after``, raising ``RowCountError`` if its row count differs from that of ``before``."""
    expected_count, result = run_concurrently(
        before.sparkSession, before.count, lambda: materialize(after)
    )
    actual_count = result.count()
    if actual_count != expected_count:
        raise RowCountError(f"{expected_count} rows became {actual_count}")
    return result
