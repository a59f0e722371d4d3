"""Audits of delivered ledger files: header layouts, unknown registration columns and encodings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    col,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    regexp_replace,
    transform,
)

from claimtally.conventions import LEDGER_HEADERS
from claimtally.functions.identifiers import normalize_registration_number
from claimtally.functions.text import count_high_bytes, detect_encoding
from claimtally.operators.joins import skew_aware_join
from claimtally.sources.blocks import matching_alias_sql
from claimtally.sources.ledgers import DELIMITED_SUFFIXES, open_files, filter_by_suffix
from claimtally.workspace import materialize

_REGISTRATION_HEADER = matching_alias_sql(LEDGER_HEADERS["reg_ans"])


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Return one row per file format and header, with its resolved registration alias and the years it was in use.

    Column names are joined with ``|``. Pipes and backslashes within a name are backslash-escaped, so a file that
    wrongly uses ``|`` as its delimiter is never grouped with the layout it was meant to have.
    """
    outcomes = open_files(files, ["folder_year"], with_records=False).outcomes()
    files_with_header = outcomes.filter(col("header").isNotNull())
    escaped_names = transform(
        "header", lambda name: regexp_replace(name, r"[|\\]", r"\\$0")
    )
    return files_with_header.groupBy(
        "file_format", array_join(escaped_names, "|").alias("header_names")
    ).agg(
        F.max(expr(_REGISTRATION_HEADER)).alias("reg_column"),
        bool_or(col("status") == "ok").alias("usable"),
        count("*").alias("n_files"),
        F.min("folder_year").alias("first_year"),
        F.max("folder_year").alias("last_year"),
    )


def find_registration_column_candidates(
    files: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count the values per column that match a registration, in files with no known registration header."""
    missing_key_filter = f"header IS NOT NULL AND {_REGISTRATION_HEADER} IS NULL"
    blocks = materialize(
        open_files(files, columns=None).blocks.filter(missing_key_filter),
        bulky_rows=True,
    )
    column_names = explode(array_remove(array_distinct("header"), "")).alias(
        "column_name"
    )
    headers = blocks.filter(col("block_no") == 0).select(
        column_names, lit(1).alias("n_files")
    )

    # For duplicate column names, use the leftmost, as the ledger reader does.
    cells = blocks.select("header", inline("records")).select(
        "header", "fields", column_names
    )
    value_counts = (
        cells.withColumn(
            "value", expr("get(fields, int(array_position(header, column_name)) - 1)")
        )
        .filter("value != ''")
        .groupBy("column_name", normalize_registration_number("value").alias("reg_ans"))
        .agg(count("*").alias("n_values"))
    )
    registry_keys = (
        companies.select("reg_ans").distinct().withColumn("registered", lit(True))
    )
    combined = skew_aware_join(
        value_counts, registry_keys, "reg_ans", "left"
    ).unionByName(headers, allowMissingColumns=True)
    column_stats = combined.groupBy("column_name").agg(
        count("n_files").alias("n_files"),
        expr("coalesce(sum(n_values), 0) AS n_values"),
        expr("coalesce(sum(n_values) FILTER (WHERE registered), 0) AS n_matched"),
    )
    return column_stats.withColumn("suggested", expr("n_matched * 2 > n_values"))


def detect_encodings(files: DataFrame) -> DataFrame:
    """Detect the encoding of each text ledger from its raw bytes, whether or not the file parses."""
    content = col("file_bytes")
    return filter_by_suffix(files, DELIMITED_SUFFIXES).select(
        "file_id",
        detect_encoding(content).alias("encoding"),
        length(content).cast("bigint").alias("n_bytes"),
        count_high_bytes(content).alias("n_high_bytes"),
    )
