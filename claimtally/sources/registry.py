"""Read the published company registry: semicolon-delimited files with varying headers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from claimtally.conventions import (
    LEGACY_REGISTRY_HEADERS,
    REGISTRY_ENCODING,
    REGISTRY_HEADERS,
)
from claimtally.operators.ranking import with_global_row_number
from claimtally.sources.blocks import explode_blocks, read_csv_blocks, read_required_csv
from claimtally.workspace import materialize


def registry_records(files: DataFrame, encoding: str = REGISTRY_ENCODING) -> DataFrame:
    """Read the five registry columns as strings to preserve leading zeros, along with ``file_id`` and ``row_no``.

    A partial registry would silently drop companies from the totals, so an invalid file fails the job.
    """
    return read_required_csv(files, REGISTRY_HEADERS, REGISTRY_HEADERS, encoding)


def read_ordered_registry(
    files: DataFrame, encoding: str = REGISTRY_ENCODING
) -> DataFrame:
    """Read the files as one registry. ``registry_row`` is a (file, row) sort key, which avoids global row numbering."""
    sort_key = struct("file_id", "row_no").alias("registry_row")
    return registry_records(files, encoding).select(sort_key, *REGISTRY_HEADERS)


def build_registry_table(
    files: DataFrame, encoding: str = REGISTRY_ENCODING
) -> DataFrame:
    """Build the ``company_registry`` table for storage, numbering ``registry_row`` sequentially across the files."""
    numbered = with_global_row_number(
        materialize(read_ordered_registry(files, encoding)), ["registry_row"], "number"
    )
    return numbered.selectExpr("number AS registry_row", *REGISTRY_HEADERS)


def read_legacy_records(
    files: DataFrame, encoding: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return legacy registry records with their ``edition_date``, and rejected files with the failure reason.

    If no ``encoding`` is given, each file is read as UTF-8 when it is entirely valid UTF-8, otherwise as ISO-8859-1.
    """
    if not encoding:
        as_utf8 = "coalesce(try_validate_utf8(string(file_bytes)), decode(file_bytes, 'ISO-8859-1'))"
        files = files.withColumn("file_bytes", expr(as_utf8).cast("binary"))
    lineage = ["file_id", "edition_date"]
    headers = LEGACY_REGISTRY_HEADERS
    blocks = materialize(
        read_csv_blocks(files, lineage, headers, headers, encoding or "utf-8"),
        bulky_rows=True,
    )
    is_valid = col("problem").isNull() & col("missing").isNull()
    rejected_files = blocks.filter(~is_valid & (col("block_no") == 0)).selectExpr(
        *lineage,
        "member_name AS file_name",
        "if(problem IS NULL, 'missing_columns', 'unreadable') AS status",
        "coalesce(problem, missing) AS detail",
    )
    return explode_blocks(blocks.filter(is_valid), lineage, headers), rejected_files
