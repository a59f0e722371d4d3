"""Read CSV reports: delivered summaries as typed rows, and published folders as raw records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    last,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    repeat,
    replace,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from claimtally.conventions import COMPANY_KEY, COMPANY_QUARTER_KEY, PERIOD_KEY
from claimtally.functions.money import AMOUNT_TYPE, TOTAL_TYPE, parse_amount
from claimtally.functions.text import decode_path
from claimtally.operators.ranking import with_global_row_number
from claimtally.sinks.reports import require_finished
from claimtally.sources.blocks import read_required_csv
from claimtally.workspace import materialize

_SUMMARY_HEADERS = {
    name: (name,) for name in (*COMPANY_QUARTER_KEY, "ValorDespesas", "MediaTrimestral")
}

_CSV_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\n]++)*+)\n'


def _parse_int(name: str) -> Column:
    return when(col(name).rlike(r"^[0-9]{1,9}\z"), col(name).cast("int")).alias(name)


def summary_rows(files: DataFrame) -> DataFrame:
    """Parse consolidated reports into typed rows. Only ``CNPJ`` is required; each invalid field becomes null."""
    rows = read_required_csv(files, _SUMMARY_HEADERS, required=["CNPJ"])
    return rows.select(
        "file_id",
        "row_no",
        *COMPANY_KEY,
        *map(_parse_int, PERIOD_KEY),
        parse_amount("ValorDespesas", TOTAL_TYPE).alias("ValorDespesas"),
        parse_amount("MediaTrimestral", AMOUNT_TYPE).alias("MediaTrimestral"),
    )


def _read_segments(
    spark: SparkSession, folders: tuple[str, ...], separator: str
) -> DataFrame:
    """Return the ``text`` of each non-empty delimited segment and its ``place``, the zero-based index in its file.

    Spark splits the files at every separator, so no file is loaded into memory whole. A running quote count then
    identifies separators inside quoted fields, and the fragments around them are rejoined.
    """
    require_finished(spark, *folders)
    fragments = spark.read.text(list(folders), lineSep=separator).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("id"),
        "value",
    )
    # Collapse each file split's empty fragments into one row, since only their count is needed for indexing.
    collapsed = fragments.groupBy(
        "file_path", "file_block_start", "value", expr("if(value = '', 0, id)")
    ).agg(count("*").alias("n"), F.min("id").alias("id"))
    by_file = "PARTITION BY file_path"
    preceding_splits = f"{by_file} ORDER BY file_block_start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    indexed = collapsed.selectExpr(
        "file_path",
        "value",
        "length(value) - length(replace(value, '\"')) AS n_quotes",
        f"coalesce(sum(n) OVER ({preceding_splits}), 0) + id - min(id) OVER ({by_file}, file_block_start) AS at",
    ).filter("value != ''")
    running_window = f"OVER ({by_file} ORDER BY at)"
    n_quoted_separators = f"if((sum(n_quotes) {running_window} - n_quotes) % 2 = 1, at - lag(at) {running_window}, 0)"
    restored_text = concat(repeat(lit(separator), "gap"), "value").alias("text")
    segments = (
        indexed.withColumn("gap", expr(n_quoted_separators))
        .selectExpr(
            "file_path",
            f"at - sum(gap) {running_window} AS place",
            "at",
            "gap",
            "value",
        )
        .groupBy("file_path", "place")
        .agg(collect_list(struct("at", restored_text)).alias("all"))
    )
    path_parts = split(decode_path(col("file_path")), "/")
    return segments.select(
        element_at(path_parts, -2).alias("report"),
        element_at(path_parts, -1).alias("file_name"),
        "place",
        array_join(sort_array("all")["text"], "").alias("text"),
    )


def read_published_sizes(spark: SparkSession, *folders: str) -> DataFrame:
    """Return ``report``, ``header_line`` and ``n_rows`` for reports that were published together."""
    header = expr("max(text) FILTER (WHERE place = 0) AS header_line")
    return (
        _read_segments(spark, folders, "\n")
        .groupBy("report")
        .agg(header, expr("count_if(place > 0) AS n_rows"))
    )


def read_published_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report as raw ``record_text``, with ``record_no`` numbered sequentially across its files."""
    records = materialize(_read_segments(spark, (folder,), "\n").filter("place > 0"))
    return with_global_row_number(
        records, ["file_name", "place"], "record_no"
    ).selectExpr("record_no", "text AS record_text")


def read_published_cells(
    spark: SparkSession, folder: str, key_column: str
) -> DataFrame:
    """Return each non-empty ``cell`` with its ``column_name`` and ``column_no``, keyed by its record's first field.

    The report is read field by field, so a record can have any width, and empty padding fields are never shuffled.
    """
    line_fields = regexp_extract_all(
        concat("text", lit("\n")), lit(_CSV_RECORD_PATTERN)
    )
    fields = _read_segments(spark, (folder,), ";").select(
        "*", posexplode(line_fields).alias("line", "field")
    )
    record_start = when(
        (col("place") == 0) | (col("line") > 0), struct("place", "line", "field")
    )
    first_field = last(record_start, ignorenulls=True).over(
        Window.partitionBy("file_name").orderBy("place", "line")
    )
    cells = fields.withColumn("first", first_field).selectExpr(
        "*", "int(place - first.place + 1) AS column_no", "first.line = 0 AS in_header"
    )
    header = F.max(when(col("in_header"), col("field"))).over(
        Window.partitionBy("file_name", "column_no")
    )
    data_cells = cells.withColumn("column_name", header).filter(
        "NOT in_header AND column_no > 1 AND field != ''"
    )
    key = _unquote_field(col("first.field"))
    cell = _unquote_field(col("field"))
    return data_cells.select(
        key.alias(key_column), "column_name", "column_no", cell.alias("cell")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
