"""Decode DataFrames of binary files on the executors and match them against the headers that a job expects.

Each file is decoded into *blocks*: rows that hold the file's lineage, its decode status, its header and a bounded
chunk of records. Header names are resolved once per file, so files with different layouts share one scan.
"""

import codecs
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    format_string,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from claimtally.errors import ConfigurationError
from claimtally.operators.sizing import repartition_if_small
from claimtally.sources import decoding, delimited, formats
from claimtally.sources.decoding import Decoder
from claimtally.workspace import materialize

for _module in (decoding, delimited, formats):
    cloudpickle.register_pickle_by_value(_module)

Headers = Mapping[str, Sequence[str]]

SPLIT_BYTES = 16 << 20


def open_blocks(
    files: DataFrame, lineage: Sequence[str], decoder: Decoder
) -> DataFrame:
    """Decode ``file_name`` and ``file_bytes``, or ``zip_bytes``, into blocks that carry the ``lineage`` columns.

    The bytes are read once. By default this is lazy, and each file is decoded by the task that reads it. If the
    decoder sets ``piece_bytes``, the blocks are materialized eagerly and larger text files are split across tasks.
    """
    try:
        codecs.lookup(decoder.encoding)
    except LookupError as exc:
        raise ConfigurationError(str(exc)) from exc
    name_sql, content_col = (
        ("''", "zip_bytes") if decoder.zipped else ("file_name", "file_bytes")
    )
    projected = repartition_if_small(
        files.selectExpr(*lineage, f"{name_sql} AS _name", f"{content_col} AS _content")
    )
    if not decoder.piece_bytes:
        return _decode(projected, decoder).drop("piece_no", "piece")

    with_file_ids = projected.select(monotonically_increasing_id().alias("_file"), "*")
    decoded = materialize(_decode(with_file_ids, decoder), bulky_rows=True)
    unsplit_blocks = decoded.where("piece_no IS NULL").drop(
        "_file", "piece_no", "piece"
    )
    splits = decoded.where("piece_no IS NOT NULL")
    return (
        unsplit_blocks
        if splits.isEmpty()
        else unsplit_blocks.unionByName(_decode_splits(splits, lineage, decoder))
    )


def _decode(files: DataFrame, decoder: Decoder) -> DataFrame:
    fields = files.schema.fields[:-2] + from_arrow_schema(decoding.BLOCK_FIELDS).fields
    return files.mapInArrow(decoder.decode, StructType(fields))


def _decode_splits(
    splits: DataFrame, lineage: Sequence[str], decoder: Decoder
) -> DataFrame:
    """Decode splits as if each file were read whole: row numbers are continuous, and a bad split fails its file."""
    metadata_exprs = (
        "member_name AS _member",
        "n_bytes AS _size",
        "problem AS _damage",
        "piece_no AS _piece",
    )
    files = repartition_if_small(
        splits.selectExpr("_file", *lineage, *metadata_exprs, "member_name", "piece")
    )
    blocks = materialize(
        _decode(files, replace(decoder, zipped=False, piece_bytes=None)),
        bulky_rows=True,
    )

    member_window = "PARTITION BY _file, _member"
    split_stats = blocks.where("block_no = 0").selectExpr(
        "_file",
        "_member",
        "_piece",
        f"_piece - min(_piece) OVER ({member_window}) AS pieces_before",
        f"sum(n_records) OVER ({member_window} ORDER BY _piece) - n_records AS records_before",
        f"sum(n_records) OVER ({member_window}) AS all_records",
        f"coalesce(max(_damage) OVER ({member_window}), max(problem) OVER ({member_window})) AS fault",
    )
    joined = blocks.join(split_stats, ["_file", "_member", "_piece"])
    return joined.where("fault IS NULL OR pieces_before + block_no = 0").selectExpr(
        *lineage,
        "_member AS member_name",
        "_size AS n_bytes",
        "file_format",
        "fault AS problem",
        "if(fault IS NULL, header, NULL) AS header",
        "if(fault IS NULL, all_records, NULL) AS n_records",
        "pieces_before + block_no AS block_no",
        """if(fault IS NULL, transform(records, r -> struct(r.row_no + records_before AS row_no, r.fields)), NULL)
           AS records""",
    )


def is_readable_zip(content: Column | str) -> Column:
    """Check whether the bytes are a ZIP file with a readable member list."""
    return arrow_udf(decoding.opens_as_zip, "boolean")(content)


def matching_alias_sql(aliases: Sequence[str]) -> str:
    """Build a SQL expression for the first alias present in a block's header, or null if none matches."""
    return f"get(array_intersect(array({', '.join(map(repr, aliases))}), header), 0)"


def missing_columns(headers: Headers) -> Column:
    """Return the comma-separated source names of expected columns missing from a block's header, or null if none."""
    source_names = {
        alias.lower(): alias for aliases in headers.values() for alias in aliases
    }
    missing_exprs = (
        f"if({matching_alias_sql(headers[name])} IS NULL, {source_names.get(name, name)!r}, NULL)"
        for name in headers
    )
    return expr(
        f"if(header IS NULL, NULL, nullif(concat_ws(', ', {', '.join(missing_exprs)}), ''))"
    )


def explode_blocks(
    blocks: DataFrame, lineage: Sequence[str], headers: Headers
) -> DataFrame:
    """Return one row per record with lineage, ``row_no`` and raw string columns. Empty fields become null."""
    field_exprs = (
        f"nullif(fields[{index}], '') AS {name}" for index, name in enumerate(headers)
    )
    return blocks.selectExpr(*lineage, "inline(records)").selectExpr(
        *lineage, "row_no", *field_exprs
    )


def read_csv_blocks(
    files: DataFrame,
    lineage: Sequence[str],
    headers: Headers,
    required: Collection[str],
    encoding: str,
) -> DataFrame:
    """Decode semicolon-delimited files into blocks, listing any absent ``required`` columns in ``missing``.

    In UTF-8, a leading byte order mark is dropped.
    """
    codec = "utf-8-sig" if encoding.lower() in ("utf-8", "utf8") else encoding
    blocks = open_blocks(
        files,
        lineage,
        Decoder(codec, file_format="csv", columns=tuple(headers.values())),
    )
    return blocks.withColumn(
        "missing", missing_columns({name: headers[name] for name in required})
    )


def read_required_csv(
    files: DataFrame,
    headers: Headers,
    required: Collection[str],
    encoding: str = "utf-8",
) -> DataFrame:
    """Read rows from semicolon-delimited files that are required inputs for a job.

    A file that is unreadable or lacks a required column fails the job with an error that names the file.
    """
    blocks = read_csv_blocks(files, ["file_id"], headers, required, encoding)
    error_reason = expr(
        "coalesce('is unreadable: ' || problem, 'lacks the columns ' || missing)"
    )
    raise_expr = raise_error(
        format_string("file %s (file_id %s) %s", "member_name", "file_id", error_reason)
    )
    validated = blocks.withColumn(
        "records", when(error_reason.isNull(), col("records")).otherwise(raise_expr)
    )
    return explode_blocks(validated, ["file_id"], headers)
