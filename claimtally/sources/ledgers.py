"""Read raw ledgers: CSV, TXT and XLSX files with varying headers, either standalone or in ZIP archives.

``.csv`` files are semicolon-delimited and ``.txt`` files are tab-delimited, both in ISO-8859-1 by default.
Only the first worksheet of a workbook is read. An invalid ledger produces no rows, reports the reason in
its status, and never affects other ledgers.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_extract

from claimtally.conventions import LEDGER_ENCODING, LEDGER_HEADERS
from claimtally.sources.blocks import (
    SPLIT_BYTES,
    explode_blocks,
    missing_columns,
    open_blocks,
)
from claimtally.sources.decoding import Decoder

DELIMITED_SUFFIXES = (".csv", ".txt")
WORKBOOK_SUFFIXES = (".xlsx",)

_LEDGER_DECODER = Decoder(LEDGER_ENCODING, columns=tuple(LEDGER_HEADERS.values()))


def filter_by_suffix(files: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Keep files whose name ends in one of the suffixes (case-sensitive)."""
    return files.filter(regexp_extract("file_name", r"\.[^.]*\z", 0).isin(*suffixes))


def with_archive_name(files: DataFrame) -> DataFrame:
    """Copy ``file_name`` to ``archive_name`` so a standalone file's period is derived the same way as an archive's."""
    return files.withColumn("archive_name", col("file_name"))


class OpenedLedgers:
    """Decoded ledgers, exposing both their rows and their per-file outcomes."""

    def __init__(self, files: DataFrame, file_columns: Sequence[str], decoder: Decoder):
        self._source = (files, file_columns)
        self._decoder = decoder
        self.lineage = (
            (*file_columns, "member_name") if decoder.zipped else tuple(file_columns)
        )
        self.blocks = _with_status(open_blocks(files, file_columns, decoder))

    def rows(self) -> DataFrame:
        """Return lineage, ``row_no`` and the four ledger columns as raw strings for every record of a valid ledger."""
        return explode_blocks(
            self.blocks.filter(col("status") == "ok"), self.lineage, LEDGER_HEADERS
        )

    def outcomes(self) -> DataFrame:
        """Return one status row per ledger and one per unreadable archive.

        ``status`` is ``bad_archive``, ``unsupported``, ``unreadable``, ``missing_columns`` or ``ok``;
        ``problem`` and ``missing`` give the details.
        """
        detail_columns = (
            "file_format",
            "status",
            "problem",
            "missing",
            "header",
            "n_bytes",
        )
        first_blocks = self.blocks.filter("block_no = 0")
        return first_blocks.selectExpr(
            *self.lineage, *detail_columns, "if(status = 'ok', n_records, 0) AS n_rows"
        )

    def failures(self) -> DataFrame:
        """Return rejected ledgers and unreadable archives, with the failure reason."""
        ignored_statuses = ["ok", "unsupported"] if self._decoder.zipped else ["ok"]
        failed = self.outcomes().filter(~col("status").isin(ignored_statuses))
        return failed.select(
            *self.lineage, "status", coalesce("problem", "missing").alias("detail")
        )

    def materialized(self) -> "OpenedLedgers":
        """Eagerly decode once, for jobs that need both rows and outcomes. Large text files are split across tasks."""
        if self._decoder.piece_bytes:
            return self
        return OpenedLedgers(
            *self._source, replace(self._decoder, piece_bytes=SPLIT_BYTES)
        )


def _with_status(blocks: DataFrame) -> DataFrame:
    status = expr("""
        CASE
          WHEN member_name IS NULL THEN 'bad_archive'
          WHEN file_format IS NULL THEN 'unsupported'
          WHEN problem IS NOT NULL THEN 'unreadable'
          WHEN missing IS NOT NULL THEN 'missing_columns'
          ELSE 'ok'
        END""")
    return blocks.withColumn("missing", missing_columns(LEDGER_HEADERS)).withColumn(
        "status", status
    )


def open_files(
    files: DataFrame, lineage: Sequence[str] = ("file_id",), **options
) -> OpenedLedgers:
    """Decode ledgers from a DataFrame with ``file_name`` and ``file_bytes`` columns.

    Spark can't push filters down into the decoder, so use the options: ``mentioning=text`` keeps only records
    with a field equal to that text, and ``with_records=False`` keeps none. ``encoding`` sets the character set.
    The decoder outputs only the four ledger columns; pass ``columns=None`` to keep all fields in the blocks.
    """
    return OpenedLedgers(files, lineage, replace(_LEDGER_DECODER, **options))


def open_archives(
    archives: DataFrame, lineage: Sequence[str] = ("archive_id",), **options
) -> OpenedLedgers:
    """Decode the ledgers in each archive of the ``zip_bytes`` column, at any folder depth.

    Members are streamed from memory and never extracted to disk. Non-ledger members, such as PDFs and nested
    archives, are skipped and do not count as failures. Accepts the same options as :func:`open_files`.
    """
    return OpenedLedgers(
        archives, lineage, replace(_LEDGER_DECODER, zipped=True, **options)
    )
