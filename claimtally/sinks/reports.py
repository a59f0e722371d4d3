"""CSV reports formatted for spreadsheets in the Brazilian locale.

A report is a folder of part files named in sort order. Each file is UTF-8 with a byte order mark and a header,
uses ``;`` as the delimiter and LF line endings, and formats amounts with a decimal comma and two decimal
places. Fields are quoted only when necessary. An empty report is a single header-only file.
A ``_STATUS`` file in the same folder records which run wrote the report and whether it finished.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when
from pyspark.sql.types import FractionalType

from claimtally import filesystem
from claimtally.errors import ConfigurationError, UnfinishedReportError
from claimtally.functions.money import format_decimal_comma
from claimtally.workspace import run_concurrently

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Spreadsheets are limited to 1,048,576 rows.
_RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a first field that starts with the comment character, so use one that is quoted anyway.
    "comment": ";",
    "maxRecordsPerFile": _RECORDS_PER_FILE,
}

_PART_NAME = "part-{:06d}.csv"
_STATUS_FILE = "_STATUS"
_MANAGED_FILE_PATTERN = re.compile(rf"part-[0-9]+\.csv|{_STATUS_FILE}")


class Publishable(Protocol):
    """The interface a report must implement for :func:`publish`."""

    def write(self, staging_dir: str) -> list[str]:
        """Write the report to a new directory and return its file paths (at least one) in order."""

    def emptied(self) -> "Publishable":
        """Return a copy of the report with the same header and no records."""


@dataclass(frozen=True)
class Report:
    """A DataFrame to be written sorted by ``order``, without its ``hidden`` columns."""

    rows: DataFrame
    order: Sequence[str] = ()
    hidden: Sequence[str] = ()

    def write(self, staging_dir: str) -> list[str]:
        spark = self.rows.sparkSession
        df = (self.rows.orderBy(*self.order) if self.order else self.rows).drop(
            *self.hidden
        )
        amount_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, FractionalType)
        ]
        first_col, *other_cols = df.columns
        formatted = df.withColumns(
            {name: format_decimal_comma(col(name)) for name in amount_cols}
        )
        formatted.toDF(BYTE_ORDER_MARK + first_col, *other_cols).write.options(
            **_CSV_OPTIONS
        ).csv(staging_dir)
        part_names = sorted(
            filesystem.list_names(spark, staging_dir, "part-*"),
            key=_parse_part_file_name,
        )
        return [f"{staging_dir}/{name}" for name in part_names]

    def emptied(self) -> "Report":
        return replace(self, rows=self.rows.limit(0))


def _parse_part_file_name(file_name: str) -> tuple[int, ...]:
    return tuple(
        map(int, re.fullmatch(r"part-([0-9]+)-.*c([0-9]+)\.\w+", file_name).groups())
    )


def escape_csv_field(text: Column) -> Column:
    """Escape a CSV field, quoting it if it contains a delimiter, quote or line break. Null becomes an empty string."""
    quoted = concat(lit('"'), F.replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[;"\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def publish(
    spark: SparkSession, output_dir: str, reports: dict[str, Publishable]
) -> list[str]:
    """Write each report to ``output_dir/<name>``, overwriting its previous version, and return those folders.

    All reports are staged first. If staging fails, the error is raised and the previous reports remain intact.
    Every report is marked as unfinished while its files are replaced, so an interrupted commit is detectable.
    Nothing is written if any target folder contains files that do not belong to a previous report.
    """
    folders = [f"{output_dir}/{name}" for name in reports]
    existing_files = [
        filesystem.list_names(spark, folder, "[^.]*") for folder in folders
    ]
    for name, folder, entries in zip(reports, folders, existing_files):
        if not re.fullmatch(r"[^./_][^/]*", name):
            raise ConfigurationError(f"{name!r} can't be the name of a report")
        if unmanaged_files := [
            entry for entry in entries if not _MANAGED_FILE_PATTERN.fullmatch(entry)
        ]:
            raise ConfigurationError(
                f"{folder} holds {unmanaged_files[0]}, which is no part of a report"
            )

    run_id = uuid.uuid4().hex
    staging_dir = f"{output_dir}/_drafts-{run_id}"
    filesystem.create_scratch_folder(spark, staging_dir)
    try:
        steps = (
            partial(_stage_report, spark, reports[name], f"{staging_dir}/{name}", files)
            for name, files in zip(reports, existing_files)
        )
        staged_parts = run_concurrently(spark, *steps)
        run_concurrently(
            spark,
            *(
                partial(_write_status, spark, folder, f"unfinished {run_id}")
                for folder in folders
            ),
        )
        run_concurrently(
            spark,
            *(
                partial(_commit_staged_files, spark, *args)
                for args in zip(staged_parts, folders)
            ),
        )
        run_concurrently(
            spark,
            *(
                partial(_write_status, spark, folder, f"finished {run_id}")
                for folder in folders
            ),
        )
    finally:
        filesystem.remove_scratch_folder(spark, staging_dir)
    return folders


def _stage_report(
    spark: SparkSession, report: Publishable, folder: str, earlier: Sequence[str]
) -> dict[str, str]:
    """Stage a report and map each part name to its staged path. Stale parts get a header-only replacement."""
    parts = {
        _PART_NAME.format(index): staged_path
        for index, staged_path in enumerate(report.write(f"{folder}/full"))
    }
    if stale_parts := set(earlier) - {_STATUS_FILE, *parts}:
        [header_file] = report.emptied().write(f"{folder}/empty")
        for part in stale_parts:
            parts[part] = f"{folder}/{part}"
            filesystem.copy_file(spark, header_file, parts[part])
    return parts


def _commit_staged_files(
    spark: SparkSession, parts: dict[str, str], folder: str
) -> None:
    for part, staged_path in parts.items():
        filesystem.replace_file(spark, staged_path, f"{folder}/{part}")


def _write_status(spark: SparkSession, folder: str, status: str) -> None:
    filesystem.write_text(spark, f"{folder}/{_STATUS_FILE}", f"{status}\n")


def require_finished(spark: SparkSession, *folders: str) -> None:
    """Raise :class:`UnfinishedReportError` unless all these reports were published by the same completed run."""
    statuses = {
        filesystem.read_text(spark, f"{folder}/{_STATUS_FILE}") or ""
        for folder in folders
    }
    if len(statuses) > 1 or not all(
        status.startswith("finished ") for status in statuses
    ):
        raise UnfinishedReportError(
            f"publishing did not finish in one run for {', '.join(folders)}; publish again"
        )
