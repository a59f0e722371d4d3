"""Load raw downloads from a folder into the file DataFrames that the readers expect.

Archives and ledgers are expected under a folder named after their year, matching the publishing site's
layout: ``.../2025/3T2025.zip``. Spark holds one file in memory at a time, up to 2 GiB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when

from claimtally.conventions import ARCHIVES_PER_RUN
from claimtally.functions.periods import period_from_name
from claimtally.functions.text import decode_path
from claimtally.operators.periods import filter_latest_archives
from claimtally.operators.ranking import with_global_row_number


def _scan(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(location)
    )


def _file_name() -> Column:
    return decode_path(col("_metadata.file_name"))


def _folder_year() -> Column:
    """Extract the year from the innermost year folder, falling back to the file name and then to 0."""
    year = regexp_extract("_metadata.file_path", ".*/(20[0-9]{2})/", 1)
    return when(year != "", year.cast("int")).otherwise(
        period_from_name(_file_name(), lit(0))["Ano"]
    )


def read_binary_files(
    spark: SparkSession, location: str, pattern: str = "*"
) -> DataFrame:
    """Read a file, or a folder recursively, as ``file_id``, ``folder_year``, ``file_name`` and ``file_bytes``.

    ``file_id`` is assigned in path order, using only the file listing.
    """
    files = _scan(spark, location, pattern).select(
        "path",
        _folder_year().alias("folder_year"),
        _file_name().alias("file_name"),
        "content",
    )
    numbered = files.join(
        with_global_row_number(files.select("path"), ["path"], "file_id"), "path"
    )
    return numbered.selectExpr(
        "file_id", "folder_year", "file_name", "content AS file_bytes"
    )


def read_latest_archives(
    spark: SparkSession, folder: str, count: int = ARCHIVES_PER_RUN
) -> DataFrame:
    """Read the latest year's last archives by name as ``url``, ``folder_year``, ``archive_name`` and ``zip_bytes``.

    Archives are selected from the listing, and the name filter is pushed down to the scan before any file is opened.
    """
    archives = _scan(spark, folder, "*.zip").select(
        col("path").alias("url"),
        _folder_year().alias("folder_year"),
        _file_name().alias("archive_name"),
        col("content").alias("zip_bytes"),
    )
    return filter_latest_archives(archives, count)
