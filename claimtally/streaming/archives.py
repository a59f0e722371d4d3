"""Streaming ingestion of downloaded archives.

A *version* is a URL plus the SHA-256 digest of the bytes fetched from it. The versions table is the job's
only state, and it is committed together with the versions' claims lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2, struct

from claimtally.conventions import ARCHIVE_KEY, CLAIMS_ACCOUNT
from claimtally.functions.money import money_sum
from claimtally.incremental.layouts import FAILURE_DDL
from claimtally.operators import claims
from claimtally.operators.joins import skew_aware_join
from claimtally.sinks.batches import BatchStore, Table
from claimtally.sources.ledgers import open_archives
from claimtally.streaming.runner import StreamJob
from claimtally.workspace import materialize

VERSIONS = Table(
    "versions", "url string, sha256 string, archive_id bigint", key=("url", "sha256")
)
CLAIMS_LINES = Table(
    "claims_lines",
    """url string, sha256 string, member_name string, row_no bigint, reg_ans string, Trimestre int, Ano int,
       ValorDespesas decimal(18,2)""",
)
QUARANTINE = Table("quarantine", f"url string, sha256 string, {FAILURE_DDL}")

_VERSION_KEY = ["url", "sha256"]


def build_archive_ingest_job(account: str = CLAIMS_ACCOUNT) -> StreamJob:
    """Build a job that ingests new versions' claims lines, quarantining corrupt archives and members without failing.

    Deduplication uses only digests. The archives to decode are then selected in place by source file and row index.
    """

    def with_origin(downloads: DataFrame) -> DataFrame:
        return downloads.withColumn(
            "origin", struct("_metadata.file_path", "_metadata.row_index")
        )

    def process_batch(
        downloads: DataFrame, store: BatchStore
    ) -> dict[Table, DataFrame]:
        first_download = F.min(struct("archive_id", "origin")).alias("first")
        versions = downloads.groupBy("url", sha2("zip_bytes", 256).alias("sha256")).agg(
            first_download
        )
        new_versions = materialize(
            versions.join(store.read(VERSIONS), _VERSION_KEY, "left_anti").select(
                *_VERSION_KEY, "first.*"
            )
        )
        archives = skew_aware_join(
            downloads.select("origin", *ARCHIVE_KEY, "zip_bytes"),
            new_versions,
            "origin",
        )
        ledgers = open_archives(
            archives, [*_VERSION_KEY, *ARCHIVE_KEY], mentioning=account
        ).materialized()
        return {
            VERSIONS: new_versions,
            CLAIMS_LINES: claims.claims_lines(ledgers.rows(), account),
            QUARANTINE: ledgers.failures(),
        }

    return StreamJob(
        "quarter_archives",
        with_origin,
        process_batch,
        ("archive_id", "url", *ARCHIVE_KEY, "zip_bytes"),
    )


def summarize_ingested_versions(store: BatchStore) -> DataFrame:
    """Return each ingested version with a ``readable`` flag and the count and total amount of its stored lines."""
    combined = store.read(VERSIONS)
    for table in (CLAIMS_LINES, QUARANTINE):
        combined = combined.unionByName(store.read(table), allowMissingColumns=True)
    return combined.groupBy(*_VERSION_KEY).agg(
        (count_if(col("status") == "bad_archive") == 0).alias("readable"),
        count("row_no").alias("n_lines"),
        money_sum("ValorDespesas").alias("total"),
    )
