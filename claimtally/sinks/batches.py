"""Incremental Parquet tables with exactly-once batch commits.

A batch writes its rows to ``<folder>/<table>/batch=<id>/`` and then creates a commit marker in
``<folder>/_committed/``. Readers load only committed batches, so partial writes are never visible and a commit is
atomic across all tables. Stored files are immutable. Each folder supports only one writer at a time.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimtally import filesystem
from claimtally.errors import ConfigurationError
from claimtally.operators.ranking import last_per_key
from claimtally.workspace import run_concurrently

# Interval, in batches, between full snapshots of a keyed table. Limits how many batches a reader has to merge.
FULL_COPY_EVERY = 16


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Batches are appended, or upserted if the table has a ``key``.

    A row matching the SQL predicate ``deleted_when`` is a tombstone that deletes its key. If ``rebuilt`` is set,
    every batch is a full snapshot and only the latest is read.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    deleted_when: str = "false"
    partition_by: tuple[str, ...] = ()
    rebuilt: bool = False


class BatchStore:
    """A store for the tables in one folder. Every batch must include a DataFrame, possibly empty, for each table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known: list[list[str]] = []

    def _markers(self) -> list[list[str]]:
        """Return the ID and label of every committed batch. After the first call only newer markers are fetched."""
        while True:
            pattern = f"{len(self._known):010d}-*" if self._known else "[0-9]*"
            new_markers = filesystem.list_names(
                self.spark, f"{self.folder}/_committed", pattern
            )
            if not new_markers:
                return self._known
            self._known += [name.split("+", 1) for name in new_markers]

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [unquote(label) for _, label in self._markers()]

    def next_label(self) -> str:
        """Return an unused label, for jobs that track their progress through the stored rows."""
        return f"batch-{len(self._markers())}"

    def require_setting(self, name: str, value: str) -> None:
        """Record a setting that the stored rows depend on, or raise if it differs from the recorded value."""
        folder = f"{self.folder}/_settings"
        marker = f"{name}={quote(value, safe='')}"
        existing_markers = filesystem.list_names(self.spark, folder, f"{name}=*")
        if not existing_markers:
            filesystem.create_marker(self.spark, f"{folder}/{marker}")
        elif existing_markers != [marker]:
            raise ConfigurationError(
                f"{self.folder} was built with {unquote(existing_markers[0])}, not {value}"
            )

    def commit(self, label: str, changes: Mapping[Table, DataFrame]) -> bool:
        """Commit a batch and return True, or return False without writing if the label is already committed."""
        labels = self.labels()
        if label in labels:
            return False
        batch_id = f"{len(labels):010d}-{uuid.uuid4().hex[:12]}"
        is_snapshot = len(labels) > 0 and len(labels) % FULL_COPY_EVERY == 0
        writes = (
            partial(self._write, table, rows, batch_id, is_snapshot)
            for table, rows in changes.items()
        )
        run_concurrently(self.spark, *writes)
        filesystem.create_marker(
            self.spark, f"{self.folder}/_committed/{batch_id}+{quote(label, safe='')}"
        )
        return True

    def _write(
        self, table: Table, rows: DataFrame, batch_id: str, is_snapshot: bool
    ) -> None:
        rows = rows.to(StructType.fromDDL(table.schema))
        if table.key and is_snapshot:
            versions = (
                self.read(table)
                .withColumn("batch", lit(0))
                .unionByName(rows.withColumn("batch", lit(1)))
            )
            rows = _resolve_current_rows(versions, table)
        rows.write.parquet(
            f"{self.folder}/{table.name}/batch={batch_id}",
            partitionBy=list(table.partition_by),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest committed batch."""
        schema = StructType.fromDDL(table.schema)
        batch_ids = [batch_id for batch_id, _ in self._markers()]
        if not batch_ids:
            return (
                self.spark.range(0)
                .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        if table.rebuilt:
            batch_ids = batch_ids[-1:]
        elif table.key:
            batch_ids = batch_ids[
                (len(batch_ids) - 1) // FULL_COPY_EVERY * FULL_COPY_EVERY :
            ]
        base_path = f"{self.folder}/{table.name}"
        reader = self.spark.read.schema(f"{table.schema}, batch string").option(
            "basePath", base_path
        )
        rows = reader.parquet(
            *(f"{base_path}/batch={batch_id}" for batch_id in batch_ids)
        )
        if table.key and len(batch_ids) > 1:
            rows = _resolve_current_rows(rows, table)
        return rows.filter(f"NOT ({table.deleted_when})").select(*schema.names)


def _resolve_current_rows(versions: DataFrame, table: Table) -> DataFrame:
    return (
        last_per_key(versions, table.key, "batch")
        .filter(f"NOT ({table.deleted_when})")
        .drop("batch")
    )
