"""Run streaming jobs on a landing directory, or replay a historical table through them."""

import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimtally import filesystem
from claimtally.sinks.batches import BatchStore, Table
from claimtally.sources.tables import (
    conform_to_schema,
    declared_types,
    schema_ddl,
    table_path,
)
from claimtally.workspace import is_local, short_lived_tables

FILES_PER_BATCH = 10_000

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_WILDCARD = re.compile(r"[][*?{}\\]")
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """The source, transformation and sink of a streaming job.

    ``changes`` transforms the stream of the ``source`` table into the rows updated by each micro-batch, and
    ``to_tables`` maps those rows to output tables. If ``columns`` is set, only those input columns are required.
    """

    source: str
    changes: Callable[[DataFrame], DataFrame]
    to_tables: Callable[[DataFrame, BatchStore], Mapping[Table, DataFrame]]
    columns: tuple[str, ...] = ()


def make_table_sink(
    table: Table,
) -> Callable[[DataFrame, BatchStore], Mapping[Table, DataFrame]]:
    """Return a ``to_tables`` callback that routes each micro-batch to ``table`` unchanged."""
    return lambda batch_df, _: {table: batch_df}


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset config keys.

    A query copies the session config when it starts, so the defaults are only needed until then.
    """
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # There is one state store per shuffle partition, and Spark's default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    spark: SparkSession,
    job: StreamJob,
    landing_dir: str,
    store_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    file_pattern: str = "*",
) -> StreamingQuery:
    """Start a job on the Parquet files arriving in ``landing_dir``, resuming from its checkpoint.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running; otherwise it stops after processing
    the available files. The checkpoint, state and output tables are all stored in ``store_dir``. Commits are
    idempotent, so a batch retried after a failure is written only once.
    File names must not contain any of ``*?[]{}``: Spark reads a batch with such a name more than once.
    """
    store = BatchStore(spark, store_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"stream-{batch_id}"
        if label in store.labels():
            # The batch is already committed, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with short_lived_tables(spark):
                store.commit(label, job.to_tables(batch_df, store))

    reader = spark.readStream.schema(schema_ddl(job.source, job.columns)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    source_df = reader.options(
        maxFileAge="36500d", pathGlobFilter=file_pattern
    ).parquet(landing_dir)
    writer = (
        job.changes(source_df)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _query_start_lock, _use_state_defaults(spark):
        return writer.option("checkpointLocation", f"{store_dir}/_checkpoint").start()


def replay(
    spark: SparkSession,
    job: StreamJob,
    data_dir: str,
    store_dir: str,
    min_batches: int = 3,
) -> BatchStore:
    """Replay a job's entire source table in at least ``min_batches`` micro-batches and return the job's store.

    The job stops after the first file to surface configuration errors early, then resumes with the remaining files.
    An interrupted replay resumes from its checkpoint.
    """
    source_dir = _prepare_source_files(
        spark,
        job,
        table_path(data_dir, job.source),
        f"{store_dir}/_replay",
        min_batches,
    )
    files = (
        spark.read.schema(schema_ddl(job.source, job.columns))
        .parquet(source_dir)
        .inputFiles()
    )
    first_file = unquote(min(files).rpartition("/")[2])
    files_per_batch = max(1, min(len(files) // min_batches, FILES_PER_BATCH))
    # Spark also applies the glob filter to retried batches, so it must never be narrowed between runs.
    is_first_run = not filesystem.list_names(spark, f"{store_dir}/_checkpoint/offsets")
    for pattern in (first_file, "*") if is_first_run else ("*",):
        start(
            spark,
            job,
            source_dir,
            store_dir,
            files_per_batch=files_per_batch,
            file_pattern=pattern,
        ).awaitTermination()
    return BatchStore(spark, store_dir)


def _prepare_source_files(
    spark: SparkSession,
    job: StreamJob,
    source_path: str,
    staging_dir: str,
    min_files: int,
) -> str:
    """Return a directory usable as a streaming file source, preferring the table's own location.

    A file source never splits a file across batches and uses names as is. A table with too few files, a mismatched
    schema or glob characters in its paths is therefore rewritten once to ``staging_dir``, with the same rows.
    """
    if not filesystem.list_names(spark, staging_dir):
        source_df = spark.read.parquet(source_path)
        files = source_df.inputFiles()
        schema_matches = declared_types(job.source, job.columns).items() <= set(
            source_df.dtypes
        )
        if (
            schema_matches
            and len(files) >= max(min_files, 2)
            and not any(_WILDCARD.search(unquote(f)) for f in files)
        ):
            return source_path
        temp_dir = f"{staging_dir}-draft-{uuid.uuid4().hex}"
        conform_to_schema(source_df, job.source, job.columns).repartition(
            max(min_files, len(files))
        ).write.parquet(temp_dir)
        filesystem.rename(spark, temp_dir, staging_dir)
    return staging_dir
