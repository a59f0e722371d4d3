"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimtally import filesystem
from claimtally.errors import ConfigurationError

# Spark reads thousands of rows from a row group at once, regardless of row size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}

_temp_folders: ContextVar[list[str]] = ContextVar("short_lived_folders")
_materialized_dfs: WeakSet[DataFrame] = WeakSet()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimtally-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no explicit output location."""
    return f"{shared_folder(spark)}/claimtally/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, bulky_rows: bool = False) -> DataFrame:
    """Compute a DataFrame once and persist it as Parquet until the application ends.

    Besides truncating the lineage, this gives the optimizer accurate size statistics and enables
    downstream column pruning. Set ``bulky_rows`` if a single row can hold megabytes. A DataFrame
    previously returned by this function is not written again.
    """
    if df in _materialized_dfs:
        return df
    spark = df.sparkSession
    folder = new_folder(spark, "scratch")
    filesystem.create_scratch_folder(spark, folder)
    _temp_folders.get([]).append(folder)
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS if bulky_rows else {}).mode(
        "append"
    ).parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized_dfs.add(materialized_df)
    return materialized_df


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that long-running jobs don't accumulate scratch files."""
    folders: list[str] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            filesystem.remove_scratch_folder(spark, folder)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
