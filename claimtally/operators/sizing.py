"""Size-based broadcast and partitioning heuristics. None of them triggers a Spark job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Approximate ratio of a row's size in an aggregation hash table to its size in Parquet.
_MEMORY_EXPANSION_FACTOR = 16
# Approximate hash table bytes per group, and the keys per partition needed for even hash partitioning.
_BYTES_PER_GROUP = 256
_KEYS_PER_PARTITION = 16


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the tables the plan scans. Unlike the optimizer's estimate, joins don't inflate it."""
    leaves = _get_optimized_plan(df).collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan only scans, filters and projects one table, making it cheap to recompute."""
    node = _get_optimized_plan(df)
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.children().isEmpty()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(df).numShufflePartitions()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores ahead of an expensive transformation.

    An input that already fills one split per core is returned unchanged, so large inputs never
    incur this shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if scanned_bytes(df) < parallelism * _get_sql_conf(df).filesMaxPartitionBytes()
        else df
    )


def exceeds_task_capacity(df: DataFrame) -> bool:
    """Return whether the input size is known and large enough for :func:`deal_groups` to repartition."""
    input_bytes = scanned_bytes(df)
    conf = _get_sql_conf(df)
    return (
        input_bytes * _MEMORY_EXPANSION_FACTOR >= conf.filesMaxPartitionBytes()
        and input_bytes < conf.defaultSizeInBytes()
    )


def max_rows_per_key(df: DataFrame) -> int:
    """Return the maximum number of rows a key can have without skewing the partitions of :func:`deal_groups`."""
    return _get_sql_conf(df).filesMaxPartitionBytes() // (
        _BYTES_PER_GROUP * _KEYS_PER_PARTITION
    )


def deal_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` ahead of a high-cardinality aggregation (nearly as many groups as rows).

    By default, a task holds the groups of a whole input split or coalesced shuffle partition, which takes many
    times that size in memory. Scaling the partition count with the input keeps each task's aggregation state near
    ``spark.sql.files.maxPartitionBytes``, and the aggregation needs no further shuffle. All rows of a group go to
    one task, so choose keys whose groups stay small. An input of small or unknown size is returned unchanged.
    """
    input_bytes = scanned_bytes(df)
    conf = _get_sql_conf(df)
    n_partitions = (
        input_bytes * _MEMORY_EXPANSION_FACTOR // conf.filesMaxPartitionBytes() + 1
    )
    if n_partitions == 1 or input_bytes >= conf.defaultSizeInBytes():
        return df
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )
