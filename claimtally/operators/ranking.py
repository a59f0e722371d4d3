"""Row selection and ranking that scale to arbitrarily large groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from claimtally.workspace import materialize

_TOP_K_BUCKETS = 256


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order_by: Column | str,
) -> DataFrame:
    row = expr(f"struct(* EXCEPT ({', '.join(keys)}))")
    return (
        df.groupBy(*keys)
        .agg(agg_func(row, order_by).alias("_row"))
        .selectExpr(*keys, "_row.*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the full row with the minimum ``order_by`` for each key. Each task shuffles one row per key."""
    return _pick_per_key(df, keys, min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the full row with the maximum ``order_by`` for each key. Each task shuffles one row per key."""
    return _pick_per_key(df, keys, max_by, order_by)


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``place``.

    Each task shuffles only its local top ``k`` rows per group. Those are ranked in a fixed number of buckets,
    then each bucket's top ``k`` are merged, so the final ranking stays small for any number of input tasks.
    """

    def keep_top_k(rows: DataFrame, *partition_columns: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return rows.withColumn("place", rank).filter(col("place") <= k)

    bucketed = df.withColumn("_heat", spark_partition_id() % _TOP_K_BUCKETS)
    return keep_top_k(
        keep_top_k(bucketed, *keys, "_heat").drop("place", "_heat"), *keys
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into range partitions of similar size; ``_seq`` increments by one within each partition (``_slice``).

    The result is materialized because partition boundaries are sampled and would change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_seq": monotonically_increasing_id()}
        )
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    number_column: str,
    size_column: str,
) -> DataFrame:
    """Add a 1-based row number per group as ``number_column`` and the group size as ``size_column``.

    Keys must not be null. A window would sort a whole group in one task. Here a large group spans many range
    partitions, and the window processes only one count per group and partition.
    """
    sorted_df = range_partition_and_sort(df, [*keys, *order_by])
    partition_stats = sorted_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.max("_seq").alias("_last")
    )
    group_window = Window.partitionBy(*keys)
    offsets = partition_stats.select(
        *keys,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias(size_column),
    )
    with_offsets = sorted_df.join(offsets, [*keys, "_slice"])
    return with_offsets.select(
        *df.columns, (col("_seq") + col("_shift")).alias(number_column), size_column
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], number_column: str
) -> DataFrame:
    """Add a 1-based global row number as ``number_column``. Only one count per partition is collected."""
    sorted_df = range_partition_and_sort(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(count("*"), F.max("_seq")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    cumulative_rows = 0
    for partition_id, n_rows, max_seq in partition_stats:
        cumulative_rows += n_rows
        offsets[partition_id] = cumulative_rows - max_seq
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return sorted_df.select(*df.columns, (col("_seq") + offset).alias(number_column))
