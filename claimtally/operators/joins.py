"""Equi-joins that mitigate data skew, where one join key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from claimtally.operators.sizing import (
    fits_broadcast,
    is_plain_scan,
    shuffle_partitions,
    repartition_if_small,
)
from claimtally.workspace import materialize

_SALT_BUCKETS_PER_PARTITION = 4


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    split_left: Sequence[str] = (),
    split_right: Sequence[str] = (),
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Join like ``left.join(right, key, how)`` without sending a hot key to a single task.

    The right side is broadcast if it is small enough. Otherwise each hot key is salted with a hash of the
    ``split_left`` or ``split_right`` columns, and the other side's rows for that key are replicated to every
    salt bucket. For each side that may be skewed, pass columns that distinguish rows with the same key.
    The salt is deterministic, so a retried task assigns each row to the same bucket.

    Hot keys are counted up front without computing either side twice: keys are scanned directly from the source
    files, or from ``left_keys`` if a cheaper DataFrame has the same keys. Failing both, the side is materialized.
    """
    if how not in ("inner", "left") and (how != "left_semi" or split_right):
        raise ValueError(f"a {how} join can't be balanced this way")
    if fits_broadcast(right):
        return left.join(broadcast(right), key, how)
    return salted_join(
        left,
        right,
        key,
        how,
        split_left=split_left,
        split_right=split_right,
        left_keys=left_keys,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    split_left: Sequence[str] = (),
    split_right: Sequence[str] = (),
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Run the salted shuffle join of :func:`skew_aware_join`, regardless of the right side's size."""
    # Null keys never match. A left join must still keep them, so there they are treated like any other key.
    has_key = col(key).isNotNull()
    left = left if how == "left" else left.filter(has_key)
    right = right.filter(has_key)
    if left_keys is not None and how != "left":
        left_keys = left_keys.filter(has_key)
    if split_left and left_keys is None and not is_plain_scan(left.select(key)):
        left = materialize(left)
    if split_right and not is_plain_scan(right.select(key)):
        right = materialize(right)
    hot_left = (
        find_hot_keys(left if left_keys is None else left_keys, key)
        if split_left
        else {}
    )
    hot_right = find_hot_keys(right, key) if split_right else {}
    if not (hot_left or hot_right):
        return left.join(right, key, how)

    values_sql = ", ".join(
        f"({key_hash}L, {hot_left.get(key_hash, 1)}, {hot_right.get(key_hash, 1)})"
        for key_hash in hot_left | hot_right
    )
    hot_keys = broadcast(
        left.sparkSession.sql(
            f"VALUES {values_sql} AS hot(_code, _left_pieces, _right_pieces)"
        )
    )
    is_hot = xxhash64(key) == col("_code")
    left_buckets = coalesce("_left_pieces", lit(1))
    right_buckets = coalesce("_right_pieces", lit(1))
    salted_left = left.join(hot_keys, is_hot, "left").select(
        *left.columns,
        _hash_salt(split_left, left_buckets).alias("_left_piece"),
        _explode_salts(right_buckets).alias("_right_piece"),
        (right_buckets > 1).alias("_copied"),
    )
    salted_right = right.join(hot_keys, is_hot, "left").select(
        *right.columns,
        _explode_salts(left_buckets).alias("_left_piece"),
        _hash_salt(split_right, right_buckets).alias("_right_piece"),
        lit(True).alias("_matched"),
    )
    joined = salted_left.join(salted_right, [key, "_left_piece", "_right_piece"], how)
    if how == "left":
        # A replicated row always matches in some bucket, so its replicas in empty buckets aren't unmatched rows.
        joined = joined.filter("_matched OR NOT _copied")
    return joined.drop("_left_piece", "_right_piece", "_copied", "_matched")


def _hash_salt(salt_columns: Sequence[str], n_buckets: Column) -> Column:
    return pmod(F.hash(*salt_columns), n_buckets) if salt_columns else lit(0)


def _explode_salts(n_buckets: Column) -> Column:
    return explode(sequence(lit(0), n_buckets - 1))


def find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Map the ``xxhash64`` of each hot key to the number of salt buckets it needs.

    A key is hot if it holds more than one bucket's share of the rows. Hot keys can't outnumber the buckets,
    a few per shuffle partition, which bounds what is collected and broadcast. Counting takes a single pass
    over the key column.
    """
    n_buckets = shuffle_partitions(df) * _SALT_BUCKETS_PER_PARTITION
    counts = (
        df.select(xxhash64(key).alias("code"))
        .rollup("code")
        .count()
        .filter("count > 1")
    )
    top_counts = dict(counts.orderBy(desc("count"), "code").take(n_buckets + 1))
    n_rows = top_counts.pop(None, 0)
    buckets_per_key = {
        key_hash: math.ceil(count * n_buckets / n_rows)
        for key_hash, count in top_counts.items()
    }
    return {key_hash: count for key_hash, count in buckets_per_key.items() if count > 1}


def generate_pairs(
    df: DataFrame, key: str, id_columns: Sequence[str], order_condition: Column
) -> DataFrame:
    """Return one row per pair of rows that share ``key``, as the structs ``a`` and ``b``.

    Intended for reports that list the pairs themselves, so pass only groups that must be reported.
    ``order_condition`` holds when ``a`` precedes ``b``, and ``id_columns`` identify a row within its group.
    The self-join is salted to spread a large group across tasks.
    """
    left = repartition_if_small(df).select(key, *id_columns, struct("*").alias("a"))
    right = df.select(key, F.hash(*id_columns).alias("_row"), struct("*").alias("b"))
    pairs = skew_aware_join(
        left, right, key, split_left=id_columns, split_right=["_row"]
    )
    return pairs.filter(order_condition).select(key, "a", "b")
