"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer ID (``name``).
Adjacent IDs are paired and the pairs assigned IDs in the same way, until each text is reduced to a single ID.
Hashes are only used for partitioning. IDs come from comparing the actual values, so two texts share a group only
if they are byte-for-byte identical.

Both operators handle edge cases the same way. Null is treated as empty text, and longer texts only need more
iterations. Among identical texts, the largest ``doc_id`` is kept, with nulls sorting lowest. Rows with the same
``doc_id`` but different text are distinct documents; rows that match on both are duplicates. Other columns pass
through regardless of their names, and empty input produces empty output.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    rank,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from claimtally.llm.copies import (
    select_canonical_docs,
    drop_duplicates,
    mark_duplicates,
)
from claimtally.llm.tables import document_key, literal_table
from claimtally.operators.joins import find_hot_keys
from claimtally.workspace import materialize

BLOCK_BYTES = 4096


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into one row per block. Empty text produces a single empty block."""
    texts = docs.select(
        document_key().alias("key"),
        coalesce("text", lit("")).cast("binary").alias("bytes"),
    )
    n_parts = greatest(ceil(length("bytes") / block_bytes), lit(1)).cast("int")
    blocks = transform(
        sequence(lit(0), col("n_parts") - 1),
        lambda i: substring("bytes", i * block_bytes + 1, block_bytes),
    )
    return texts.withColumn("n_parts", n_parts).select(
        "key",
        lit(1).cast("long").alias("n_rows"),
        "n_parts",
        posexplode(blocks).alias("position", "value"),
    )


def _assign_value_ids(parts: DataFrame) -> DataFrame:
    """Replace each distinct ``value`` with a unique ID (``name``) built from its bucket and its rank in that bucket.

    Hot values that are too frequent for one task are salted across several buckets. Each bucket emits the ID it
    assigned, and the minimum becomes the canonical ID. This mapping has only a few rows per shuffle partition.
    """
    hot_keys = [
        {"code": key_hash, "pieces": n_salts}
        for key_hash, n_salts in find_hot_keys(parts, "value").items()
    ]
    hot_keys_df = broadcast(
        literal_table(parts.sparkSession, hot_keys, "code bigint, pieces int")
    )
    salt = pmod(F.hash("key", "position"), "pieces")
    hashed = parts.withColumn("code", xxhash64("value")).join(
        hot_keys_df, "code", "left"
    )
    window = Window.partitionBy("bucket").orderBy("value")
    is_first_hot_row = col("pieces").isNotNull() & (
        row_number().over(window) == rank().over(window)
    )
    parts_with_ids = materialize(
        hashed.withColumn("bucket", F.hash("code", salt).cast("long")).select(
            "key",
            "n_rows",
            "n_parts",
            "position",
            (shiftleft("bucket", 32) + dense_rank().over(window)).alias("name"),
            when(is_first_hot_row, col("value")).alias("value"),
        )
    )
    if not hot_keys:
        return parts_with_ids.drop("value")
    min_id = F.min("name").over(Window.partitionBy("value"))
    id_mapping = parts_with_ids.filter("value IS NOT NULL").select(
        "name", min_id.alias("least")
    )
    joined = parts_with_ids.drop("value").join(broadcast(id_mapping), "name", "left")
    return joined.withColumn("name", coalesce("least", "name")).drop("least")


def _pair_adjacent_ids(parts_with_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next iteration's values. An unpaired trailing ID is padded with null."""
    is_left = col("position") % 2 == 0
    grouped = parts_with_ids.groupBy(
        "key",
        shiftright(col("n_parts") + 1, 1).alias("n_parts"),
        shiftright("position", 1).alias("position"),
    )
    pair = struct(
        F.max(when(is_left, col("name"))).alias("a"),
        F.max(when(~is_left, col("name"))).alias("b"),
    )
    return grouped.agg(
        F.sum(when(is_left, col("n_rows"))).alias("n_rows"), pair.alias("value")
    )


def group_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's ``key``, ``n_rows`` and ``group`` (its final ID and the level that assigned it)."""
    level_results = []
    parts = _blocks(docs, block_bytes)
    for level in count():
        parts_with_ids = _assign_value_ids(parts)
        group_id = struct(lit(level).alias("level"), "name")
        level_results.append(
            parts_with_ids.filter("n_parts = 1").select(
                "key", group_id.alias("group"), "n_rows"
            )
        )
        remaining = parts_with_ids.filter("n_parts > 1")
        if remaining.isEmpty():
            break
        parts = _pair_adjacent_ids(remaining)
    return materialize(
        reduce(DataFrame.union, level_results)
        .groupBy("key", "group")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def mark_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark exact duplicates, replacing ``text`` with ``keep_id`` (the canonical document), ``group_size`` and ``kept``.

    Repeated rows all count toward ``group_size`` and get the same ``kept`` flag.
    """
    return mark_duplicates(
        docs, select_canonical_docs(group_exact_duplicates(docs, block_bytes))
    )


def drop_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per distinct text."""
    return drop_duplicates(
        docs, select_canonical_docs(group_exact_duplicates(docs, block_bytes))
    )
