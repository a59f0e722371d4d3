"""Corpus table readers and helpers for selecting rows without shuffling every document's text."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    nullif,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from claimtally.operators.columns import require_columns
from claimtally.sources.tables import table_path

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "url"),
    "embeddings": ("vec_id", "embedding"),
}

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from ``data_dir`` and check its required columns."""
    return require_columns(
        spark.read.parquet(table_path(data_dir, table)), _REQUIRED_COLUMNS[table], table
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal embedded in the query plan, so no Python worker is needed."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))
    )


def sanitize_text(column: Column | str = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def document_key() -> Column:
    """Build the document join key: ``doc_id`` plus a text hash to distinguish rows with duplicate or null IDs."""
    # Keep this field nullable to match persisted keys. Otherwise, joining to them adds a cast and an extra shuffle.
    text_hash = nullif(xxhash64(coalesce("text", lit(""))), lit(0))
    return struct(col("doc_id"), text_hash.alias("variant"))


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Convert documents to ``key`` and ``row`` structs. Nesting keeps input and internal column names from clashing."""
    return docs_df.select(document_key().alias("key"), struct("*").alias("row"))


def deduplicate_by_key(keyed_df: DataFrame) -> DataFrame:
    """Keep one row per key, chosen deterministically."""
    return keyed_df.groupBy("key").agg(
        min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and rows whose key is not.

    Uses a size-bounded Bloom filter as a prefilter for an exact join. The false positive rate grows with the
    number of keys (about 1 in 30 at six million keys), but there are no false negatives.
    """
    key_hash = xxhash64(key_col)
    word_idx = pmod(shiftright(key_hash, 12), lit(_BLOOM_FILTER_WORDS))
    one = lit(1).cast("long")
    first_bit, second_bit = (
        call_function("shiftleft", one, pmod(shiftright(key_hash, n), 64).cast("int"))
        for n in (0, 6)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = broadcast(
        keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_idx == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
