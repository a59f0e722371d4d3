"""Find all pairs of normalized strings within two edits of each other, without a cross join.

Two edits involve at most four distinct characters, and removing those from both strings makes them
equal. Each character gets a five-bit code and each string 31 signatures: one per five-bit mask, built by
removing the characters whose code has even parity under it. Any four codes are even under some mask, so
every true match shares a signature (after Pagh, "Locality-sensitive hashing without false negatives", 2016).

Signatures serve as blocking keys. Each keeps about half of the characters from across the string, so common
words such as a legal suffix don't cause collisions. Blocks that are still too large skip pairwise comparison.
Their strings are matched on deletion variants (up to two characters deleted), which only similar strings share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
)

from claimtally.operators.joins import skew_aware_join, salted_join
from claimtally.operators.sizing import repartition_if_small
from claimtally.workspace import materialize

MAX_EDITS = 2

# Up to this block size, pairwise comparison is cheaper than shuffling deletion variants.
LARGE_BLOCK_THRESHOLD = 512
# The threshold assumes this string length. The variant count is quadratic in length, so the threshold scales too.
_USUAL_LENGTH = 32

# Ordered roughly by frequency in Portuguese, so that common letters get linearly independent codes.
_ALPHABET = "AEOSRIDNCMTULPGBVFHQZJXKWY0123456789"


def get_masked_alphabets() -> list[str]:
    """Return the characters to remove for each mask's signature."""
    codes, code = {}, 1
    for char in _ALPHABET:
        codes[char] = code
        # Successive powers in GF(32): any five consecutive codes are linearly independent.
        code = (code << 1) ^ (0b100101 if code & 0b10000 else 0)
    return [
        "".join(c for c in _ALPHABET if (codes[c] & mask).bit_count() % 2 == 0)
        for mask in range(1, 32)
    ]


def _signatures() -> Column:
    hashes = (
        f"xxhash64({n}, regexp_replace(text, '[{chars}]+', ''))"
        for n, chars in enumerate(get_masked_alphabets())
    )
    return expr(f"array({', '.join(hashes)})")


def _deletion_keys(texts: DataFrame) -> DataFrame:
    """Hash every distinct variant with up to two characters deleted, per ``text_id``."""

    def delete_char_sql(text: str, position: str) -> str:
        return f"concat(left({text}, {position} - 1), substr({text}, {position} + 1))"

    # Deleting the position past the end leaves the string unchanged.
    first_positions = repartition_if_small(
        texts.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
    )
    variants = first_positions.selectExpr(
        "text_id", "i", f"{delete_char_sql('text', 'i')} AS rest"
    )
    second_positions = variants.selectExpr(
        "*", "explode(sequence(least(i, length(rest) + 1), length(rest) + 1)) AS j"
    )
    return second_positions.selectExpr(
        "text_id", f"xxhash64({delete_char_sql('rest', 'j')}) AS key"
    ).distinct()


def _self_join_on_key(df: DataFrame, column: str) -> DataFrame:
    """Return pairs of ``column`` values that share a ``key``, with ``<column>1`` less than ``<column>2``."""
    left, right = (
        df.selectExpr("key", f"{column} AS {column}{side}") for side in (1, 2)
    )
    pairs = salted_join(
        left,
        right.hint("merge"),
        "key",
        split_left=[f"{column}1"],
        split_right=[f"{column}2"],
    )
    return pairs.filter(f"{column}1 < {column}2").drop("key")


def _find_large_block_candidates(texts: DataFrame) -> DataFrame:
    """Find pairs that share a deletion variant. Variants are numerous, so they carry an ID instead of the string."""
    texts_with_id = materialize(
        texts.withColumn("text_id", monotonically_increasing_id())
    )
    id_pairs = _self_join_on_key(
        materialize(_deletion_keys(texts_with_id)), "text_id"
    ).distinct()
    text_pairs = id_pairs.join(texts_with_id.toDF("a", "text_id1"), "text_id1").join(
        texts_with_id.toDF("b", "text_id2"), "text_id2"
    )
    return text_pairs.selectExpr("least(a, b) AS text1", "greatest(a, b) AS text2")


def find_near_matches(
    texts: DataFrame, crowd_size: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return ``text1``, ``text2`` and ``distance`` for every pair of distinct ``text`` values within two edits.

    Values must consist of upper-case ASCII letters and digits. There are no false negatives.
    """
    distinct_texts = repartition_if_small(texts.select("text").distinct())
    signatures = materialize(
        distinct_texts.select("text", explode(_signatures()).alias("key"))
    )
    max_block_size = crowd_size * greatest(
        avg(F.pow(length("text") / _USUAL_LENGTH, 2)), lit(1)
    )
    blocks = signatures.groupBy("key").agg(
        count("*").alias("n_texts"), (count("*") > max_block_size).alias("crowded")
    )
    candidate_blocks = materialize(blocks.filter("n_texts > 1"))
    block_rows = materialize(
        skew_aware_join(signatures, candidate_blocks, "key", split_left=["text"])
    )
    candidates = _self_join_on_key(block_rows.filter("NOT crowded"), "text")
    large_block_rows = block_rows.filter("crowded")
    if not large_block_rows.isEmpty():
        candidates = candidates.union(
            _find_large_block_candidates(large_block_rows.select("text").distinct())
        )
    with_distance = candidates.withColumn(
        "distance", levenshtein("text1", "text2", MAX_EDITS)
    )
    return with_distance.filter("distance > 0").distinct()
