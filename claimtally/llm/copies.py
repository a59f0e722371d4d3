"""Select a canonical document for each duplicate group, and mark or drop the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from claimtally.llm.tables import (
    to_keyed_rows,
    deduplicate_by_key,
    split_by_bloom_filter,
)
from claimtally.operators.joins import skew_aware_join
from claimtally.workspace import materialize


def select_canonical_docs(members: DataFrame) -> DataFrame:
    """Return the canonical key (``keeper``) and ``group_size`` for each key that has duplicates.

    Expects ``key``, ``group`` and ``n_rows`` columns. The canonical key has the largest ``doc_id``; nulls sort lowest.
    """
    groups = members.groupBy("group").agg(
        F.max("key").alias("keeper"), F.sum("n_rows").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"))
    return skew_aware_join(
        members, duplicate_groups, "group", split_left=["key"]
    ).select("key", "keeper", "group_size")


def mark_duplicates(docs: DataFrame, canonical_keys: DataFrame) -> DataFrame:
    """Return all rows without ``text``, adding or replacing ``keep_id``, ``group_size`` and ``kept``."""
    rows = to_keyed_rows(docs.drop("keep_id", "group_size", "kept")).withColumn(
        "row", col("row").dropFields("text")
    )
    canonical_key = coalesce("keeper", "key")
    return rows.join(canonical_keys, "key", "left").select(
        "row.*",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == col("key")).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, canonical_keys: DataFrame) -> DataFrame:
    """Keep one complete row per group. Most documents have no duplicates and bypass the shuffle."""
    canonical_keys = materialize(canonical_keys)
    candidate_rows, unique_rows = split_by_bloom_filter(
        to_keyed_rows(docs), canonical_keys, "key"
    )
    canonical_rows = candidate_rows.join(
        canonical_keys.filter("keeper != key"), "key", "left_anti"
    )
    return unique_rows.unionByName(deduplicate_by_key(canonical_rows)).select("row.*")
