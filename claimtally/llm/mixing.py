"""Mix data sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the cumulative word
count of its source up to and including that document, divided by the source's target. All queues are merged by one
range sort on that time and truncated at the budget, so every prefix of the mix has the target proportions.
Everything runs in native Spark expressions, and only counts are collected to the driver.

A null source is treated like any other. Null and empty texts have size 0 and are never selected, and long texts are
never split. Rows with the same ID, text and source count as one document; a shared or null ID alone does not make
rows duplicates. Ties are broken by source name, so results are deterministic regardless of partitioning. Other
columns are never read, and empty input produces an empty mix.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from claimtally.llm.tables import document_key, deduplicate_by_key
from claimtally.operators.joins import skew_aware_join
from claimtally.operators.ranking import with_global_row_number
from claimtally.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class MixPlan(NamedTuple):
    """A data mixing plan. ``queue`` wraps the source in a struct to make it a null-safe join key."""

    sizes: DataFrame
    """``key``, ``queue`` and ``size`` of every document."""
    targets: DataFrame
    """``queue``, ``source_size`` and ``target`` of every source."""
    schedule: DataFrame
    """One row per document occurrence: ``key``, ``size``, ``epoch``, ``finish`` and ``end`` word offset in the mix."""


def _document_source_key() -> Column:
    return document_key().withField("source", col("source"))


def word_counts(docs: DataFrame) -> DataFrame:
    """Return ``key``, ``queue`` and ``size`` for every document. This is the only planning step that reads texts."""
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    sizes = docs.select(
        _document_source_key().alias("key"), size.alias("size")
    ).distinct()
    return materialize(sizes.withColumn("queue", struct("key.source")))


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = sizes.select("queue.source").distinct()
    numbered = with_global_row_number(
        sources, [col("source").asc_nulls_last()], "place"
    )
    weight = lit([float(value) for value in pattern])[
        ((col("place") - 1) % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess by weight."""
    capacity = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = capacity <= col("weight") * scale
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "queue",
                "source_size",
                least(capacity, col("weight") * scale).alias("target"),
            )
        scale = next_scale


def _with_cumulative_size(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the running total of ``size`` within each group without moving a whole group into one partition.

    Rows are range-partitioned, and each partition's running total is offset by the sum of the preceding partitions.
    The partitions are materialized because their boundaries are sampled and could change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "slice", spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*group_cols, "slice").agg(F.sum("size").alias("total"))
    cumulative_total = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    )
    offsets = totals.select(
        *group_cols, "slice", (cumulative_total - col("total")).alias("start")
    )
    window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("start") + F.sum("size").over(window)
    return partitioned.join(offsets, [*group_cols, "slice"]).select(
        *df.columns, running_total.alias(output_col)
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total word count, using each document at most ``max_epochs`` times.

    ``sizes`` comes from ``word_counts``. ``weights`` has a ``weight`` per ``source``; sources without one are
    excluded. Each source falls short of its target by less than one document, and the mix never exceeds the budget.
    """
    totals = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(struct("source").alias("queue")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "queue", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _allocate_budget(sources, budget, max_epochs)

    occurrences = sizes.filter("size > 0").withColumn(
        "epoch", explode(sequence(lit(1), lit(max_epochs)))
    )
    shuffled = occurrences.withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    positive_targets = targets.filter("target > 0").select("queue", "target")
    queued = skew_aware_join(shuffled, positive_targets, "queue", split_left=["draw"])
    cumulative = _with_cumulative_size(
        queued, ["queue"], ["epoch", "draw", "key"], "sent"
    )
    finish_times = cumulative.select(
        "key", "queue", "size", "epoch", (col("sent") / col("target")).alias("finish")
    )
    merged = _with_cumulative_size(finish_times, [], ["finish", "queue"], "end")
    return MixPlan(sizes, targets, merged.filter(col("end") <= budget).drop("queue"))


def compute_document_usage(mix: MixPlan) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words used) and ``source`` per document."""
    usage = mix.schedule.groupBy("key").agg(F.sum("size").alias("taken"))
    with_targets = skew_aware_join(mix.sizes, mix.targets, "queue", split_left=["key"])
    return with_targets.join(usage, "key", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "queue.source",
    )


def apply_mix(
    docs: DataFrame, mix: MixPlan, offset_column: str | None = None
) -> DataFrame:
    """Return each row of ``docs`` once per occurrence in the mix. Texts are shuffled once, before being replicated.

    If ``offset_column`` is set, that column holds the number of words preceding each row in the mix.
    """
    offsets = mix.schedule.groupBy("key").agg(
        collect_list(col("end") - col("size")).alias("offsets")
    )
    unique_docs = deduplicate_by_key(
        docs.select(_document_source_key().alias("key"), struct("*").alias("row"))
    )
    occurrences = unique_docs.join(offsets, "key").select(
        "row", explode("offsets").alias("offset")
    )
    if offset_column:
        occurrences = occurrences.withColumn(
            "row", col("row").withField(offset_column, col("offset"))
        )
    return occurrences.select("row.*")
