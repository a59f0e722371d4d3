"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Two documents share an edge if the probability Jaccard similarity of their weighted word shingles is at or above the
threshold. Each connected component is a duplicate cluster. Candidate pairs are never materialized:

1. Documents with identical shingles collapse into one *node*. Nodes that match in a band share a *bucket*.
2. Each node is assigned to one leader, the most central node in its buckets. A leader's followers are compared in
   tiles of bounded size, and connected nodes get the same *label*. This resolves even a very large cluster of
   near-duplicates in linear time.
3. Boilerplate shared by many different texts produces oversized buckets. In those, shingles are counted and a label
   is pruned if its shared shingles weigh too little to reach the threshold with any other. This is also linear.
4. In every bucket that still has multiple labels, the nodes outside the dominant label are compared with all of its
   nodes, again in tiles. Every pair that shares a bucket is therefore verified, ruled out or known to be connected.

Words are split on whitespace and case-insensitive, so null, empty and blank texts are all duplicates. A text shorter
than one shingle only matches the same words, and long texts are not truncated. Each cluster keeps its largest
``doc_id``, with null sorting lowest. Rows with the same ID but different text are distinct documents; rows that match
on both are duplicates. Other columns pass through regardless of name, and empty input produces an empty result.
"""

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimtally.llm.batches import map_texts, slice_ranges
from claimtally.llm.copies import (
    select_canonical_docs,
    drop_duplicates,
    mark_duplicates,
)
from claimtally.llm.probminhash import (
    band_keys,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
    weighted_shingles,
)
from claimtally.llm.tables import document_key, split_by_bloom_filter, sanitize_text
from claimtally.operators.components import connected_components
from claimtally.operators.joins import skew_aware_join
from claimtally.workspace import materialize, materialize_all

_TEXT_BATCH_SIZE = 1024


class Settings(NamedTuple):
    """Near-duplicate detection parameters.

    With the defaults, the false negative rate is 0.0007 at the threshold and 0.00000001 at a similarity of 0.9.

    A chunk is one side of a tile. The chunk limits only control task size; they never restrict what is compared.
    Once a bucket has more than ``crowd_chunks`` chunks outside its dominant label, counting its shingles is cheaper
    than replicating its texts to all their tiles. This setting does not affect the resulting clusters.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    slots_per_band: int = 6
    chunk_texts: int = 256
    chunk_bytes: int = 1 << 20
    crowd_chunks: int = 8


def _make_sketch_fn(settings: Settings) -> Callable[[pa.Array], pa.Array]:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        nodes, keys = [], []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts.slice(start, _TEXT_BATCH_SIZE)
            shingles = weighted_shingles(batch, settings.shingle_words)
            nodes += [
                hashlib.blake2b(b"".join(shingles.of(i)), digest_size=16).digest()
                for i in range(len(batch))
            ]
            keys.append(
                band_keys(
                    compute_signatures(
                        shingles, settings.bands * settings.slots_per_band
                    ),
                    settings.bands,
                )
            )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * settings.bands
        buckets = pa.ListArray.from_arrays(offsets, np.concatenate(keys).ravel())
        return pa.StructArray.from_arrays(
            [pa.array(nodes), buckets], ["node", "buckets"]
        )

    return compute_sketches


def _merge_connected_labels(
    texts: pa.Array, labels: list[bytes], settings: Settings
) -> list[bytes]:
    """Merge the labels of connected texts. Each component takes the label that appears first in the list."""
    shingles = weighted_shingles(texts, settings.shingle_words)
    candidate_mask = np.triu(similarity_upper_bounds(shingles) >= settings.threshold, 1)
    first_row_by_label = {}
    roots = np.array(
        [first_row_by_label.setdefault(label, row) for row, label in enumerate(labels)]
    )
    for a in np.flatnonzero(candidate_mask.any(axis=1)):
        for b in np.flatnonzero(candidate_mask[a] & (roots != roots[a])):
            if (
                roots[a] != roots[b]
                and similarity(shingles, a, b) >= settings.threshold - 1e-9
            ):
                roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    return [labels[root] for root in roots]


def _n_chunks(load: Column | str) -> Column:
    return ceil(load).cast("int")


def _assign_chunk(n_chunks: Column | str) -> Column:
    return pmod(xxhash64("node"), n_chunks).cast("int")


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``n_nodes``, ``node`` and ``load`` for each member of a bucket with multiple nodes."""
    nodes = sketches.groupBy("node").agg(
        first("buckets").alias("buckets"), F.max("load").alias("load")
    )
    entries = materialize(nodes).select(
        "node", "load", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(count("*").alias("n_nodes")).filter("n_nodes > 1")
    )
    return materialize(
        skew_aware_join(
            split_by_bloom_filter(entries, shared_buckets, "bucket")[0],
            shared_buckets,
            "bucket",
            split_left=["node"],
        )
    )


def _get_candidate_texts(
    docs: DataFrame, sketches: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one ``text`` per ``node`` that shares a bucket. The other texts (the vast majority) are not shuffled."""
    candidate_keys = materialize(
        sketches.groupBy("node")
        .agg(F.max("key").alias("key"))
        .join(members, "node", "left_semi")
    )
    texts = split_by_bloom_filter(
        docs.select(document_key().alias("key"), "text"), candidate_keys, "key"
    )[0]
    return (
        texts.dropDuplicates(["key"])
        .join(candidate_keys, "key")
        .select("node", sanitize_text().alias("text"))
    )


def _leaders(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``load`` and ``leader``.

    The leader is the node with the largest total bucket size among all members of this node's buckets.
    """
    node_scores = members.groupBy("node").agg(
        struct(F.sum("n_nodes").alias("company"), "node").alias("bid")
    )
    bucket_leaders = materialize(
        members.join(node_scores, "node")
        .groupBy("bucket")
        .agg(F.max("bid").alias("bid"))
    )
    leader_candidates = skew_aware_join(
        members, bucket_leaders, "bucket", split_left=["node"]
    )
    return leader_candidates.groupBy("node", "load").agg(
        F.max("bid")["node"].alias("leader")
    )


def _label_followers(
    followers: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Assign each ``node`` a connected node as its ``label``. Each leader is replicated to all of its chunks."""

    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("guest", "descending"), ("node", "ascending")])
        labels = _merge_connected_labels(
            tile["text"].combine_chunks(), tile["node"].to_pylist(), settings
        )
        return pa.table(
            {"node": tile["node"], "label": pa.array(labels, pa.binary())}
        ).slice(1)

    chunk_counts = materialize(
        followers.groupBy("leader").agg(_n_chunks(F.sum("load")).alias("n_chunks"))
    )
    assignments = skew_aware_join(
        followers, chunk_counts, "leader", split_left=["node"]
    ).select(
        "leader",
        _assign_chunk("n_chunks").alias("chunk"),
        "node",
        lit(False).alias("guest"),
    )
    leader_replicas = chunk_counts.selectExpr(
        "leader", "explode(sequence(0, n_chunks - 1))", "leader AS node", "true"
    )
    tiles = (
        assignments.union(leader_replicas)
        .join(texts, "node")
        .groupBy("leader", "chunk")
    )
    return tiles.applyInArrow(label_tile, "node binary, label binary")


def _pool_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``node``, ``label``, ``load`` and assigned ``pool`` for buckets that still have multiple labels.

    A large cluster of near-duplicates fills one bucket per band, each containing the node used as its label.
    Those buckets are merged into one pool so the cluster is shuffled only once. Every other bucket is its own pool.
    """
    labelled = materialize(members.join(labels, "node").drop("n_nodes"))
    label_loads = labelled.groupBy("bucket", "label").agg(
        expr("sum(load) AS load"), expr("any(node = label) AS home")
    )
    buckets = label_loads.groupBy("bucket").agg(
        count("*").alias("n_labels"), expr("max((load, label, home)) AS main")
    )
    pools = buckets.filter("n_labels > 1").selectExpr(
        "bucket", "(main.label, if(main.home, NULL, bucket)) AS pool"
    )
    pooled = skew_aware_join(
        labelled, materialize(pools), "bucket", split_left=["node"]
    )
    return materialize(pooled.drop("bucket").distinct())


def _find_isolated_labels(labelled_texts: DataFrame, settings: Settings) -> DataFrame:
    """Return the hash (``code``) of each label whose texts cannot match any input text with a different label.

    The similarity of two texts is bounded by the weight either has in their shared shingles. It is therefore also
    bounded by the sum of a label's maximum weight per shingle, over the shingles it shares with any other label.
    """

    def compute_shingle_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_ranges(batch["text"]):
                hashes, weights, bounds = weighted_shingles(
                    batch["text"][start:end], settings.shingle_words
                )
                label_hashes = np.repeat(
                    batch["code"][start:end].to_numpy(), np.diff(bounds)
                )
                yield pa.record_batch(
                    {
                        "code": label_hashes,
                        "shingle": hashes.view(np.int64),
                        "weight": weights,
                    }
                )

    shingle_weights = labelled_texts.mapInArrow(
        compute_shingle_weights, "code bigint, shingle bigint, weight double"
    )
    max_weights = shingle_weights.groupBy("code", "shingle").agg(
        F.max("weight").alias("weight")
    )
    shingle_stats = max_weights.groupBy("shingle").agg(
        *map(expr, ("count(*) AS n", "max(code) AS code", "max(weight) AS weight"))
    )
    signed_weights = max_weights.select("code", "weight").union(
        shingle_stats.filter("n = 1").selectExpr("code", "-weight")
    )
    upper_bounds = signed_weights.groupBy("code").agg(F.sum("weight").alias("ceiling"))
    return upper_bounds.filter(col("ceiling") < settings.threshold - 1e-4).select(
        "code", lit(True).alias("sealed")
    )


def _thin_crowds(pooled: DataFrame, texts: DataFrame, settings: Settings) -> DataFrame:
    """Prune oversized pools by dropping nodes that cannot match another label there."""
    minority_loads = (
        pooled.filter("label != pool.label")
        .groupBy("pool")
        .agg(F.sum("load").alias("crowd"))
    )
    oversized_pools = materialize(
        minority_loads.filter(col("crowd") > settings.crowd_chunks)
    )
    if oversized_pools.isEmpty():
        return pooled
    flagged = skew_aware_join(
        pooled, oversized_pools, "pool", "left", split_left=["node"]
    ).withColumn("code", xxhash64("label"))
    nodes = flagged.filter("crowd IS NOT NULL").select("node", "code").distinct()
    isolated_labels = materialize(
        _find_isolated_labels(
            texts.join(nodes, "node").select("code", "text"), settings
        )
    )
    with_isolation_flag = skew_aware_join(
        flagged, isolated_labels, "code", "left", split_left=["node"]
    )
    return materialize(
        with_isolation_flag.filter("crowd IS NULL OR sealed IS NULL").select(
            *pooled.columns
        )
    )


def _assign_tiles(pooled: DataFrame) -> DataFrame:
    """Assign each ``node`` and ``label`` to the tiles (``pool``, ``low``, ``high``) where it must still be compared.

    A pool's chunks hold the nodes with minority labels first, then those with the dominant label. A tile is a pair
    of chunks whose lower chunk holds minority nodes. There is always at least one dominant-label chunk, even if
    empty, so that every minority node gets a tile.
    """
    is_dominant = col("label") == col("pool.label")
    chunk_counts = pooled.groupBy("pool").agg(
        _n_chunks(F.sum(when(~is_dominant, col("load")))).alias("n_outer"),
        coalesce(_n_chunks(F.sum(when(is_dominant, col("load")))), lit(1)).alias(
            "n_inner"
        ),
    )
    chunk_id = when(is_dominant, col("n_outer") + _assign_chunk("n_inner")).otherwise(
        _assign_chunk("n_outer")
    )
    n_paired_chunks = col("n_outer") + when(is_dominant, 0).otherwise(col("n_inner"))
    assignments = skew_aware_join(
        pooled, chunk_counts, "pool", split_left=["node"]
    ).select(
        "pool",
        "node",
        "label",
        chunk_id.alias("own"),
        explode(sequence(lit(0), n_paired_chunks - 1)).alias("partner"),
    )
    return assignments.filter("own != partner").selectExpr(
        "node",
        "label",
        "pool",
        "least(own, partner) AS low",
        "greatest(own, partner) AS high",
    )


def _find_remaining_edges(
    assignments: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Return edges between labels. Each tile emits fewer edges than it has texts, however many pairs are similar."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["label"].to_pylist()
        new_labels = _merge_connected_labels(
            tile["text"].combine_chunks(), old_labels, settings
        )
        edges = {old: new for old, new in zip(old_labels, new_labels) if old != new}
        return pa.table(
            {
                "a": pa.array(edges.keys(), pa.binary()),
                "b": pa.array(edges.values(), pa.binary()),
            }
        )

    return (
        assignments.join(texts, "node")
        .groupBy("pool", "low", "high")
        .applyInArrow(find_tile_edges, "a binary, b binary")
    )


def group_near_duplicates(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return each document's ``key``, ``n_rows`` and ``group``, the representative node of its cluster."""
    # A text's load is the fraction of a chunk it fills. Use decimals so that sums are independent of row order.
    load = greatest(
        octet_length("text") / settings.chunk_bytes, lit(1 / settings.chunk_texts)
    )
    sketch = map_texts(
        "text", lambda: _make_sketch_fn(settings), "node binary, buckets array<bigint>"
    )
    sketched = docs.select(
        document_key().alias("key"),
        least(load, lit(1)).cast("decimal(8,7)").alias("load"),
        sketch.alias("sketch"),
    )
    sketches = materialize(sketched.select("key", "load", "sketch.*"))

    members = _find_candidate_buckets(sketches)
    texts, followers = materialize_all(
        _get_candidate_texts(docs, sketches, members), _leaders(members)
    )
    labels = materialize(_label_followers(followers, texts, settings))
    relabelled_leaders = labels.filter("node != label").join(
        labels.selectExpr("label AS node").distinct(), "node"
    )
    pooled = _thin_crowds(_pool_unresolved_buckets(members, labels), texts, settings)
    edges = _find_remaining_edges(_assign_tiles(pooled), texts, settings).union(
        relabelled_leaders
    )
    components = connected_components(edges).toDF("label", "component")
    clusters = skew_aware_join(labels, components, "label", "left", split_left=["node"])

    documents = sketches.groupBy("key", "node").agg(count("*").alias("n_rows"))
    clustered = skew_aware_join(documents, clusters, "node", "left", split_left=["key"])
    return materialize(
        clustered.select(
            "key", coalesce("component", "label", "node").alias("group"), "n_rows"
        )
    )


def mark_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Replace each row's text with ``keep_id`` (its cluster's canonical document), ``group_size`` and ``kept``.

    Duplicate rows all count towards ``group_size`` and get the same ``kept`` value.
    """
    return mark_duplicates(
        docs, select_canonical_docs(group_near_duplicates(docs, settings))
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep exactly one row per cluster of near-duplicates."""
    return drop_duplicates(
        docs, select_canonical_docs(group_near_duplicates(docs, settings))
    )
