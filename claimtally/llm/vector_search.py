"""Exact top-k maximum inner product search, using cover trees over both the queries and the data.

1. For each side, a *top tree* is built from a sample about the size of one block. Every vector is assigned to a leaf
   of that tree, its *cell*. Cells are split, in tree order, into similarly sized blocks, and a tree is built per block.
2. Each query tree searches the data sample to get a lower bound on each query's kth score. Cells that cannot reach
   those bounds, given a covering radius computed over all their rows, are pruned before the trees are shuffled.
3. Each task holds a few query trees, streams a few of the remaining data trees past them, and emits only its top
   ``k`` per query. Sampling affects how much is pruned, never the result.

Rows with a null ID, a null vector or a null component are ignored. Shorter vectors are zero-padded, so an empty
vector scores 0. Ties are broken by the smaller ID, duplicate rows count once, and a query ID with several vectors
is searched with all of them. Scores saturate on 64-bit overflow. Other columns are never read, and an empty input
gives an empty result.
"""

import io
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from claimtally.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    Search,
    build_tree,
    assign_leaves,
)
from claimtally.llm.words import enumerate_runs
from claimtally.operators.ranking import top_k
from claimtally.operators.sizing import shuffle_partitions
from claimtally.workspace import materialize, run_concurrently

BLOCK_VALUES = 1 << 19
TREES_PER_SHARD = 16

_LEAF_SIZE = 256
_CELLS_PER_SAMPLE = 256


class _PartitionedVectors(NamedTuple):
    """One side of the search: ``rows`` with their ``cell`` and ``block``, and the ``top`` tree used to assign them."""

    rows: DataFrame
    top: Broadcast
    n_blocks: int


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""
    doubles = (col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    return transform(doubles, lambda x: when(F.abs(x) < float("inf"), floor(x * scale)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    return typed_df.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to the rows of a zero-padded matrix, using the smallest signed integer dtype that fits."""
    values = vectors.flatten().to_numpy()
    points = np.zeros(
        (len(vectors), width),
        np.min_scalar_type(min(values.min(initial=-1), ~values.max(initial=0))),
    )
    points[enumerate_runs(vectors.value_lengths().to_numpy())] = values
    return points


def _build_tree_from_rows(rows: pa.Table, width: int, leaf_size: int) -> CoverTree:
    """Deduplicate the rows and build a cover tree from them."""
    ids = rows["vec_id"].to_numpy()
    points = _to_matrix(rows["vector"].combine_chunks(), width)
    _, unique_indices = np.unique(
        np.column_stack([ids, points]), axis=0, return_index=True
    )
    return build_tree(ids[unique_indices], points[unique_indices], leaf_size)


def _serialize_tree(tree: CoverTree) -> bytes:
    np.savez(buffer := io.BytesIO(), **tree._asdict())
    return buffer.getvalue()


def _partition_vectors(
    vectors: DataFrame, n_rows: int, width: int, block_values: int
) -> _PartitionedVectors:
    """Partition vectors so that nearby ones share a block. Duplicate rows always land in the same block.

    Each cell gets blocks in proportion to its share of the sample, and its rows are distributed across them by a hash
    of ID and vector. This keeps block sizes balanced under skew, even if most rows have the same vector.
    """
    block_size = max(1, block_values // width)
    n_blocks = -(-n_rows // block_size)
    row_hash = shiftrightunsigned(xxhash64("vec_id", "vector"), 1)
    sample = (
        vectors.filter(pmod(xxhash64(row_hash), lit(n_blocks)) == 0)
        .limit(2 * block_size)
        .toArrow()
    )
    tree = _build_tree_from_rows(
        sample or vectors.limit(1).toArrow(),
        width,
        max(1, len(sample) // _CELLS_PER_SAMPLE),
    )
    top = vectors.sparkSession.sparkContext.broadcast(tree)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(i, block_size)
            for batch in batches
            for i in range(0, len(batch), block_size)
        ):
            cells = assign_leaves(top.value, _to_matrix(rows["vector"], width))
            slots = top.value.start[cells] * n_blocks + rows["ticket"].to_numpy() % (
                top.value.size[cells] * n_blocks
            )
            blocks = slots // len(top.value.ids)
            yield pa.record_batch(
                {
                    "vec_id": rows["vec_id"],
                    "vector": rows["vector"],
                    "cell": cells,
                    "block": blocks,
                }
            )

    schema = "vec_id bigint, vector array<bigint>, cell bigint, block bigint"
    assigned_df = vectors.withColumn("ticket", row_hash).mapInArrow(
        assign_blocks, schema
    )
    return _PartitionedVectors(
        assigned_df.repartition(n_blocks, "block"), top, n_blocks
    )


def _build_data_trees(data: _PartitionedVectors, n_shards: int) -> DataFrame:
    """Return one row per block: its ``data_shard``, ``tree``, and ``cells`` with their radius and maximum norm."""
    vectors_df, top, n_blocks = data

    def index_block(block: pa.Table) -> pa.Table:
        centres = top.value.points[top.value.start[block["cell"].to_numpy()]]
        points = _to_matrix(block["vector"].combine_chunks(), centres.shape[1]).astype(
            float
        )
        distances = np.linalg.norm(points - centres, axis=1)
        norms = np.linalg.norm(points, axis=1)
        point_stats = pa.table({"cell": block["cell"], "gap": distances, "norm": norms})
        cells = (
            point_stats.group_by("cell")
            .aggregate([("gap", "max"), ("norm", "max")])
            .to_pylist()
        )
        shard = block["block"][0].as_py() * n_shards // n_blocks
        tree = _build_tree_from_rows(block, centres.shape[1], _LEAF_SIZE)
        return pa.table(
            {"data_shard": [shard], "tree": [_serialize_tree(tree)], "cells": [cells]}
        )

    schema = "data_shard bigint, tree binary, cells array<struct<cell bigint, gap_max double, norm_max double>>"
    return materialize(
        vectors_df.groupBy("block").applyInArrow(index_block, schema), bulky_rows=True
    )


def _broadcast_top_tree(data: _PartitionedVectors, trees: DataFrame) -> Broadcast:
    """Broadcast the top tree, with leaf bounds widened to cover all their rows, and the non-empty leaves.

    Only one row per non-empty leaf is collected to the driver.
    """
    cell_stats = (
        trees.select(inline("cells"))
        .groupBy("cell")
        .max("gap_max", "norm_max")
        .toArrow()
    )
    cells, distances, norms = (column.to_numpy() for column in cell_stats.columns)
    radii = data.top.value.radius.copy()
    max_norms = data.top.value.longest.copy()
    radii[cells], max_norms[cells] = distances, norms
    return trees.sparkSession.sparkContext.broadcast(
        (data.top.value._replace(radius=radii, longest=max_norms), cells)
    )


def _build_query_trees(
    queries: _PartitionedVectors,
    data: _PartitionedVectors,
    data_trees: DataFrame,
    n_shards: int,
    k: int,
    exclude_own: bool,
) -> DataFrame:
    """Return one row per query ``block``: its ``tree``, score lower bounds (``floors``) and unpruned ``data_shards``."""
    sample_tree = data.top
    n_blocks = data.n_blocks
    top_broadcast = _broadcast_top_tree(data, data_trees)

    def index_block(block: pa.Table) -> pa.Table:
        top, cells = top_broadcast.value
        sample_search = Search(
            _build_tree_from_rows(block, top.points.shape[1], _LEAF_SIZE),
            k,
            exclude_own,
        )
        sample_search.search(sample_tree.value)
        shard_mask = np.zeros(n_shards, bool)
        for cell in sample_search.reachable(top, cells):
            slots = (
                top.start[cell] * n_blocks,
                (top.start[cell] + top.size[cell]) * n_blocks - 1,
            )
            first_shard, last_shard = (
                slot // len(top.ids) * n_shards // n_blocks for slot in slots
            )
            shard_mask[first_shard : last_shard + 1] = True
        return pa.table(
            {
                "block": block["block"][:1],
                "tree": [_serialize_tree(sample_search.queries)],
                "floors": [sample_search.floors.tobytes()],
                "data_shards": [np.flatnonzero(shard_mask)],
            }
        )

    schema = "block bigint, tree binary, floors binary, data_shards array<bigint>"
    return materialize(
        queries.rows.groupBy("block").applyInArrow(index_block, schema), bulky_rows=True
    )


def _build_tiles(
    queries: _PartitionedVectors,
    data: _PartitionedVectors,
    k: int,
    exclude_own: bool,
    trees_per_shard: int,
) -> DataFrame:
    """Replicate each ``tree`` to its tiles. A tile is an unpruned (``query_shard``, ``data_shard``) pair."""
    parallelism = data.rows.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        -(-data.n_blocks // trees_per_shard), min(data.n_blocks, parallelism)
    )
    data_trees = _build_data_trees(data, n_shards)
    query_tiles = _build_query_trees(
        queries, data, data_trees, n_shards, k, exclude_own
    ).selectExpr(
        f"block DIV {trees_per_shard} AS query_shard",
        "explode(data_shards) AS data_shard",
        "tree",
        "floors",
    )
    tile_key = ("query_shard", "data_shard")
    data_tiles = data_trees.drop("cells").join(
        query_tiles.select(*tile_key).distinct(), "data_shard"
    )
    n_tasks = min(
        -(-queries.n_blocks // trees_per_shard) * n_shards,
        4 * shuffle_partitions(query_tiles),
    )
    tiles = query_tiles.unionByName(data_tiles, allowMissingColumns=True).withColumn(
        "is_data", isnull("floors")
    )
    return tiles.repartition(n_tasks, *tile_key).sortWithinPartitions(
        *tile_key, "is_data"
    )


def _search_tiles(tiles: DataFrame, k: int, exclude_own: bool) -> DataFrame:
    """Run the top-k search on each tile. A tile's rows must be contiguous, with its query trees first."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for _, tile in groupby(
            rows, lambda row: (row["query_shard"], row["data_shard"])
        ):
            searches = []
            for row in tile:
                tree = CoverTree(**np.load(io.BytesIO(row["tree"])))
                if row["is_data"]:
                    for search in searches:
                        search.search(tree)
                else:
                    searches.append(
                        Search(
                            tree, k, exclude_own, np.frombuffer(row["floors"], np.int64)
                        )
                    )
            for search in searches:
                hits = np.nonzero(search.scores != NO_SCORE)
                yield pa.record_batch(
                    {
                        "query_id": search.queries.ids[hits[0]],
                        "vec_id": search.ids[hits],
                        "score": search.scores[hits],
                    }
                )

    return tiles.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_own: bool = True,
    block_values: int = BLOCK_VALUES,
    trees_per_shard: int = TREES_PER_SHARD,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. With ``exclude_own``, a query never matches its own ID.
    A block holds about ``block_values`` components, and each side's sample at most twice that.
    """
    spark = data.sparkSession
    inputs = (_filter_valid_vectors(queries), _filter_valid_vectors(data))
    shapes = (df.agg(count("*"), F.max(size("vector"))) for df in inputs)
    counts, lengths = zip(*run_concurrently(spark, *(shape.first for shape in shapes)))
    if not all(counts):
        return spark.range(0).selectExpr(
            "id AS query_id", "0 AS rank", "id AS vec_id", "id AS score"
        )
    partitioned = (
        _partition_vectors(df, n_rows, max(1, *lengths), block_values)
        for df, n_rows in zip(inputs, counts)
    )
    candidates = _search_tiles(
        _build_tiles(*partitioned, k, exclude_own, trees_per_shard), k, exclude_own
    )
    ranked_df = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", col("place").alias("rank"), "vec_id", "score")
