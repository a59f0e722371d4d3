"""Tests for dual-tree maximum inner product search against a brute-force reference."""

import numpy as np
import pytest

from claimtally.llm import cover_tree, jobs, vector_search
from claimtally.llm.vector_search import quantize, top_inner_products
from tests.compare import assert_rows
from tests.llm.corpus import run_sql

SCHEMA = "vec_id bigint, vector array<bigint>"


def generate_clustered_vectors(
    n_points: int, n_dims: int = 6, noise: int = 6
) -> np.ndarray:
    rng = np.random.default_rng(n_dims)
    centres = rng.integers(-200, 200, (30, n_dims))
    return centres[rng.integers(0, 30, n_points)] + rng.integers(
        -noise, noise + 1, (n_points, n_dims)
    )


def find_neighbours_brute_force(points, query_ids, k):
    for query_id in query_ids:
        scores = (points @ points[query_id]).tolist()
        ranked_ids = sorted(
            (vec_id for vec_id in range(len(points)) if vec_id != query_id),
            key=lambda i: -scores[i],
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def test_job_matches_reference_sql(spark, data_dir):
    result = jobs.nearest_vectors(spark, data_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(result, run_sql(data_dir, "embeddings", jobs.NEAREST_VECTORS_SQL))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = cover_tree.build_tree(
        np.arange(2000), generate_clustered_vectors(2000), leaf_size=4
    )
    assert sorted(tree.ids) == list(range(2000))
    for node, (start, size) in enumerate(zip(tree.start, tree.size)):
        distances = np.linalg.norm(
            tree.points[start : start + size] - tree.points[start], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        children = np.arange(tree.n_children[node]) + tree.first_child[node]
        if len(children):
            assert (tree.ids[tree.start[children[0]]], tree.size[children].sum()) == (
                tree.ids[start],
                size,
            )
            centres = tree.points[tree.start[children]]
            centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert centre_distances.min() > tree.radius[node] / 1.3


@pytest.mark.parametrize(
    ("width", "noise", "most_compared"), [(6, 6, 0.2), (2, 1, 0.2), (64, 300, 1)]
)
def test_pruning_reduces_comparisons_without_changing_results(
    width, noise, most_compared
):
    points = generate_clustered_vectors(4000, width, noise)
    query_ids = np.arange(0, 4000, 20)
    search = cover_tree.Search(
        cover_tree.build_tree(query_ids, points[query_ids], leaf_size=4),
        5,
        exclude_own=True,
    )
    for batch_ids in np.arange(4000).reshape(2, -1)[::-1]:
        search.search(cover_tree.build_tree(batch_ids, points[batch_ids], leaf_size=16))
    neighbours = zip(
        np.repeat(search.queries.ids, 5),
        [1, 2, 3, 4, 5] * 200,
        search.ids.ravel(),
        search.scores.ravel(),
    )
    assert sorted(neighbours) == sorted(
        find_neighbours_brute_force(points, query_ids, 5)
    )
    assert search.n_compared <= most_compared * 4000 * 200


def test_matches_brute_force_across_tiles_with_skewed_vectors(spark):
    points = generate_clustered_vectors(300)
    points[::3] = 250
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    neighbours_df = top_inner_products(
        vectors.filter("vec_id % 2 = 0"),
        vectors,
        4,
        block_values=300,
        trees_per_shard=2,
    )
    assert_rows(neighbours_df, find_neighbours_brute_force(points, range(0, 300, 2), 4))


def test_clustered_queries_are_routed_only_to_nearby_shards(spark):
    rng = np.random.default_rng(0)
    points = 1000 * np.eye(8, dtype=int)[rng.integers(0, 8, 4000)] + rng.integers(
        -9, 10, (4000, 8)
    )
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    partitioned = vector_search._partition_vectors(
        vectors, len(points), width=8, block_values=2000
    )
    tiles = vector_search._build_tiles(
        partitioned, partitioned, k=3, exclude_own=True, trees_per_shard=1
    )
    assert (
        tiles.select("query_shard", "data_shard").distinct().count()
        < 0.3 * partitioned.n_blocks**2
    )
    neighbours_df = top_inner_products(
        vectors.filter("vec_id % 4 = 0"),
        vectors,
        3,
        block_values=2000,
        trees_per_shard=1,
    )
    assert_rows(
        neighbours_df, find_neighbours_brute_force(points, range(0, 4000, 4), 3)
    )


def test_finds_large_norm_vectors_missed_by_sampling(spark):
    points = generate_clustered_vectors(1500)
    points[7::97] *= 40
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    neighbours_df = top_inner_products(
        vectors.filter("vec_id % 3 = 0"),
        vectors,
        5,
        block_values=600,
        trees_per_shard=1,
    )
    assert_rows(
        neighbours_df, find_neighbours_brute_force(points, range(0, 1500, 3), 5)
    )


def test_block_sizes_stay_bounded_with_skewed_vectors(spark):
    points = generate_clustered_vectors(6000)
    points[::3] = 250
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    block_sizes = (
        vector_search._partition_vectors(
            vectors, len(points), width=6, block_values=3000
        )
        .rows.groupBy("block")
        .count()
    )
    assert max(size for _, size in block_sizes.collect()) < 750


def test_handles_edge_case_vectors(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [0.5]),
        (3, []),
        (4, [1e30, 0.0]),
    ]
    rows += [(5, [0.0] * 5000), (6, None)]
    rows += [
        (7, [1.0, None]),
        (8, [nan, 1.0]),
        (9, [-infinity, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    vectors = embeddings.withColumn("vector", quantize("embedding", 256)).selectExpr(
        "*", "'x' AS block", "1 AS score"
    )
    expected = [(4, 2**63 - 1), (2, 32768), (1, 32640), (3, 0), (5, 0)]
    neighbours_df = top_inner_products(
        vectors.filter("vec_id IN (0, 6, 8)"), vectors, 9
    )
    assert_rows(
        neighbours_df, [(0, rank, *match) for rank, match in enumerate(expected, 1)]
    )


def test_empty_queries_or_data_return_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1])], SCHEMA)
    for queries, data in [(vectors.limit(0), vectors), (vectors, vectors.limit(0))]:
        assert top_inner_products(queries, data, 5, exclude_own=False).collect() == []
