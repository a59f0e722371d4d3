"""Test that the generic operators return exact results and distribute work when a hot key holds a third of the rows."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import desc, expr, length, spark_partition_id

from claimtally.operators import ranking
from claimtally.operators.components import connected_components
from claimtally.operators.joins import skew_aware_join, generate_pairs
from claimtally.operators.near_matches import get_masked_alphabets, find_near_matches
from tests import brute_force as slow
from tests.compare import assert_rows


def generate_skewed_rows(row_count: int) -> list[tuple]:
    rng = random.Random(row_count)
    return [
        ("hot" if row_id % 3 == 0 else f"k{rng.randrange(row_count // 3)}", row_id)
        for row_id in range(row_count)
    ]


def get_largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("splits", [(["a"], []), ([], ["b"]), (["a"], ["b"])])
def test_skew_aware_join_matches_plain_join(spark, no_broadcast, how, splits):
    left_df = spark.createDataFrame(
        [*generate_skewed_rows(300), (None, -1), (None, -1), ("hot", 0)],
        "key string, a int",
    )
    right_df = spark.createDataFrame(
        [*generate_skewed_rows(12), (None, -2)], "key string, b int"
    )
    joined_df = skew_aware_join(
        left_df, right_df, "key", how, split_left=splits[0], split_right=splits[1]
    )
    assert_rows(joined_df, left_df.join(right_df, "key", how))


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_skew_aware_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, many_partitions, hot_key
):
    rows = [
        (hot_key if key == "hot" else key, row_id)
        for key, row_id in generate_skewed_rows(6000)
    ]
    left_df = spark.createDataFrame(rows, "key string, a int")
    right_df = left_df.select("key").distinct().withColumn("b", length("key"))
    plain_df = left_df.join(right_df, "key", "left")
    skew_aware_df = skew_aware_join(left_df, right_df, "key", "left", split_left=["a"])
    assert get_largest_partition_share(plain_df.filter("b IS NULL OR a != -b")) > 0.33
    assert (
        get_largest_partition_share(skew_aware_df.filter("b IS NULL OR a != -b")) < 0.25
    )


def test_generate_pairs_distributes_large_group_across_partitions(
    spark, no_broadcast, many_partitions
):
    rows = generate_skewed_rows(450)
    pairs_df = generate_pairs(
        spark.createDataFrame(rows, "key string, n int"),
        "key",
        ["n"],
        expr("a.n < b.n"),
    )
    expected = [(a[0], a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0]]
    assert_rows(pairs_df.selectExpr("key", "a.n", "b.n"), expected)
    assert get_largest_partition_share(pairs_df) < 0.3


def test_row_numbers_and_top_k_are_correct_across_partitions(spark, many_partitions):
    rows = generate_skewed_rows(900)
    df = spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), "key string, n int"
    )
    groups = slow.group_by(rows, lambda row: row[0]).values()
    expected = [
        (*row, row_number, len(group))
        for group in groups
        for row_number, row in enumerate(group, 1)
    ]
    assert_rows(
        ranking.with_group_row_number(df, ["key"], ["n"], "number", "size"), expected
    )
    assert_rows(
        ranking.with_global_row_number(df, [desc("n")], "number"),
        [(key, n, 900 - n) for key, n in rows],
    )
    assert_rows(
        ranking.top_k(df, ["key"], ["n"], 2),
        [row[:3] for row in expected if row[2] <= 2],
    )


def test_first_per_key_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "later"), ("a", 1, None), (None, 3, "x")],
        "key string, n int, value string",
    )
    assert_rows(
        ranking.first_per_key(df, ["key"], "n"), [("a", 1, None), (None, 3, "x")]
    )


def test_connected_components_on_long_chain_star_and_cycle(spark, many_partitions):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, *edges[:9], (3000, 3000)], "a int, b int")
    )
    expected = {0: range(1, 300), 1000: [*range(1001, 1200), 1500], 2000: [2001, 2002]}
    assert_rows(
        components_df,
        [(node, min_node) for min_node, nodes in expected.items() for node in nodes],
    )


def test_masked_alphabets_cover_every_four_character_combination():
    masked_alphabets = [set(alphabet) for alphabet in get_masked_alphabets()]
    for characters in combinations("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 4):
        assert any(alphabet.issuperset(characters) for alphabet in masked_alphabets)


@pytest.mark.parametrize("crowd_size", [1, 6, 1000])
def test_find_near_matches_is_exact_with_and_without_oversized_buckets(
    spark, crowd_size
):
    rng = random.Random(4)

    def mutate(word):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", *"AEXZ07"])
                + word[position + rng.randint(0, 1) :]
            )
        return word

    base_words = [
        "A",
        "OK",
        "SAUDELTDA",
        "COOPERATIVAMEDICA",
        "AAAAAAAA",
        "PLANO000123",
        "QWERTY" * 9,
    ]
    texts = sorted(
        {
            *base_words,
            *(mutate(base_word) for base_word in base_words for _ in range(25)),
        }
        - {""}
    )
    distances = [
        (a, b, slow.edit_distance(a, b))
        for a, b in combinations(texts, 2)
        if abs(len(a) - len(b)) <= 2
    ]
    matches_df = find_near_matches(
        spark.createDataFrame([(text,) for text in texts * 2], "text string"),
        crowd_size,
    )
    assert_rows(matches_df, [pair for pair in distances if pair[2] <= 2])
