"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from claimtally.llm import jobs, near_dedup, probminhash
from claimtally.llm.near_dedup import (
    Settings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from claimtally.llm.words import split_words
from tests.compare import assert_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_documents_df,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)


def compute_shingle_weights(text, shingle_size=5):
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    )
    return {hash(shingle): 1 + math.log(count) for shingle, count in counts.items()}


def compute_probability_jaccard(a, b):
    x, y = np.array([(a.get(shingle, 0), b.get(shingle, 0)) for shingle in a | b]).T
    shared_weights = Counter(
        (a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
    )
    return sum(
        count / np.maximum(x / xi, y / yi).sum()
        for (xi, yi), count in shared_weights.items()
    )


def compute_expected_clusters(texts: dict):
    weights = {doc_id: compute_shingle_weights(text) for doc_id, text in texts.items()}
    shingles, clusters = {
        doc_id: set(doc_weights) for doc_id, doc_weights in weights.items()
    }, {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        is_candidate = b not in clusters[a] and 4 * len(
            shingles[a] & shingles[b]
        ) >= max(len(shingles[a]), len(shingles[b]))
        if (
            is_candidate
            and compute_probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (doc_id, max(members), len(members), doc_id == max(members))
        for doc_id, members in clusters.items()
    ]


def apply_random_edits(text, seed, n_edits=1):
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.random()}"[::2].replace(".", "")
    return " ".join(words)


def test_split_words_extracts_case_insensitive_alphanumeric_tokens():
    texts = [
        "Één “woord”—twee\xa0x2",
        "",
        "...",
        "ÉÉN woord twee_X2",
        "abcdefghijklmnopq abcdefghijklmnopr",
        "end",
    ]
    words = split_words(pa.array(["skipped", *texts])[1:])
    assert words.bounds.tolist() == [0, 4, 4, 4, 8, 10, 11]
    assert words.hashes[:4].tolist() == words.hashes[4:8].tolist()
    assert len(set(words.hashes.tolist())) == 7


def test_similarity_upper_bound_and_estimate_agree_with_probability_jaccard():
    rng = Random(2)
    texts = [
        " ".join(rng.choices("abcdefgh", range(1, 9), k=rng.choice([1, 3, 9, 200])))
        for _ in range(25)
    ]
    shingles = probminhash.weighted_shingles(pa.array(texts), 1)
    signatures = probminhash.compute_signatures(shingles, 4096)
    upper_bounds = probminhash.similarity_upper_bounds(shingles)
    for a, b in combinations(range(len(texts)), 2):
        exact = compute_probability_jaccard(
            compute_shingle_weights(texts[a], 1), compute_shingle_weights(texts[b], 1)
        )
        assert probminhash.similarity(shingles, a, b) == pytest.approx(exact)
        assert upper_bounds[a, b] >= exact
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            exact, abs=0.035
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one", generate_text(1, 30), generate_text(2, 5000)]
    batch_signatures = probminhash.compute_signatures(
        probminhash.weighted_shingles(pa.array(texts), 5), 144
    )
    for text, signature in zip(texts, batch_signatures):
        assert (
            probminhash.compute_signatures(
                probminhash.weighted_shingles(pa.array([text]), 5), 144
            )
            == signature
        ).all()


def test_job_finds_expected_clusters_in_sample(spark, data_dir):
    assert_rows(
        jobs.near_dedup(spark, data_dir),
        compute_expected_clusters(load_sample_texts(data_dir)),
    )


@pytest.mark.parametrize("leaders", ["central", "none"])
def test_handles_large_clusters_chains_and_shared_passages_across_tiles(
    spark, no_broadcast, monkeypatch, leaders
):
    if leaders == "none":
        self_leader_exprs = ("node", "load", "node AS leader")
        monkeypatch.setattr(
            near_dedup,
            "_leaders",
            lambda members: members.selectExpr(*self_leader_exprs).distinct(),
        )
    chain = generate_text("chain", 300).split()
    passage = generate_text("passage", 60)
    texts = [
        apply_random_edits(generate_text("crowd", 120), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [f"{passage} {generate_text(seed, 12)}" for seed in range(30)] + [
        generate_text(seed) for seed in range(30)
    ]
    texts += [
        generate_text("edge", 44),
        generate_text("edge", 54),
        generate_text("over", 44),
        generate_text("over", 55),
    ]
    marked_df = mark_near_duplicates(
        create_documents_df(spark, enumerate(texts)), Settings(chunk_texts=12)
    )
    assert_rows(
        marked_df.drop("source"), compute_expected_clusters(dict(enumerate(texts)))
    )


@pytest.mark.parametrize("leaders", ["central", "none"])
def test_prunes_candidates_sharing_only_a_passage_and_keeps_near_duplicates(
    spark, monkeypatch, leaders
):
    if leaders == "none":
        self_leader_exprs = ("node", "load", "node AS leader")
        monkeypatch.setattr(
            near_dedup,
            "_leaders",
            lambda members: members.selectExpr(*self_leader_exprs).distinct(),
        )
    captured_dfs = []
    original_prune = near_dedup._thin_crowds

    def prune_spy(candidates_df, *args):
        captured_dfs.extend([candidates_df, original_prune(candidates_df, *args)])
        return captured_dfs[-1]

    monkeypatch.setattr(near_dedup, "_thin_crowds", prune_spy)
    texts = [
        f"{generate_text('passage', 150)} {generate_text(seed, 50)}"
        for seed in range(200)
    ]
    texts += [apply_random_edits(texts[seed % 3], seed) for seed in range(6)]
    marked_df = mark_near_duplicates(
        create_documents_df(spark, enumerate(texts)),
        Settings(chunk_texts=12, crowd_chunks=1),
    )
    assert_rows(
        marked_df.drop("source"), compute_expected_clusters(dict(enumerate(texts)))
    )
    n_before, n_after = (
        near_dedup._assign_tiles(candidates_df).count()
        for candidates_df in captured_dfs
    )
    assert 10 * n_after < n_before


def test_label_is_isolated_only_below_similarity_threshold(spark):
    prefix = generate_text("shared", 44)
    texts = [
        (1, prefix),
        (2, f"{prefix} {generate_text(2, 10)}"),
        (3, f"{prefix} {generate_text(3, 11)}"),
    ]
    texts += [(4, f"{prefix} {generate_text(4, 30)} {suffix}") for suffix in "abc"] + [
        (5, "")
    ]
    isolated_df = near_dedup._find_isolated_labels(
        spark.createDataFrame(texts, "code bigint, text string"), Settings()
    )
    assert_rows(isolated_df.select("code"), [(3,), (4,), (5,)])


def test_drop_near_duplicates_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, long_text, "a"),
        (2, apply_random_edits(long_text, 1, 50), None),
        (3, long_text[: len(long_text) // 2] + generate_text(1, 100_000), "a"),
    ]
    rows += [
        (4, None, "a"),
        (5, "", "a"),
        (6, " \n", "a"),
        (7, "Two words", "a"),
        (8, "two\n WORDS", "a"),
    ]
    rows += [
        (8, "words two", "a"),
        (None, "?!", "a"),
        (None, "two words", "a"),
        (9, "x", "b"),
        (9, "x", "b"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df,
        [(*rows[i], *["mine"] * len(CLASHING_COLUMNS)) for i in (1, 2, 5, 7, 8, 9, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []
