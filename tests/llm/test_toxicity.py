"""Tests for the toxicity GRU's gradients and held-out accuracy. The insults are made-up nonsense words."""

import zlib
from random import Random

import numpy as np
import pytest

from claimtally.llm import gru, jobs, toxicity, toxicity_training
from tests.brute_force import load
from tests.compare import assert_rows
from tests.llm.corpus import create_documents_df, generate_text, with_clashing_columns

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with_insults(seed, n_insults: int, n_words: int = 60) -> str:
    rng = Random(seed)
    words = rng.choices(generate_text("vocabulary", 300).split(), k=n_words)
    for i in rng.sample(range(n_words), n_insults):
        words[i] = rng.choice(
            ["snarf", "zorblat" + rng.choice(["", "s", "ing", "er", "ed"])]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark,
        [
            *((n, generate_text_with_insults(n, n % 2 * 2)) for n in range(200)),
            (200, None),
            (None, "x"),
            (201, "y"),
        ],
    )
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 1),
        (200, 1),
        (None, 1),
        (201, None),
        (999, 0),
    ]
    return toxicity_training.train(
        with_clashing_columns(docs, "toxic"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        80,
    )


def test_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, w.shape)
        for name, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    logits, cache = gru.forward(weights, inputs, mask)
    assert gru.forward(weights, inputs[:3, :, 1:2], mask[:3, 1:2])[0] == pytest.approx(
        logits[1]
    )
    gradients, d_inputs = gru.backward(weights, cache, d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            finite_difference = (
                (gru.forward(weights, inputs, mask)[0] - logits) @ d_logits / 1e-6
            )
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(finite_difference, abs=1e-4)


@pytest.mark.parametrize("n_words", [1, 24, 25, 42, 43, 500])
def test_windows_overlap_and_cover_every_word(n_words):
    windows, doc_indices = toxicity.build_sliding_windows(
        np.arange(n_words + 3), np.array([0, 3, 3, n_words + 3])
    )
    doc_windows = [
        set(window) - {-1} for window in windows.T[doc_indices == 2].tolist()
    ]
    assert set().union(*doc_windows) == set(range(3, n_words + 3))
    assert all(
        len(previous & current) == 6
        for previous, current in zip(doc_windows, doc_windows[1:])
    )


def test_job_is_accurate_on_held_out_labels(spark, data_dir):
    rows = {row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    outcomes = [
        (label.toxic, rows[label.doc_id].predicted)
        for label in load(data_dir, "labels")
        if rows[label.doc_id].held_out
    ]
    assert np.mean([predicted for toxic, predicted in outcomes if toxic]) > 0.7
    assert np.mean([predicted for toxic, predicted in outcomes if not toxic]) < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flip_held_out_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{data_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_model, flipped_model = (
        jobs.train_production_toxicity_model(spark, path)
        for path in (data_dir, str(tmp_path))
    )
    assert (original_model.embeddings == flipped_model.embeddings).all()


def test_drop_toxic_handles_edge_cases_unseen_word_forms_and_trailing_insults(
    spark, model
):
    long_text = generate_text_with_insults("long", 0, 200_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, generate_text_with_insults("a", 0)),
        (None, generate_text_with_insults("a", 0)),
    ]
    toxic_rows = [
        (7, f"{long_text} snarf, SNARF!"),
        (8, f"{generate_text_with_insults('b', 0)} zorblatish zorblatful"),
        (None, generate_text_with_insults("c", 2)),
    ]
    docs = with_clashing_columns(create_documents_df(spark, clean_rows + toxic_rows))
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text", "score"),
        [(*row, "mine") for row in clean_rows],
    )
    assert_rows(
        docs.filter("doc_id <= 3").select(toxicity.score("text", model)), [(0.0,)] * 3
    )
    assert toxicity.drop_toxic(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_drops_no_rows_when_training_data_is_missing_a_class(spark, labels):
    docs = create_documents_df(spark, [(1, "some words")])
    model = toxicity_training.train(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert toxicity.drop_toxic(docs, model).count() == 1
