"""Tests for window network gradients and language model scoring on a synthetic grammar."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from claimtally.llm import jobs, lm_scoring, window_network
from claimtally.llm.window_network import N_CLASSES, ForwardPass
from tests.compare import assert_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.test_plans import capture_query_plans


def generate_sentence(seed, n_words: int = 300) -> list[str]:
    """Generate words from a Markov chain in which each word has two possible successors."""
    rng, words = Random(seed), [seed % 40]
    while len(words) < n_words:
        words.append((3 * words[-1] + rng.choice([1, 2])) % 40)
    return [f"w{word}" for word in words]


def generate_network_parameters():
    return np.random.default_rng(0).normal(
        0, 0.3, len(window_network.init_parameters(np.ones(N_CLASSES), 0))
    )


def test_class_probabilities_sum_to_one_and_context_excludes_masked_word():
    contexts = [
        window_network.build_contexts(np.array([5, masked, 9, 3]), np.array([0, 3, 4]))[
            :, 1
        ]
        for masked in (1, 2)
    ]
    assert contexts[0].tolist() == contexts[1].tolist()
    assert (contexts[0] % (N_CLASSES + 1)).tolist() == [N_CLASSES, 5, 9, N_CLASSES]
    prediction = ForwardPass(
        generate_network_parameters(),
        np.repeat(contexts[0][:, None], N_CLASSES, 1),
        np.arange(N_CLASSES)[::-1],
    )
    assert np.exp(prediction.log_probabilities()).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = generate_network_parameters()
    classes = rng.integers(0, N_CLASSES, 50)
    context = window_network.build_contexts(classes, np.array([0, 20, 50]))
    prediction = ForwardPass(parameters, context, classes)
    gradient = prediction.gradient()
    for direction in rng.normal(size=(5, len(parameters))):
        perturbed = ForwardPass(parameters + 1e-7 * direction, context, classes)
        finite_difference = (
            prediction.log_probabilities() - perturbed.log_probabilities()
        ).mean() / 1e-7
        assert gradient @ direction == pytest.approx(finite_difference, abs=1e-4)


def test_untrained_model_matches_corpus_unigram_frequencies(spark):
    texts = {
        n: f"{generate_text(n % 25, 100)} {generate_text(n, 20)}" for n in range(60)
    }
    counts = Counter(word for text in texts.values() for word in text.split())
    docs = create_documents_df(spark, texts.items())
    model = lm_scoring.train(docs, epochs=0, broadcast_words=1000)
    assert sorted(row["count"] for row in model.counts.collect()) == sorted(
        counts.values()
    )
    for row in lm_scoring.score(docs, model).collect():
        expected = sum(
            math.log(counts[word] / counts.total())
            for word in texts[row.doc_id].split()
        )
        assert row.log_likelihood == pytest.approx(expected, rel=0.004)


def test_held_out_sentences_have_lower_perplexity_than_shuffled_words(spark):
    model = lm_scoring.train(
        create_documents_df(
            spark, [(n, " ".join(generate_sentence(n))) for n in range(2000)]
        ),
        epochs=2,
    )
    held_out = [generate_sentence(seed) for seed in range(5000, 5020)]
    texts = [*held_out, *(Random(0).sample(words, len(words)) for words in held_out)]
    scores = lm_scoring.score(
        create_documents_df(spark, enumerate(map(" ".join, texts))), model
    ).collect()
    assert max(row.pseudo_perplexity for row in scores if row.doc_id < 20) < 3
    assert min(row.pseudo_perplexity for row in scores if row.doc_id >= 20) > 40

    long_text = " ".join(generate_sentence(7, 300_000))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, long_text),
        (None, "w1 unseen"),
        (None, "w1 unseen"),
    ]
    rows = lm_scoring.score(
        with_clashing_columns(create_documents_df(spark, edge_cases), "rare", "word"),
        model,
    ).collect()
    assert_rows(
        [row for row in rows if not row.n_tokens],
        [(n, 0, 0.0, None) for n in (1, 2, 3)],
    )
    assert_rows(
        [row[:2] for row in set(rows) if -math.inf < row.log_likelihood < 0],
        [(4, 300_000), (None, 2)],
    )


def test_job_scores_every_word_in_sample(spark, data_dir):
    scores = jobs.pseudo_likelihood(spark, data_dir).filter(
        "log_likelihood < 0 AND pseudo_perplexity > 1"
    )
    expected = [
        (doc_id, len(re.findall(r"[^\W_]+", text)))
        for doc_id, text in load_sample_texts(data_dir).items()
    ]
    assert_rows(scores.select("doc_id", "n_tokens"), expected)


def test_job_shuffles_word_counts_but_not_text(spark, data_dir):
    plans = capture_query_plans(
        spark, lambda: jobs.pseudo_likelihood(spark, data_dir).collect()
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "\n".join(plans))
    shuffled_columns = set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
    assert "word" in shuffled_columns
    assert "text" not in shuffled_columns


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    docs = create_documents_df(spark, rows)
    assert_rows(
        lm_scoring.score(docs, lm_scoring.train(docs)), [(1, 0, 0.0, None)] * len(rows)
    )
