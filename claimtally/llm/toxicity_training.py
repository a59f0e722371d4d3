"""Toxicity model training on a bounded sample of labelled documents.

Labels are document-level and don't identify the toxic passage. Training therefore alternates between selecting
each document's top-scoring windows and running gradient descent on them, as in multiple-instance learning.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from claimtally.llm.adam import Adam
from claimtally.llm.batches import release_memory, iter_text_slices
from claimtally.llm.gru import backward, forward, init_weights, sigmoid
from claimtally.llm.tables import sanitize_text
from claimtally.llm.toxicity import (
    ToxicityModel,
    build_sliding_windows,
    embed,
    select_top_windows,
    window_logits,
    word_features,
)
from claimtally.llm.words import sizes_to_offsets, split_words

EXAMPLES_PER_LABEL = 2000
MAX_EXAMPLE_BYTES = 12_000

_EMBEDDING_SIZE = 4
_HIDDEN_SIZE = 8
_MIN_DOC_FREQUENCY = 3
_ROUNDS = 3
_STEPS_PER_ROUND = 80
_DOCUMENT_BATCH_SIZE = 48
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.3
_EM_ITERATIONS = 25
# Pseudocount of non-toxic texts added to each feature's document frequency.
_NOISY_OR_SMOOTHING = 2.0


def _fit_noisy_or(
    feature_ids: np.ndarray, text_idx: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each feature alone makes a text toxic, from (feature, text) occurrence pairs.

    Fits a noisy-OR model by expectation-maximization, so a rare word that only co-occurs with insults is explained
    away. The result provides an embedding initialization that works with few labels.
    """
    doc_freq = np.bincount(feature_ids)
    feature_ids = feature_ids[is_toxic[text_idx]]
    text_idx = text_idx[is_toxic[text_idx]]
    probs = np.full(len(doc_freq), 1e-3)
    for _ in range(_EM_ITERATIONS):
        text_probs = -np.expm1(
            np.bincount(text_idx, np.log1p(-probs)[feature_ids]) - 1e-3
        )
        probs *= np.bincount(feature_ids, 1 / text_probs[text_idx], len(doc_freq)) / (
            doc_freq + _NOISY_OR_SMOOTHING
        )
    return probs


def _featurize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``word_features`` in batches and return the merged word IDs, feature hashes and text bounds."""
    batches = [
        (*word_features(words), np.diff(words.bounds))
        for words in map(split_words, iter_text_slices([texts]))
    ]
    local_ids, hashes, word_counts = zip(*batches)
    offsets, hashes = sizes_to_offsets(
        [batch.shape[1] for batch in hashes]
    ), np.concatenate(hashes, axis=1)
    _, unique_idx, inverse_idx = np.unique(
        hashes[0], return_index=True, return_inverse=True
    )
    global_ids = [
        inverse_idx[ids + offset].astype(np.int32)
        for ids, offset in zip(local_ids, offsets)
    ]
    return (
        np.concatenate(global_ids),
        hashes[:, unique_idx],
        sizes_to_offsets(np.concatenate(word_counts)),
    )


def fit(texts: pa.Array, is_toxic: np.ndarray, seed: int = 0) -> ToxicityModel | None:
    """Fit a model on texts and their boolean labels. Return None if either class has no text containing words."""
    if not len(texts):
        return None
    word_ids, hashes, bounds = _featurize_texts(texts)
    indices_by_label = [
        np.flatnonzero((is_toxic == label) & (np.diff(bounds) > 0))
        for label in (False, True)
    ]
    if not all(map(len, indices_by_label)):
        return None
    feature_ids, features = pd.factorize(hashes.ravel())
    feature_ids = feature_ids.astype(np.int32).reshape(hashes.shape)
    text_features = [
        pd.unique(feature_ids[:, word_ids[start:end]].ravel())
        for start, end in zip(bounds, bounds[1:])
    ]
    feature_text_idx = np.repeat(
        np.arange(len(text_features), dtype=np.int32),
        [len(ids) for ids in text_features],
    )
    text_features = np.concatenate(text_features)
    is_frequent = (np.bincount(text_features) >= _MIN_DOC_FREQUENCY) & (features != 0)
    embedding_idx = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)[feature_ids]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((is_frequent.sum() + 1, _EMBEDDING_SIZE), np.float32)
    embeddings[:-1, 0] = (
        3 * _fit_noisy_or(text_features, feature_text_idx, is_toxic)[is_frequent]
    )
    weights = init_weights(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    optimizer = Adam(weights)
    windows, window_text_idx = build_sliding_windows(word_ids, bounds)
    initial_scores = np.append(embeddings[embedding_idx, 0].sum(axis=0), 0)[
        windows
    ].max(axis=0)
    for round_idx in range(_ROUNDS):
        logits = (
            window_logits(weights, embed(embeddings, embedding_idx), windows)
            if round_idx
            else initial_scores
        )
        top_windows = select_top_windows(logits, window_text_idx, len(texts))
        for _ in range(_STEPS_PER_ROUND):
            batch = np.concatenate(
                [
                    rng.choice(indices, _DOCUMENT_BATCH_SIZE // 2)
                    for indices in indices_by_label
                ]
            )
            batch_windows = top_windows[batch]
            batch_word_ids = windows[:, batch_windows[batch_windows >= 0]]
            batch_embedding_idx = embedding_idx[:, batch_word_ids.ravel()]
            inputs = (
                embed(embeddings, batch_embedding_idx)
                .reshape(-1, *batch_word_ids.shape)
                .swapaxes(0, 1)
            )
            top_logits = np.full(batch_windows.shape, -np.inf, np.float32)
            top_logits[batch_windows >= 0], cache = forward(
                weights, inputs, batch_word_ids >= 0
            )
            text_logits = np.logaddexp.reduce(top_logits, axis=1, keepdims=True)
            d_logits = (
                (sigmoid(text_logits) - is_toxic[batch, None])
                * np.exp(top_logits - text_logits)
                / len(batch)
            )
            gradients, d_inputs = backward(weights, cache, d_logits[batch_windows >= 0])
            optimizer.step(gradients, _LEARNING_RATE / (1 + round_idx))
            word_updates, affix_updates = np.split(
                -_EMBEDDING_LEARNING_RATE
                * d_inputs.swapaxes(0, 1).reshape(2 * _EMBEDDING_SIZE, -1),
                2,
            )
            for column, word_update, affix_update in zip(
                embeddings.T, word_updates, affix_updates
            ):
                np.add.at(
                    column,
                    batch_embedding_idx.ravel(),
                    np.concatenate(
                        [
                            word_update,
                            np.tile(affix_update, len(batch_embedding_idx) - 1),
                        ]
                    ),
                )
            embeddings[-1] = 0
    return ToxicityModel(features[is_frequent], embeddings, weights)


def _sample_per_label(labels_df: DataFrame, n_per_label: int, seed: int) -> DataFrame:
    """Take a deterministic stratified sample: the ``n_per_label`` rows per label with the lowest seeded ID hashes.

    Rows with hashes well above the expected cutoff are filtered out before the sort.
    """
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 53)) / (1 << 53)
    counts = labels_df.agg(
        count_if(col("toxic") == 0), count_if(col("toxic") == 1)
    ).first()
    non_toxic_df, toxic_df = (
        labels_df.where(
            (col("toxic") == label) & (sample_key * count < 2 * n_per_label)
        )
        .orderBy(sample_key)
        .limit(n_per_label)
        for label, count in enumerate(counts)
    )
    return non_toxic_df.union(toxic_df)


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityModel | None:
    """Train on documents whose ``toxic`` label is 0 or 1. Other labels and rows with a null ID are ignored.

    The sample collected to the driver is bounded: up to ``examples_per_label`` IDs are sampled per label, and their
    distinct texts of at most ``max_example_bytes`` are used without truncation. Training is deterministic.
    """
    sampled_df = _sample_per_label(
        labels_df.where("doc_id IS NOT NULL").select("doc_id", "toxic"),
        examples_per_label,
        seed,
    )
    texts_df = (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .withColumn("text", sanitize_text())
    )
    short_texts_df = texts_df.where(octet_length("text") <= max_example_bytes)
    examples = (
        short_texts_df.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .toArrow()
    )
    columns = ["text", "toxic"]
    unique_examples = (
        examples.group_by(columns)
        .aggregate([])
        .sort_by([(name, "ascending") for name in columns])
    )
    model = fit(
        unique_examples["text"].combine_chunks(),
        unique_examples["toxic"].to_numpy() == 1,
        seed,
    )
    release_memory()
    return model
