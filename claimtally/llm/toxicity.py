"""Toxicity scoring with a GRU applied to overlapping sliding windows of text.

Each word is represented by its embedding concatenated with the sum of its prefix and suffix embeddings, so the
model generalizes to unseen forms of a known stem. A text's logit is the log-sum-exp of its top-k window logits,
so an insult at the end of a long text counts as much as one in a short text.

``score`` is a column function that depends only on the text: identical texts get identical scores, other columns
are unchanged and empty input gives empty output. Null texts and texts with no words score 0. Long texts are not
truncated.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from claimtally.llm.batches import map_texts
from claimtally.llm.gru import Weights, forward, sigmoid
from claimtally.llm.words import (
    LOW_BYTE_MASKS,
    Words,
    sizes_to_offsets,
    enumerate_runs,
    mix64,
    split_words,
)

THRESHOLD = 0.7
WINDOW_WORDS = 24
WINDOW_STRIDE = 18
TOP_K_WINDOWS = 4

_PREFIX_BYTES = (4, 5, 6, 7, 8)
_SUFFIX_BYTES = (4, 6)
_WINDOW_BATCH_SIZE = 512


class ToxicityModel(NamedTuple):
    """A trained model. ``embeddings[i]`` embeds ``features[i]``; unknown features map to a final row of zeros."""

    features: np.ndarray
    embeddings: np.ndarray
    weights: Weights


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Assign IDs to distinct words. Return the ID of each token, and the word and affix hashes for each ID.

    An affix hash is 0 if the word is shorter than the affix.
    """
    word_ids, unique_hashes = pd.factorize(words.hashes)
    token_idx = np.empty(len(unique_hashes), np.int64)
    token_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[token_idx]
    lengths = words.lengths[token_idx]
    prefix_octets = words.octets[starts]
    affixes = [(size, prefix_octets) for size in _PREFIX_BYTES]
    affixes += [
        (size, words.octets[starts + np.maximum(lengths - size, 0)])
        for size in _SUFFIX_BYTES
    ]
    salts = mix64(np.arange(len(affixes), dtype=np.uint64))
    affix_hashes = [
        mix64(octets & LOW_BYTE_MASKS[n] ^ salt) * (lengths >= n)
        for salt, (n, octets) in zip(salts, affixes)
    ]
    return word_ids, np.stack([unique_hashes, *affix_hashes])


def embed(embeddings: np.ndarray, embedding_idx: np.ndarray) -> np.ndarray:
    """Concatenate each word's embedding with the sum of its affix embeddings. The result has shape (feature, word)."""
    vectors = embeddings.take(embedding_idx, axis=0)
    return np.ascontiguousarray(
        np.concatenate([vectors[0], vectors[1:].sum(axis=0)], axis=1).T
    )


def build_sliding_windows(
    word_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping windows of word IDs, shaped (step, window) and padded with -1, and their text indices."""
    n_words = np.diff(bounds)
    text_idx, window_idx = enumerate_runs(
        (n_words > 0) + -(-np.maximum(n_words - WINDOW_WORDS, 0) // WINDOW_STRIDE)
    )
    positions = (
        bounds[text_idx] + window_idx * WINDOW_STRIDE + np.arange(WINDOW_WORDS)[:, None]
    )
    return (
        np.where(
            positions < bounds[text_idx + 1], word_ids.take(positions, mode="clip"), -1
        ),
        text_idx,
    )


def window_logits(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Compute the logit for each window. ``inputs`` has one column per word ID."""
    logits = np.empty(windows.shape[1], np.float32)
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE)
        logits[batch], _ = forward(
            weights,
            inputs.take(windows[:, batch], axis=1).swapaxes(0, 1),
            windows[:, batch] >= 0,
        )
    return logits


def select_top_windows(
    logits: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the indices of each text's top-k windows by logit, padded with -1."""
    order = np.lexsort([-logits, text_idx])
    rank = (
        np.arange(len(text_idx))
        - sizes_to_offsets(np.bincount(text_idx, minlength=n_texts))[text_idx]
    )
    is_top_k = rank < TOP_K_WINDOWS
    top_windows = np.full((n_texts, TOP_K_WINDOWS), -1)
    top_windows[text_idx[is_top_k], rank[is_top_k]] = order[is_top_k]
    return top_windows


def scorer(model: ToxicityModel) -> Callable[[pa.Array], pa.Array]:
    """Build a function that scores a batch of texts."""
    feature_index = pd.Index(model.features)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        word_ids, features = word_features(words)
        inputs = embed(
            model.embeddings,
            feature_index.get_indexer(features.ravel()).reshape(features.shape),
        )
        windows, text_idx = build_sliding_windows(word_ids, words.bounds)
        logits = window_logits(model.weights, inputs, windows)
        top_logits = np.append(logits, -np.inf)[
            select_top_windows(logits, text_idx, len(texts))
        ]
        return pa.array(sigmoid(np.logaddexp.reduce(top_logits, axis=1)).round(4))

    return score_batch


def score(text: Column | str, model: ToxicityModel | None) -> Column:
    """Return the probability that a text is toxic, or 0 if ``model`` is None (insufficient training data)."""
    return map_texts(text, lambda: scorer(model), "double") if model else lit(0.0)


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``. Requires no shuffle."""
    scored_df = docs_df.select(
        struct("*").alias("row"), score("text", model).alias("score")
    )
    return scored_df.where(col("score") < threshold).select("row.*")
