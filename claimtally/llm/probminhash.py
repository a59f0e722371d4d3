"""Weighted shingling, probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions" (2018),
and Ertl, "ProbMinHash" (2020). When no shingle repeats, the similarity equals the standard Jaccard index.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimtally.llm.words import sizes_to_offsets, enumerate_runs, mix64, split_words

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_MATRIX_COLUMNS = 2048


class Shingles(NamedTuple):
    """The distinct shingles of each text in a batch. Text ``i`` spans ``bounds[i]:bounds[i + 1]``, sorted by hash."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights for one text."""
        span = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.hashes[span], self.weights[span]


def weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Build shingles of ``shingle_size`` words, weighted by ``1 + log(count)`` and normalized to sum to 1 per text.

    Log scaling prevents a frequently repeated line from dominating a text. A text shorter than ``shingle_size``
    produces a single shingle, and a text with no words produces the empty shingle.
    """
    words = split_words(texts, with_punctuation=True)
    text_idx, positions = enumerate_runs(
        n_shingles := np.maximum(np.diff(words.bounds) - shingle_size + 1, 1)
    )
    starts = words.bounds[text_idx] + positions
    ends = words.bounds[text_idx + 1]
    padded = np.append(words.hashes, np.zeros(shingle_size, np.uint64))
    hashes = np.zeros(len(text_idx), np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(hashes + padded[starts + offset] * (starts + offset < ends))
    for start, end in pairwise(sizes_to_offsets(n_shingles).tolist()):
        hashes[start:end].sort()
    unique_idx = np.flatnonzero((positions == 0) | (hashes != np.roll(hashes, 1)))
    weights = 1 + np.log(np.diff(unique_idx, append=len(hashes)))
    text_idx = text_idx[unique_idx]
    return Shingles(
        hashes[unique_idx],
        weights / np.bincount(text_idx, weights)[text_idx],
        sizes_to_offsets(np.bincount(text_idx)),
    )


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute ProbMinHash signatures. Two texts match in a slot with probability equal to their similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Arrivals are assigned to
    random slots, and each slot keeps the earliest shingle. A process stops once it can no longer improve any slot
    of its text, usually after one step. All processes advance together, in batches that grow geometrically within
    the first step's memory budget.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, np.uint64)
    hashes, rates = shingles.hashes, shingles.weights
    text_idx = np.repeat(np.arange(n_texts), np.diff(shingles.bounds))
    last_times = np.zeros(len(text_idx))
    n_drawn = 0
    max_batch_elements = max(len(text_idx), 1 << 16)
    while len(text_idx):
        batch_size = max(1, min(n_drawn // 2, max_batch_elements // len(text_idx)))
        bits = mix64(
            hashes
            + _HASH_MULTIPLIER
            * np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)[:, None]
        )
        uniform = ((bits >> np.uint64(24)).astype(np.int64) + 0.5) / 2**40
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        slot_idx = text_idx * n_slots + (
            (bits.astype(np.int64) & 0xFFFFFF) * n_slots >> 24
        )
        np.minimum.at(min_times, slot_idx.ravel(), times.ravel())
        is_earliest = times == min_times[slot_idx]
        signatures[slot_idx[is_earliest]] = np.broadcast_to(hashes, is_earliest.shape)[
            is_earliest
        ]
        active = times[-1] < min_times.reshape(n_texts, n_slots).max(axis=1)[text_idx]
        hashes = hashes[active]
        rates = rates[active]
        text_idx = text_idx[active]
        last_times = times[-1][active]
        n_drawn += batch_size
    return signatures.reshape(n_texts, n_slots)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Slots are salted by position, so bands with equal values don't collide."""
    salted_hashes = mix64(
        signatures + _HASH_MULTIPLIER * np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return (
        salted_hashes.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
    )


def similarity(shingles: Shingles, a: int, b: int) -> float:
    """Compute the exact probability Jaccard similarity of texts ``a`` and ``b``.

    This is the sum over shared shingles i of 1 / (sum over j of max(xj/xi, yj/yi)). Once the shared shingles are
    sorted by x/y, each inner sum is a suffix sum of x plus a prefix sum of y.
    """
    (a_hashes, a_weights), (b_hashes, b_weights) = shingles.of(a), shingles.of(b)
    _, a_idx, b_idx = np.intersect1d(
        a_hashes, b_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(a_weights[a_idx] / b_weights[b_idx])
    x = a_weights[a_idx[order]]
    y = b_weights[b_idx[order]]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Compute upper bounds on pairwise similarity from the fraction of each text's weight in shared shingles.

    The bound is tight when no shingle repeats.
    """
    n_texts = len(shingles.bounds) - 1
    order = np.argsort(shingles.hashes, kind="stable")
    is_duplicate = np.diff(shingles.hashes[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    col_idx = (np.cumsum(equals_next & ~equals_prev) - 1)[equals_prev | equals_next]
    order = order[equals_prev | equals_next]
    text_idx = np.repeat(np.arange(n_texts), np.diff(shingles.bounds))[order]
    shared_weight = np.full((n_texts, n_texts), 1e-9)
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(col_idx // _MATRIX_COLUMNS, prepend=-1)), len(col_idx)]
    ):
        block = np.zeros((n_texts, col_idx[end - 1] % _MATRIX_COLUMNS + 1), np.float32)
        block[text_idx[start:end], col_idx[start:end] % _MATRIX_COLUMNS] = (
            shingles.weights[order[start:end]]
        )
        shared_weight += block @ np.sign(block).T
    return 1 / (1 / shared_weight + 1 / shared_weight.T - 1) + 1e-3
