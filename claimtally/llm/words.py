"""Tokenize a batch of texts into 64-bit word hashes, using vectorized operations on the UTF-8 bytes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts, concatenated into flat arrays."""

    hashes: np.ndarray
    bounds: np.ndarray
    """The words of text ``i`` span indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""
    starts: np.ndarray
    lengths: np.ndarray
    octets: np.ndarray
    """The eight bytes starting at each byte offset, read as a little-endian uint64."""


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given the sizes of consecutive runs."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word bytes in lower-case text, excluding ASCII, Latin-1, general and CJK punctuation."""
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    lead_offsets = np.flatnonzero(data >= 0xC2)
    first = data[lead_offsets]
    second = data[lead_offsets + 1]
    in_word[lead_offsets[first == 0xC2, None] + np.arange(2)] = False
    in_word[
        lead_offsets[((first == 0xE2) | (first == 0xE3)) & (second == 0x80), None]
        + np.arange(3)
    ] = False
    return in_word


def split_words(texts: pa.Array, with_punctuation: bool = False) -> Words:
    """Split texts into lower-case alphanumeric words. ``texts`` must not contain nulls.

    If ``with_punctuation`` is set, split on ASCII whitespace instead.
    """
    lowered = pc.utf8_lower(texts).cast(pa.large_string())
    offsets = np.frombuffer(lowered.buffers()[1], np.int64, len(texts) + 1)
    data = np.zeros(offsets[-1] + 8, np.uint8)
    data[:-8] = np.frombuffer(lowered.buffers()[2] or b"", np.uint8, offsets[-1])
    octets = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    in_word = data > ord(" ") if with_punctuation else _word_byte_mask(data)
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1]])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    lengths = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - starts

    hashes = mix64(octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    run_ids, chunk_idx = enumerate_runs((lengths[long_words] - 1) // 8)
    word_idx = long_words[run_ids]
    chunk_offsets = 8 * (chunk_idx + 1)
    chunks = (
        octets[starts[word_idx] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(mix64(chunks) + chunk_offsets.astype(np.uint64)))
    return Words(hashes, np.searchsorted(starts, offsets), starts, lengths, octets)
