"""Pre-tokenization: split texts into the pieces that a byte-level tokenizer encodes separately."""

import numpy as np
import pyarrow as pa
import regex

# Splits a text into contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A character's class is the index of the capture group that matches it.
_CHAR_CLASS_PATTERN = regex.compile(r"(\p{L})|(\p{N})|(\s)|(.)", regex.DOTALL)
_WHITESPACE_CLASS = 3


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, running the regex once per distinct value."""
    counts = np.bincount(code_points)
    unique_codes = np.flatnonzero(counts)
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[unique_codes] = [
        _CHAR_CLASS_PATTERN.match(chr(code)).lastindex for code in unique_codes.tolist()
    ]
    return class_lookup.take(code_points)


def _find_piece_boundaries(
    code_points: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of where ``SPLIT_PATTERN`` matches start. ``text_boundaries`` marks where texts start and end."""
    char_classes = _classify_code_points(code_points)
    boundaries = text_boundaries.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run if more text follows. If it is a space, it joins the next piece.
    is_whitespace = char_classes == _WHITESPACE_CLASS
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~text_boundaries[1:-1]
    )
    boundaries[:-2] |= is_last_whitespace
    boundaries[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(boundaries[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~text_boundaries[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        boundaries[starts + 1], boundaries[starts + 1 + len(suffix)] = False, True
    return boundaries


def pretokenize(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.LargeListArray:
    """Return the UTF-8 bytes of every match of ``pattern`` in each text. Texts must not be null.

    Matches of the default pattern depend only on neighbouring characters, so they are found with vectorized array
    operations.
    """
    if pattern != SPLIT_PATTERN:
        return pa.array(
            map(regex.compile(pattern).findall, texts.to_pylist()),
            pa.large_list(pa.large_binary()),
        )
    strings = texts.to_pylist()
    joined = "".join(strings)
    text_offsets = np.cumsum([0, *map(len, strings)])
    text_boundaries = np.zeros(len(joined) + 1, bool)
    text_boundaries[text_offsets] = True
    piece_offsets = np.flatnonzero(
        _find_piece_boundaries(
            np.frombuffer(joined.encode("utf-32-le"), "<i4"), text_boundaries
        )
    )

    data = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    buffers = [None, pa.py_buffer(byte_offsets[piece_offsets]), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(piece_offsets, text_offsets), pieces
    )
