"""Linear-time byte-level BPE using backtracking over vocabulary matches.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible: encoding the
pair's bytes in isolation yields the same two tokens (van Antwerpen and Neubeck, 2024). The encoder therefore never
applies merges to the text. It greedily takes the longest match compatible with the previous token and backtracks
when there is none. Bytes are stored as Latin-1 strings, one character per byte, for the Aho-Corasick automaton.

``encode`` and ``decode`` are row-wise column functions: duplicate rows produce identical results, other columns
are unchanged and an empty DataFrame stays empty. Null and empty texts produce no tokens. Texts are never
truncated, and special token strings are encoded as ordinary text.
"""

import base64
import math
import weakref
from collections.abc import Callable, Mapping
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from claimtally.errors import ConfigurationError
from claimtally.llm.batches import map_texts
from claimtally.llm.pieces import SPLIT_PATTERN, pretokenize
from claimtally.llm.words import sizes_to_offsets

MAX_TOKENS = 1 << 21
_MEMO_ENTRIES = 1 << 18
_MAX_CACHED_PIECE_BYTES = 64
_DECODE_BATCH_SIZE = 256
# Below this many pieces, a vectorized step is slower than processing each piece individually.
_MIN_VECTORIZED_BATCH_SIZE = 32

_NO_TOKEN, _END, _START = -1, -2, MAX_TOKENS
# Outside the Latin-1 range, so no match can span it.
_SEPARATOR = "\u0100"


class Tokenizer(NamedTuple):
    """A broadcast vocabulary and its pre-tokenization pattern."""

    ranks: Broadcast
    tokens: Broadcast
    """Token bytes indexed by ID, with nulls for unassigned IDs and a trailing null for out-of-range IDs."""
    pattern: str


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the driver. Each line contains a base64-encoded token and its rank."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


def broadcast_tokenizer(
    spark: SparkSession, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Validate a vocabulary and broadcast it to the executors. A token's rank is also its ID."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ConfigurationError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if (
        len(set(ranks.values())) < len(ranks)
        or min(ranks.values()) < 0
        or max(ranks.values()) >= MAX_TOKENS
    ):
        raise ConfigurationError(
            f"ranks must be distinct and lie between 0 and {MAX_TOKENS - 1}"
        )
    latin1_ranks = {
        token.decode("latin-1"): rank for token, rank in ranks.items() if token
    }
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )
    return Tokenizer(
        spark.sparkContext.broadcast(latin1_ranks),
        spark.sparkContext.broadcast(tokens),
        pattern,
    )


class _BoundedCache(dict):
    """Memoizes a method's results, clearing all entries when full."""

    def __init__(self, method: Callable):
        # A strong reference would create a cycle, keeping a finished task's caches in worker memory.
        self.method = weakref.WeakMethod(method)

    def __missing__(self, key):
        result = self.method()(key)
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        self[key] = result
        return result


class _Encoder:
    """Per-task BPE encoder holding the Aho-Corasick automaton and caches."""

    def __init__(self, ranks: Mapping[str, int], pattern: str):
        self.ranks, self.pattern = ranks, pattern
        self.tokens = dict(zip(ranks.values(), ranks))
        # The automaton reports end offsets, so match in reverse to get start offsets.
        self.automaton = ahocorasick.Automaton()
        self.automaton.add_word(_SEPARATOR, _END)
        for token, rank in ranks.items():
            if len(token) > 1:
                self.automaton.add_word(token[::-1], rank)
        self.automaton.make_automaton()
        self.byte_tokens = np.array([ranks[chr(byte)] for byte in range(256)])
        self.length, self.shorter = np.zeros((2, max(self.tokens) + 1), np.int64)
        self.length[list(self.tokens)] = list(map(len, ranks))
        self.shorter[list(self.tokens)] = list(map(self._shorter, ranks))
        self.merges = _BoundedCache(self._merges)
        self.compatible = _BoundedCache(self._compatible)
        self.known_pieces: dict[bytes, bytes] = {}

    def _merges(self, token: int) -> list[tuple[float, str, str]]:
        """Return the BPE merge steps for a token's bytes as (next merge rank, first part, last part) tuples."""
        parts, steps = list(self.tokens[token]), []
        while True:
            pair_ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            rank = min(pair_ranks, default=math.inf)
            steps.append((rank, parts[0], parts[-1]))
            if rank == math.inf:
                return steps
            idx = pair_ranks.index(rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _shorter(self, token: str) -> int:
        """Return the ID of the longest token that is a proper prefix of ``token``, or ``_NO_TOKEN`` for one byte."""
        while token := token[:-1]:
            if token in self.ranks:
                return self.ranks[token]
        return _NO_TOKEN

    def _compatible(self, pair: int) -> bool:
        """Check whether BPE produces the right token after the left one without merging across their boundary."""
        left, right = divmod(pair, MAX_TOKENS)
        right_merges = self.merges[right]
        if right_merges[-1][1] != self.tokens[right]:
            return False
        if left == _START:
            return True
        left_merges, i, j = self.merges[left], 0, 0
        while True:
            (left_rank, _, last), (right_rank, first, _) = (
                left_merges[i],
                right_merges[j],
            )
            boundary_rank = self.ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _longest_matches(self, joined: str) -> np.ndarray:
        """Return the longest token starting at each position (at least one byte), or ``_END`` at separators."""
        ends, tokens = (
            np.fromiter(
                chain.from_iterable(self.automaton.iter(joined[::-1])), np.int32
            )
            .reshape(-1, 2)
            .T
        )
        is_first_match = np.diff(ends, prepend=-1) != 0
        longest = self.byte_tokens[
            np.frombuffer(joined.encode("latin-1", "replace"), np.uint8)
        ]
        longest[len(joined) - 1 - ends[is_first_match]] = tokens[is_first_match]
        return longest

    def _backtrack(
        self, positions: np.ndarray, longest: np.ndarray, accepted: np.ndarray
    ) -> None:
        """Encode the pieces starting at ``positions``, recording each token in ``accepted`` at its end offset.

        At each step, a piece accepts its candidate token, tries the next shorter one, or backtracks by one token.
        Only one compatible sequence leads to each position, so no position is reached twice and the runtime is
        linear. Steps are vectorized across pieces until only a few remain.
        """
        tokens = longest[positions]
        while len(positions) >= _MIN_VECTORIZED_BATCH_SIZE:
            exhausted = tokens == _NO_TOKEN
            is_compatible = np.zeros(len(positions), bool)
            pairs = (accepted[positions] * MAX_TOKENS + tokens)[~exhausted]
            is_compatible[~exhausted] = np.fromiter(
                map(self.compatible.__getitem__, pairs.tolist()), bool, len(pairs)
            )
            tokens[exhausted], accepted[positions[exhausted]] = (
                accepted[positions[exhausted]],
                _NO_TOKEN,
            )
            positions = positions + self.length[tokens] * (
                is_compatible.astype(int) - exhausted
            )
            accepted[positions[is_compatible]] = tokens[is_compatible]
            tokens = np.where(is_compatible, longest[positions], self.shorter[tokens])
            positions = positions[tokens != _END]
            tokens = tokens[tokens != _END]
        for position, token in zip(positions.tolist(), tokens.tolist()):
            self._finish(position, token, longest.data, accepted.data)

    def _finish(
        self, position: int, token: int, longest: memoryview, accepted: memoryview
    ) -> None:
        """Finish encoding a single piece with a scalar loop."""
        compatible = self.compatible
        length = self.length.data
        shorter = self.shorter.data
        while token != _END:
            if token == _NO_TOKEN:
                prev_token, accepted[position] = accepted[position], _NO_TOKEN
                position = position - length[prev_token]
                token = shorter[prev_token]
            elif compatible[accepted[position] * MAX_TOKENS + token]:
                position += length[token]
                accepted[position], token = token, longest[position]
            else:
                token = shorter[token]

    def _encode(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each piece as little-endian int32 token IDs. A piece that is already a token is not split."""
        longest = self._longest_matches(
            _SEPARATOR.join([piece.decode("latin-1") for piece in pieces]) + _SEPARATOR
        )
        ends = np.flatnonzero(longest == _END)
        starts = np.append(0, ends[:-1] + 1)
        accepted = np.full(len(longest), _NO_TOKEN)
        accepted[starts] = _START
        is_single_token = (starts < ends) & (
            self.length[longest[starts]] == ends - starts
        )
        accepted[ends[is_single_token]] = longest[starts[is_single_token]]
        self._backtrack(starts[(starts < ends) & ~is_single_token], longest, accepted)
        is_token = (accepted != _NO_TOKEN) & (accepted != _START)
        ids = accepted[is_token].astype("<i4").tobytes()
        bounds = 4 * sizes_to_offsets(is_token)[np.append(0, ends + 1)]
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]

    def _recall_or_encode(self, pieces: list[bytes]) -> list[bytes]:
        """Encode distinct pieces, caching the results for short ones. The cache is cleared when full."""
        encoded = list(map(self.known_pieces.get, pieces))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        if len(self.known_pieces) >= _MEMO_ENTRIES:
            self.known_pieces.clear()
        for idx, ids in zip(
            cache_misses, self._encode([pieces[idx] for idx in cache_misses])
        ):
            encoded[idx] = ids
            if len(pieces[idx]) <= _MAX_CACHED_PIECE_BYTES:
                self.known_pieces[pieces[idx]] = ids
        return encoded

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces = pretokenize(texts, self.pattern)
        dict_array = pieces.values.dictionary_encode()
        encoded = pa.array(
            self._recall_or_encode(dict_array.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        _, offsets, ids = encoded.take(dict_array.indices).buffers()
        bounds = (
            np.frombuffer(offsets, np.int64, len(dict_array) + 1)[
                pieces.offsets.to_numpy()
            ]
            // 4
        )
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), np.frombuffer(ids or b"", "<i4", bounds[-1])
        )


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode a text column as arrays of token IDs."""
    ranks, _, pattern = tokenizer
    return map_texts(text, lambda: _Encoder(ranks.value, pattern), "array<int>")


def _decode_tokens(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    decoded, unknown_id = [], len(tokens) - 1
    for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
        batch = pa.concat_arrays([id_lists.slice(start, _DECODE_BATCH_SIZE)])
        flat_ids = batch.values.fill_null(unknown_id).to_numpy()
        parts = tokens.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        decoded.append(
            pc.binary_join(
                pa.ListArray.from_arrays(batch.offsets, parts, mask=batch.is_null()),
                b"",
            )
        )
    return pa.concat_arrays(decoded)


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token IDs to bytes. Return null if the array is null or contains a null or unknown ID."""
    tokens = tokenizer.tokens
    return arrow_udf(lambda id_lists: _decode_tokens(id_lists, tokens.value), "binary")(
        ids
    )


def encode_checked(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode text and verify the round trip in one worker, returning a struct of ``ids`` and ``round_trips``."""
    ranks, tokens, pattern = tokenizer

    def init_task() -> Callable[[pa.Array], pa.Array]:
        encoder = _Encoder(ranks.value, pattern)

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            round_trips = pc.equal(
                _decode_tokens(ids, tokens.value), texts.cast(pa.binary())
            )
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["ids", "round_trips"]
            )

        return encode_and_verify

    return map_texts(text, init_task, "ids array<int>, round_trips boolean")
