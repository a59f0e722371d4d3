"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import os
import struct
import time
import unicodedata
from itertools import product
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken

from claimtally.errors import ConfigurationError
from claimtally.llm import bpe, jobs
from claimtally.llm.pieces import pretokenize
from tests.compare import assert_rows
from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_locally(ranks, texts, pattern=bpe.SPLIT_PATTERN):
    latin1_ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
    return bpe._Encoder(latin1_ranks, pattern)(pa.array(texts)).to_pylist()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))


def test_round_trip_job_matches_tiktoken_and_encodes_once(spark, data_dir, ranks):
    encode = build_reference_encoder(ranks)
    expected = []
    for doc_id, text in load_sample_texts(data_dir).items():
        ids = encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result = jobs.bpe_round_trip(spark, data_dir)
    assert get_executed_plan(result).count("ArrowEvalPython") == 2
    assert_rows(result, expected)


def test_edge_case_texts_round_trip(spark, ranks):
    texts = [
        None,
        "",
        " ",
        "\x00\r\n\n  x \t",
        "it's 'S <|endoftext|>",
        "日本語🙂é\x85\xa0 \x1c",
    ]
    texts += [generate_text(1, 200_000), "a", "a"]
    tokenizer = bpe.broadcast_tokenizer(spark, ranks)
    encode = build_reference_encoder(ranks)
    docs = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "ids"
    )
    encoded = docs.withColumn("ids", bpe.encode("text", tokenizer))
    rows = encoded.select("text", "ids", bpe.decode("ids", tokenizer)).collect()
    assert len(rows) == len(texts)
    assert all(
        (ids, decoded) == (encode(text or ""), (text or "").encode())
        for text, ids, decoded in rows
    )
    assert (
        create_documents_df(spark, []).select(bpe.encode("text", tokenizer)).collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [([104, 105],), (None,), ([104, None],), ([256],), ([-1],), ([],)],
        "ids array<int>",
    )
    decoded = ids_df.coalesce(1).select(
        bpe.decode("ids", bpe.broadcast_tokenizer(spark, BYTE_RANKS))
    )
    assert [row[0] for row in decoded.collect()] == [b"hi", None, None, None, None, b""]


def test_encoding_matches_tiktoken_for_assigned_unicode_characters(ranks):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(f"a{c}'s  {c}" for c in characters[offset : offset + 500])
        for offset in range(0, len(characters), 500)
    ]
    assert encode_locally(ranks, texts) == list(
        map(build_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("n_texts", [0, 1, 2, 30_000])
def test_pretokenize_matches_split_pattern(n_texts):
    rng = Random(n_texts)
    fragments = [*"'''   \n\tstrevmldS1²-é日🙂\xa0\x1c\x00", "'re", "'ll", "'ve"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(n_texts)
    ]
    expected = [
        [match.encode() for match in regex.findall(bpe.SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert pretokenize(pa.array(["skipped'", *texts])[1:]).to_pylist() == expected


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"\p{N}{1,3}|[^\p{N}\n]+|\n"])
@pytest.mark.parametrize(
    "texts",
    [
        [""],
        ["", ""],
        ["a"],
        ["", "12345 ação\n", *(generate_text(n, 30) for n in range(99))],
    ],
)
def test_encoding_matches_tiktoken_across_patterns_and_batches(ranks, pattern, texts):
    assert encode_locally(ranks, texts, pattern) == list(
        map(build_reference_encoder(ranks, pattern), texts)
    )


def test_cache_eviction_does_not_change_token_ids(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 50)
    encoder = bpe._Encoder(
        {token.decode("latin-1"): rank for token, rank in ranks.items()},
        bpe.SPLIT_PATTERN,
    )
    texts = [generate_text(seed % 3, 500) for seed in range(8)]
    assert [encoder(pa.array([text]))[0].as_py() for text in texts] == list(
        map(build_reference_encoder(ranks), texts)
    )
    assert len(encoder.compatible) <= 50


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_for_random_ranks(seed):
    rng = Random(seed)
    tokens = [
        "".join(letters).encode()
        for length in range(2, 6)
        for letters in product("ab", repeat=length)
    ]
    ranks = BYTE_RANKS | {
        token: 256 + rank for rank, token in enumerate(rng.sample(tokens, 35))
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)]
    assert encode_locally(ranks, texts) == list(
        map(build_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("unit", ["a", "ab", " ", "-", "0", "ção"])
def test_very_long_word_encodes_in_linear_time(ranks, unit):
    start_time = time.process_time()
    short_ids, long_ids = encode_locally(ranks, [unit * 3001, unit * 300_001])
    assert time.process_time() - start_time < 20
    assert short_ids == build_reference_encoder(ranks)(unit * 3001)
    assert long_ids[:20] == short_ids[:20]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}, BYTE_RANKS | {b"ab": bpe.MAX_TOKENS}]
)
def test_invalid_vocabulary_raises_configuration_error(spark, ranks):
    with pytest.raises(ConfigurationError):
        bpe.broadcast_tokenizer(spark, ranks)
