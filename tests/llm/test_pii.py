"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import hashlib
import re
import time
from random import Random

import pyarrow as pa

from claimtally.llm import jobs, pii
from tests.compare import assert_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)


def compute_luhn_sum(digits):
    return sum(map(int, digits[::-2])) + sum(
        int("0246813579"[int(digit)]) for digit in digits[-2::-2]
    )


def base_spans(text):
    """Return spans of the base PII kinds, matching simple reference regexes from left to right."""
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 12 <= len(digits) <= 19
            and compute_luhn_sum(digits) % 10 == 0,
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_reports_base_spans_in_sample(spark, data_dir):
    expected = []
    for doc_id, text in load_sample_texts(data_dir).items():
        spans = base_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_rows(jobs.personal_data(spark, data_dir).drop("spans"), expected)


def test_base_spans_match_reference_regexes_on_random_text():
    rng = Random(5)
    fragments = [
        *"@@...-+ ()a🙂٣\n",
        "1",
        "25",
        "0255",
        "256",
        "1.2",
        ".3.4",
        "4111",
        "0000",
        "+49 ",
        "b.c",
        "a@b.c",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(20_000)
    ]
    detected = pii._detect_spans_batch(pa.array(texts), pii.MIN_SCORE)
    assert [[span[:3] for span in spans if span[4]] for spans in detected] == list(
        map(base_spans, texts)
    )
    assert {span[0] for spans in detected for span in spans} >= set(pii.BASE_KINDS)


def test_redaction_uses_checksums_and_context(spark):
    cases = {
        "🙂 pay GB82 WEST 1234 5698 7654 32 NOW": "🙂 pay <IBAN> NOW",
        "BE68 5390 0754 7034 EUR": "<IBAN> EUR",
        "pay GB83WEST12345698765433": None,
        "firm 11.222.333/0001-81, not 11.222.333/0001-82": "firm <CNPJ>, not 11.222.333/0001-82",
        "CPF 52998224725 or 529.982.247-25": "CPF <CPF> or <CPF>",
        "item 52998224725": None,
        "call (555) 555-0100": "call <PHONE>",
        "call about order 555-555-0100": None,
        "ssn 078-05-1120": "ssn <SSN>",
        "shelf 078-05-1120": None,
        "4111111111111111 5500 0000 0000 0004 4111111111111112": "<CARD> <CARD> 4111111111111112",
        "+1 (555) 555-0100 192.0.2.171": "<PHONE> <IP>",
        "from 2001:db8::8a2e:370:7334 at 12:30:45": "from <IPV6> at 12:30:45",
        "192.0.2.1@mail.example": "<EMAIL>",
    }
    redacted_df = create_documents_df(spark, enumerate(cases)).select(
        "text", pii.redact("text")
    )
    assert_rows(redacted_df, [(text, masked or text) for text, masked in cases.items()])


def test_find_spans_scores_matches_and_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    cases = {
        None: [],
        "": [],
        "server 192.0.2.1": [("ip", 7, 16, 0.95, True)],
        "version 1.0.2.1": [("ip", 8, 15, 0.25, True)],
        "1.2.3.4@a.b": [("email", 0, 11, 0.9, True), ("ip", 0, 7, 0.6, True)],
        f"{long_text} a@b.example": [
            ("email", len(long_text) + 1, len(long_text) + 12, 0.9, True)
        ],
    }
    docs = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in cases] * 2)
    )
    rows = docs.select("text", pii.find_spans("text")).collect()
    assert len(rows) == 2 * len(cases) and all(
        spans == cases[text] for text, spans in rows
    )
    assert create_documents_df(spark, []).select(pii.find_spans("text")).collect() == []


def test_detection_runs_in_linear_time_on_repetitive_input():
    start_time = time.process_time()
    fragments = ["a", "1", "1 ", "1.", "+1 ", "a@", "a.", "AB12 ", "a:", "("]
    pii._detect_spans_batch(
        pa.array([f"+1{fragment * 30_000}@" for fragment in fragments]), pii.MIN_SCORE
    )
    assert time.process_time() - start_time < 30
