"""Tests for license detection, using notices embedded in synthetic text."""

import re

import pytest

from claimtally.errors import ConfigurationError
from claimtally.llm import jobs, licenses
from claimtally.llm.license_texts import TEMPLATES
from claimtally.llm.licenses import Settings, scan_licenses
from tests.compare import assert_rows
from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)


def test_job_detects_sample_licenses_without_python_udfs(spark, data_dir):
    notices = {
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "GPL-3.0": "the gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    normalized = {
        doc_id: re.sub(r"\W+", " ", text.lower())
        for doc_id, text in load_sample_texts(data_dir).items()
    }
    expected = [
        (doc_id, ",".join(name for name in notices if notices[name] in text))
        for doc_id, text in normalized.items()
    ]
    result = jobs.license_scan(spark, data_dir)
    assert not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop", get_executed_plan(result)
    )
    assert_rows(result.select("doc_id", "licenses"), expected)


def test_each_template_matches_only_its_own_license_at_every_alignment(spark):
    cases = [
        (name, text, offset)
        for name, texts in TEMPLATES.items()
        for text in texts
        for offset in range(4)
    ]
    texts = [
        f"{generate_text(0, offset)} {text.upper()} {generate_text(1, offset % 2 * 9)}"
        for _, text, offset in cases
    ]
    matches_df = (
        scan_licenses(create_documents_df(spark, enumerate(texts)))
        .selectExpr("doc_id", "inline(matches)")
        .drop("n_words")
    )
    assert_rows(
        matches_df,
        [(doc_id, name, 1.0, offset) for doc_id, (name, _, offset) in enumerate(cases)],
    )


def test_containment_is_exact_and_local_across_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(licenses, "_CHARACTERS_PER_SCAN", 200)
    words = generate_text("terms", 21).split()

    def replace_words(*positions):
        return " ".join(
            "changed" if position in positions else word
            for position, word in enumerate(words)
        )

    split_notice = (
        f"{' '.join(words[:11])} {generate_text(2, 100)} {' '.join(words[10:])}"
    )
    rows = [
        (1, replace_words(5)),
        (2, replace_words(5, 12)),
        (3, replace_words(0, 5, 12)),
        (4, split_notice),
        (5, None),
    ]
    rows += [
        (6, ""),
        (7, "one"),
        (None, f"{generate_text(3, 100_000)} {replace_words()}"),
        (1, replace_words(5)),
    ]
    templates = {"A": [replace_words()], "Twin": [replace_words()]}
    scanned_df = scan_licenses(
        with_clashing_columns(create_documents_df(spark, rows), "shingles", "license"),
        templates,
    )
    expected = {1: 0.9, 2: 0.8, None: 1.0}
    assert {
        row[0]: row[1]
        for row in scanned_df.select("doc_id", "matches.containment").collect()
    } == {
        doc_id: [expected[doc_id]] * 2 if doc_id in expected else []
        for doc_id, _ in rows
    }


@pytest.mark.parametrize(
    "settings",
    [Settings(), Settings(window=8, fragment=3, hashes_per_band=1, recall=0.9999)],
)
def test_uses_fewest_bands_that_meet_worst_case_recall(settings):
    band_match_prob = (settings.fragment / settings.window) ** settings.hashes_per_band
    assert (
        1 - (1 - band_match_prob) ** settings.bands
        >= settings.recall
        > 1 - (1 - band_match_prob) ** (settings.bands - 1)
    )


def test_handles_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ConfigurationError, match="Short"):
        scan_licenses(create_documents_df(spark, []), {"Short": ["public domain"]})
