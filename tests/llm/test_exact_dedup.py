"""Tests that block-based exact deduplication groups documents only when their texts are identical."""

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimtally.llm import jobs
from claimtally.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from claimtally.llm.tables import split_by_bloom_filter
from tests.brute_force import group_by
from tests.compare import assert_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_documents_df,
    generate_text,
    run_sql,
    with_clashing_columns,
)


def compute_expected_duplicate_flags(rows):
    for group in group_by(rows, lambda row: row[1] or "").values():
        keep_id = max(
            (doc_id for doc_id, _ in group if doc_id is not None), default=None
        )
        yield from (
            (doc_id, keep_id, len(group), doc_id == keep_id) for doc_id, _ in group
        )


def test_job_matches_reference_sql(spark, data_dir):
    assert_rows(
        jobs.exact_dedup(spark, data_dir),
        run_sql(data_dir, "documents", jobs.EXACT_DEDUP_SQL),
    )


def test_marks_duplicates_with_shared_blocks_and_skewed_text(
    spark, no_broadcast, many_partitions
):
    texts = [
        "".join(blocks)
        for size in range(5)
        for blocks in product(["ab", "é", "a"], repeat=size)
    ]
    rows = list(
        enumerate(
            [*texts, *texts[::7], *["abaéaab"] * 80, None, "ab\x00", "AB", "ab "], -5
        )
    )
    rows += [
        (None, "ab"),
        (None, "alone"),
        (None, "other"),
        (7, "same ID"),
        (900, "twice"),
        (900, "twice"),
    ]
    marked_df = mark_exact_copies(
        with_clashing_columns(create_documents_df(spark, rows), "kept"), block_bytes=2
    )
    assert marked_df.columns == [
        "doc_id",
        "source",
        *CLASHING_COLUMNS,
        "keep_id",
        "group_size",
        "kept",
    ]
    assert_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"),
        compute_expected_duplicate_flags(rows),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    for function_name in ("hash", "xxhash64"):
        monkeypatch.setattr(F, function_name, lambda *_: lit(7).cast("long"))
    rows = list(enumerate(["abcd", "cdab", "abcd", "ab", "abc", "abab"]))
    assert_rows(
        mark_exact_copies(create_documents_df(spark, rows), block_bytes=2).drop(
            "source"
        ),
        compute_expected_duplicate_flags(rows),
    )


def test_drop_exact_copies_keeps_one_complete_row_per_text(spark):
    long_text = generate_text(0, 150_000)
    rows = [
        (1, long_text, "a"),
        (2, long_text, None),
        (3, long_text + ".", "a"),
        (4, None, "a"),
        (5, "", "b"),
    ]
    docs = with_clashing_columns(
        create_documents_df(
            spark, [*rows, (6, "x", "b"), (6, "x", "a"), (None, "y", "c")]
        )
    )
    deduped_df = drop_exact_copies(docs, block_bytes=1 << 19)
    assert deduped_df.dtypes == docs.dtypes
    expected = [rows[1], rows[2], rows[4], (6, "x", "a"), (None, "y", "c")]
    assert_rows(
        deduped_df, [(*row, *["mine"] * len(CLASHING_COLUMNS)) for row in expected]
    )


@pytest.mark.parametrize("operator", [mark_exact_copies, drop_exact_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    assert candidates_df.count() + unmatched_df.count() == 200_000
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() < 20_200
