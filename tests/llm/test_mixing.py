"""Tests that source mixing matches document-by-document weighted fair queuing."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from claimtally.llm import jobs, mixing
from tests.brute_force import group_by, load
from tests.compare import assert_rows
from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)


def compute_expected_targets(source_sizes: dict) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [
                name for name in shares if shares[name] > 2 * source_sizes[name]
            ]
        ):
            return capped | shares
        for name in over_cap:
            capped[name] = 2 * source_sizes[name]
            del weights[name]


def test_job_samples_each_source_close_to_target(spark, data_dir):
    result = jobs.source_mix(spark, data_dir)
    rows = result.collect()
    assert not re.search("Python|Arrow|RDD", get_executed_plan(result))
    sizes = {
        doc.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", doc.text))
        for doc in load(data_dir, "documents")
    }
    assert_rows([(row.doc_id, row.size) for row in rows], sizes.items())
    by_source = group_by(rows, lambda row: row.source)
    targets = compute_expected_targets(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in by_source.items()
        }
    )
    for source, source_rows in by_source.items():
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )
        repeat_counts = {row.taken / row.size for row in source_rows}
        assert repeat_counts <= {0, 1} or repeat_counts <= {1, 2}
    assert 1.49 < sum(row.taken for row in rows) / sum(sizes.values()) <= 1.5


def test_order_matches_fair_queuing_regardless_of_partitioning(
    spark, no_broadcast, many_partitions
):
    rows = [
        (n, generate_text(n, 1 + n % 7), "hot" if n % 2 else "abc"[n % 3])
        for n in range(400)
    ]
    weights = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("b", 1), ("absent", 9)], "source string, weight int"
    )
    docs = create_documents_df(spark, rows)
    mix = mixing.plan_mix(mixing.word_counts(docs), weights, 0.5, 3)
    mixed_rows = (
        mixing.apply_mix(docs, mix, offset_column="offset").orderBy("offset").collect()
    )
    words_emitted, finish_times = Counter(), []
    for row in mixed_rows:
        assert row.offset == words_emitted.total()
        words_emitted[row.source] += len(row.text.split())
        finish_times.append(
            words_emitted[row.source] / {"hot": 1, "a": 2, "b": 1}[row.source]
        )
    assert finish_times == sorted(finish_times)
    assert (
        0 <= 0.5 * sum(len(row[1].split()) for row in rows) - words_emitted.total() < 7
    )

    repartitioned_mix = mixing.plan_mix(
        mixing.word_counts(create_documents_df(spark, rows[::-1], 7)), weights, 0.5, 3
    )
    assert_rows(repartitioned_mix.schedule, mix.schedule)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, long_text, "B"),
        (2, long_text, "a"),
        (2, long_text, "a"),
        (None, "x\xa0y\x0bz", "é"),
        (None, "x y", None),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*rows, (5, None, "a"), (6, " \n", "\U0001f3e5")]),
        "offset",
    )
    mix = jobs.plan_production_mix(docs)
    usage = mixing.compute_document_usage(mix)
    targets = compute_expected_targets(
        {"B": 100_000, "a": 100_000, "é": 2, "\U0001f3e5": 0, None: 2}
    )
    assert_rows(
        usage.select("source", "target").distinct(),
        [(name, float(size)) for name, size in targets.items()],
    )
    expected_usage = [
        (1, 100_000, 200_000),
        (2, 100_000, 0),
        (None, 2, 4),
        (None, 2, 4),
        (5, 0, 0),
        (6, 0, 0),
    ]
    assert_rows(usage.select("doc_id", "size", "taken"), expected_usage)
    mixed_df = mixing.apply_mix(docs, mix)
    assert mixed_df.dtypes == docs.dtypes
    assert_rows(
        mixed_df.select("source", col("offset")),
        [(source, "mine") for source in ("B", "é", None)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    mix = jobs.plan_production_mix(docs)
    assert (
        mixing.compute_document_usage(mix).collect()
        == mixing.apply_mix(docs, mix).collect()
        == []
    )
