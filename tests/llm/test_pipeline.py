"""End-to-end pipeline tests on the sample documents plus edge-case rows."""

import subprocess
import sys
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

import corpus_pipeline
from claimtally.llm import bpe, cover_tree, near_dedup, pii, toxicity, window_network
from claimtally.workspace import materialize
from tests.brute_force import load
from tests.llm.corpus import CLASHING_COLUMNS, generate_text
from tests.llm.test_near_dedup import compute_expected_clusters


def write_corpus(output_dir, data_dir, rows) -> str:
    schema = pq.read_schema(f"{data_dir}/documents.parquet")
    table = pa.Table.from_pylist(rows, schema)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(
    spark, data_dir, tmp_path, monkeypatch
):
    edge_cases = [
        {"doc_id": 5001},
        {"doc_id": 5002, "text": ""},
        *[{"doc_id": 5003, "text": generate_text(1, 3000)}] * 2,
        {},
    ]
    corpus_dir = write_corpus(
        tmp_path, data_dir, [*map(vars, load(data_dir, "documents")), *edge_cases]
    )
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]

    def materialize_spy(df, **options):
        stage_dfs.append(materialize(df, **options))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        df.collect() for df in stage_dfs[:-1]
    )
    assert all(
        set(current) < set(previous)
        for previous, current in pairwise(
            [raw, non_toxic, exact_deduped, near_deduped, mixed]
        )
    )

    non_toxic_ids = {row.doc_id for row in non_toxic}
    outcomes = Counter(
        (label.toxic, label.doc_id in non_toxic_ids)
        for label in load(data_dir, "labels")
    )
    assert (
        outcomes[1, False] > 5 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )
    assert sorted(row.text or "" for row in exact_deduped) == sorted(
        {row.text or "" for row in non_toxic}
    )
    clusters = compute_expected_clusters(
        {row.doc_id: row.text for row in exact_deduped}
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {keep_id for _, keep_id, _, _ in clusters}
    )
    assert set(Counter(mixed).values()) == {1, 2}
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(row.round_trips and row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_empty_corpus_returns_no_rows(spark, data_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, data_dir, [])).collect() == []
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_callables = [
        bpe._Encoder,
        cover_tree.Search,
        near_dedup._merge_connected_labels,
        pii._detect_spans_batch,
        toxicity.scorer,
    ]
    pickled = cloudpickle.dumps(
        [
            *executor_callables,
            near_dedup._make_sketch_fn(near_dedup.Settings()),
            window_network.ForwardPass,
        ]
    )
    script = "import pickle, sys; sys.modules['claimtally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
