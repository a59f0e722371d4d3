"""Test streaming jobs across restarts between input files and micro-batch replays."""

import os
from dataclasses import replace
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from claimtally.operators.registry import companies
from claimtally.sinks.batches import BatchStore
from claimtally.streaming import archives, ledger, registry, runner
from tests.builders import (
    make_archive,
    make_ledger_csv,
    make_ledger_line,
    with_row_ids,
    table,
    make_tax_id,
    write_file,
)
from tests.compare import assert_rows


class FileStreamRunner:
    """Write one input file at a time to the landing directory, restarting the streaming job for each."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.file_numbers = count()
        self.store = BatchStore(spark, str(base_dir / "store"))

    def deliver(self, job, rows, modified=None):
        path = self.folder / "landing" / f"{next(self.file_numbers)}.parquet"
        write_file(path, job.source, rows)
        if modified:
            os.utime(path, (modified, modified))
        runner.start(
            self.spark, job, str(path.parent), self.store.folder
        ).awaitTermination()

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a failure between the sink write and the commit."""
        commits_dir = self.folder / "store" / "_checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamRunner(spark, tmp_path)


def create_companies_df(spark, *rows):
    return companies(
        table(
            spark, "company_registry", with_row_ids((*row, "m", "SP") for row in rows)
        )
    )


def test_totals_are_idempotent_on_batch_replay(spark, feed):
    companies_df = create_companies_df(
        spark,
        ("1", make_tax_id(1), "A"),
        ("2", make_tax_id(1), "A"),
        ("3", make_tax_id(3), "C"),
    )
    job = ledger.build_quarterly_totals_job(companies_df)
    feed.deliver(
        job, with_row_ids([make_ledger_line("1", "10"), make_ledger_line("3", "n/d")])
    )
    feed.lose_last_commit()
    feed.deliver(
        job,
        with_row_ids(
            [make_ledger_line("1", "10", filed_at=None), make_ledger_line("2", "40")]
        ),
        modified=1_000_000,
    )
    totals_df = ledger.read_quarterly_totals(feed.store).drop(
        "CNPJ", "Trimestre", "Ano"
    )
    assert_rows(totals_df, [("A", 60, 20, 3), ("C", 0, None, 1)])
    last_upsert_df = spark.read.parquet(
        str(max((feed.folder / "store" / "quarter_totals").glob("batch=*")))
    )
    assert_rows(
        last_upsert_df.drop("n_amounts"), [(make_tax_id(1), "A", 1, 2025, 60, 20, 3)]
    )


def test_alerts_include_prior_amounts_when_tax_id_becomes_invalid(spark, feed):
    feed.deliver(
        ledger.build_invalid_id_alerts_job(
            create_companies_df(spark, ("1", make_tax_id(1), "A"))
        ),
        with_row_ids([make_ledger_line("1", "10")]),
    )
    assert feed.store.read(ledger.ALERTS).isEmpty()
    earlier_line = make_ledger_line("1", "5", filed_at=datetime(2024, 1, 1, 23, 59))
    feed.deliver(
        ledger.build_invalid_id_alerts_job(
            create_companies_df(spark, ("1", None, "A"))
        ),
        with_row_ids([earlier_line]),
    )
    assert_rows(
        feed.store.read(ledger.ALERTS),
        [(None, "1", "A", 2, 15, date(2024, 1, 1), date(2025, 5, 2))],
    )


def test_deduplicates_across_restarts(feed):
    job = ledger.build_deduplication_job()
    feed.deliver(
        job,
        with_row_ids(
            [make_ledger_line("1", None, opening="5")] * 500
            + [make_ledger_line("1", "5", opening=None)]
        ),
    )
    feed.lose_last_commit()
    feed.deliver(
        job,
        with_row_ids(
            [
                make_ledger_line("1", None, opening="5", filed_at=None),
                make_ledger_line("1", "", opening="5"),
            ]
        ),
    )
    deduplicated_df = feed.store.read(ledger.DISTINCT_LINES).select(
        "vl_saldo_inicial", "vl_saldo_final"
    )
    assert_rows(deduplicated_df, [("5", None), (None, "5"), ("5", "")])


def test_older_registry_snapshot_does_not_overwrite_newer(feed):
    job = registry.build_current_registry_job()
    old_date = date(2024, 1, 1)
    new_date = date(2025, 1, 1)
    feed.deliver(job, [(21, new_date, "1", "7", "second row", "m", "SP")])
    feed.deliver(
        job,
        [
            (5, old_date, "01", "7", "old name", "m", "MG"),
            *[(20, new_date, "1", None, "first row", "m", None)] * 2,
        ],
    )
    assert_rows(
        feed.store.read(registry.CURRENT_COMPANIES),
        [("1", None, "first row", "m", None, old_date, new_date, 2)],
    )


def test_each_archive_version_is_ingested_exactly_once(feed):
    def make_download_row(archive_id, url, content):
        return archive_id, url, 2025, "1T2025.zip", datetime(2025, 1, 1), content

    job = archives.build_archive_ingest_job()
    original = make_archive(
        ("a.csv", make_ledger_csv(("1", "10"), ("2", "n/d"))), ("cut.csv", '"')
    )
    corrected = make_archive(("a.csv", make_ledger_csv(("1", "12"))))
    feed.deliver(
        job,
        [make_download_row(1, "x", original)] * 2
        + [make_download_row(2, "x", original), make_download_row(3, "y", b"")],
    )
    feed.lose_last_commit()
    feed.deliver(
        job,
        [
            make_download_row(4, "x", original),
            make_download_row(5, "x", corrected),
            make_download_row(6, "z", make_archive()),
        ],
    )
    ingested_df = archives.summarize_ingested_versions(feed.store).drop("sha256")
    assert_rows(
        ingested_df,
        [("x", True, 2, 10), ("x", True, 1, 12), ("y", False, 0, 0), ("z", True, 0, 0)],
    )
    quarantined_df = feed.store.read(archives.QUARANTINE).select(
        "url", "member_name", "status"
    )
    assert_rows(
        quarantined_df, [("x", "cut.csv", "unreadable"), ("y", None, "bad_archive")]
    )


def test_multi_file_table_is_replayed_in_place_exactly_once(spark, tmp_path):
    for index, day in enumerate([30, 29, 30]):
        rows = [(index, *make_ledger_line("1", "1", filed_at=datetime(2025, 6, day)))]
        write_file(
            tmp_path / "ledger_lines.parquet" / f"{index}.parquet", "ledger_lines", rows
        )
    for _ in range(2):
        store = runner.replay(
            spark,
            ledger.build_daily_intake_job(),
            str(tmp_path),
            str(tmp_path / "store"),
        )
    assert len(store.labels()) == 3
    assert not (tmp_path / "store" / "_replay").exists()
    on_time = (date(2025, 6, 29), 1, 0, 1, 0, 1)
    late = (date(2025, 6, 30), 2, 2, 2, 0, 2)
    assert_rows(store.read(ledger.DAILY_INTAKE), [on_time, late])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("n_files", "name"), [(1, "{}"), (6, "part {}"), (6, "part[{}]")]
)
def test_replay_resumes_after_failure_regardless_of_file_count(
    spark, tmp_path, n_files, name
):
    lines = with_row_ids(make_ledger_line("1", str(2**power)) for power in range(6))
    for index in range(n_files):
        path = tmp_path / "ledger_lines.parquet" / f"{name.format(index)}.parquet"
        write_file(path, "ledger_lines", lines[index::n_files])
    job = ledger.build_quarterly_totals_job(
        create_companies_df(spark, ("1", make_tax_id(1), "A"))
    )

    def fail_in_third_batch(batch_df, store):
        return job.to_tables(batch_df, store) if len(store.labels()) < 2 else 1 / 0

    failing_job = replace(job, to_tables=fail_in_third_batch)
    with pytest.raises(StreamingQueryException):
        runner.replay(spark, failing_job, str(tmp_path), str(tmp_path / "store"))
    store = runner.replay(spark, job, str(tmp_path), str(tmp_path / "store"))
    assert_rows(
        ledger.read_quarterly_totals(store).select("ValorDespesas", "n_lines"),
        [(63, 6)],
    )
