"""Incremental loads produce the same tables despite failures, reruns and out-of-order input."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import pytest

from claimtally import filesystem
from claimtally.errors import ConfigurationError
from claimtally.incremental import (
    backfill,
    late_filings,
    registry_refresh,
    republications,
)
from claimtally.operators import registry
from claimtally.plans import maintenance
from claimtally.sinks import batches
from claimtally.sinks.batches import BatchStore, Table
from tests.builders import (
    make_archive,
    make_ledger_csv,
    make_ledger_line,
    with_row_ids,
    table,
    make_tax_id,
    write_tables,
)
from tests.compare import assert_rows


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, str(tmp_path / "store"))


def create_registry_snapshot(spark, *rows):
    return registry.companies(table(spark, "company_registry", with_row_ids(rows)))


@pytest.fixture(scope="module")
def companies(spark):
    return create_registry_snapshot(
        spark,
        *(
            (str(number), make_tax_id(number), name, "m", "SP")
            for number, name in enumerate("ABC", 1)
        ),
    )


@contextmanager
def stopped_before_commit():
    """Inject a failure at the worst point: after a batch writes all its rows but before it commits."""

    def fail(*_):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "create_marker", fail)
        yield


def test_upserts_and_deletes_apply_across_full_snapshots(spark, store, monkeypatch):
    monkeypatch.setattr(batches, "FULL_COPY_EVERY", 3)
    counts = Table("counts", "k string, n int", key=("k",), deleted_when="n = 0")
    log = Table("log", "k string, n int")
    changes = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2},
        {"b": 0},
        {None: 2, "c": 1},
        {},
        {"b": 5, "c": 0},
    ]
    expected = {}
    for batch_index, change in enumerate(changes):
        batch_df = spark.createDataFrame(list(change.items()), counts.schema)
        assert store.commit(f"day {batch_index}/x", {counts: batch_df, log: batch_df})
        assert not store.commit(
            f"day {batch_index}/x", {counts: batch_df, log: batch_df}
        )
        expected |= change
        assert_rows(store.read(counts), [item for item in expected.items() if item[1]])
    assert store.read(log).count() == sum(map(len, changes))
    assert not any(
        "batch=0000000000" in path for path in store.read(counts).inputFiles()
    )


def test_backfill_resumes_without_data_loss_or_duplicates(
    spark, store, companies, tmp_path
):
    lines = [
        make_ledger_line("1", "1,00"),
        make_ledger_line("2", "2,00"),
        make_ledger_line("1", "4,00", "1T2025_b.zip"),
        make_ledger_line("9", "8,00", "2T2025.zip"),
        make_ledger_line("1", "n/d", "no_period.zip"),
    ]
    ledger_df = table(spark, "ledger_lines", with_row_ids(lines))
    assert (
        backfill.load(store, ledger_df, companies, lines_per_batch=1, max_batches=1)
        == 1
    )
    with stopped_before_commit():
        backfill.load(store, ledger_df, companies)
    assert store.read(backfill.EXPENSE_LINES).count() == 2

    assert backfill.load(store, ledger_df, companies, lines_per_batch=1) == 3
    assert backfill.load(store, ledger_df, companies) == 0
    expected = [
        ("1T2025.zip", 2, 2, 3),
        ("1T2025_b.zip", 1, 1, 4),
        ("2T2025.zip", 0, 0, 0),
        ("no_period.zip", 1, 1, 0),
    ]
    assert_rows(backfill.summarize_archives(store).drop("folder_year"), expected)
    assert list(tmp_path.glob("store/expense_lines/*/Ano=2025/Trimestre=1/*.parquet"))


def test_late_filing_merge_is_idempotent(spark, store, companies):
    def make_ledger_df(*lines):
        return table(spark, "ledger_lines", with_row_ids(lines))

    late_filings.publish(
        store,
        make_ledger_df(
            make_ledger_line("1", "10,00"),
            make_ledger_line("1", "10,01"),
            make_ledger_line("2", "5,00"),
        ),
        companies,
    )
    march_df = make_ledger_df(
        make_ledger_line("1", "10,01"), make_ledger_line("3", "7,00")
    )
    with stopped_before_commit():
        late_filings.merge(store, "march", march_df, companies)
    assert late_filings.merge(store, "march", march_df, companies)
    assert not late_filings.merge(store, "march", march_df, companies)
    assert late_filings.merge(
        store, "april", make_ledger_df(make_ledger_line("3", "n/d")), companies
    )
    assert_rows(
        late_filings.read_merged_totals(store).drop("CNPJ", "Trimestre", "Ano"),
        [
            ("A", Decimal("30.02"), Decimal("10.01"), Decimal("20.01"), "updated"),
            ("B", 5, 5, 5, "kept"),
            ("C", 7, 7, None, "inserted"),
        ],
    )


def test_incremental_merge_processes_only_new_lines(spark, store, companies):
    lines = with_row_ids(
        make_ledger_line("1", str(day), filed_at=datetime(2026, 3, day, 0, 0, 0, 500))
        for day in (1, 2)
    )
    merge_results = [
        late_filings.merge_new_lines(
            store, table(spark, "ledger_lines", lines[:n]), companies
        )
        for n in (1, 2, 2)
    ]
    assert merge_results == [True, True, False]
    assert late_filings.read_merged_totals(store).first().ValorDespesas == 3


def test_out_of_order_lines_are_counted_exactly_once(spark, tmp_path):
    def run_merge(lines, **options):
        registry_rows = [(1, "1", make_tax_id(1), "A", "m", "SP")]
        input_dir = write_tables(
            tmp_path / str(len(lines)),
            ledger_lines=with_row_ids(lines),
            company_registry=registry_rows,
        )
        merged_df = maintenance.late_filing_merge(
            spark, input_dir, str(tmp_path / "store"), **options
        )
        return tuple(merged_df.select("ValorDespesas", "published_total").first())

    latest_filed_at = datetime(2026, 3, 10)
    lines = [
        make_ledger_line("1", "100"),
        make_ledger_line("1", "10", filed_at=latest_filed_at),
    ]
    assert run_merge(lines) == (110, 100)
    lines += [
        make_ledger_line("1", "5", filed_at=datetime(2026, 3, 1)),
        make_ledger_line("1", "2", filed_at=latest_filed_at),
    ]
    assert (
        run_merge(lines)
        == run_merge(lines, cutoff="2026-02-15")
        == (Decimal("117.00"), 100)
    )
    lines += [
        make_ledger_line("1", "1000", filed_at=None),
        make_ledger_line("1", "2000", filed_at=datetime(2025, 1, 1)),
    ]
    with stopped_before_commit():
        run_merge(lines)
    with pytest.raises(
        ConfigurationError, match="built with cutoff=2026-02-15 00:00:00"
    ):
        run_merge(lines, cutoff="2026-04-01")
    assert run_merge(lines) == (3117, 100)


def test_republished_archives_replace_earlier_downloads(spark, store, companies):
    def apply_downloads(*downloads):
        rows = [
            (archive_id, url, 2025, "1T2025.zip", datetime(2025, 1, day), content)
            for archive_id, url, day, content in downloads
        ]
        return republications.apply(
            store, table(spark, "quarter_archives", rows), companies
        )

    def make_ledger_archive(*closing_balances):
        return make_archive(("a.csv", make_ledger_csv(*closing_balances)))

    def read_totals():
        return republications.read_current_totals(store).select(
            "RazaoSocial", "ValorDespesas", "MediaTrimestral"
        )

    assert apply_downloads(
        (1, "x", 5, make_ledger_archive(("1", "10"), ("2", "20"))),
        (2, "y", 5, make_ledger_archive(("1", "30"), ("3", "n/d"))),
    )
    assert_rows(read_totals(), [("A", 40, 20), ("B", 20, 20), ("C", 0, None)])

    corrections = [
        (3, "x", 5, make_ledger_archive(("1", "50"))),
        (4, "y", 6, b"<html>"),
    ]
    assert apply_downloads(*corrections)
    assert not apply_downloads(
        *corrections, (5, "x", 4, make_ledger_archive(("2", "99")))
    )
    assert_rows(read_totals(), [("A", 50, 50)])
    assert_rows(
        store.read(republications.QUARANTINE).select("archive_id", "status"),
        [(4, "bad_archive")],
    )


def test_registry_merge_upserts_retires_and_reactivates_companies(spark, store):
    def merge_snapshot(*rows):
        registry_refresh.merge(
            store,
            store.next_label(),
            create_registry_snapshot(spark, *rows),
            "registry_row",
        )
        return registry_refresh.read_merged_companies(store).select(
            "reg_ans", "UF", "merge_action"
        )

    unchanged_row = ("1", "11.222/0001", "A", None, "SP")
    row_to_update = ("2", "2", "B", "m", "MG")
    row_to_retire = ("3", "3", "C", "m", "RJ")
    merge_snapshot(
        unchanged_row, row_to_update, row_to_retire, (None, "4", "no key", "m", "SP")
    )
    latest_rows = [
        ("01", "112220001", "A", None, "SP"),
        (*row_to_update[:4], None),
        row_to_update,
        ("4", None, None, None, None),
    ]
    actions = [
        ("1", "SP", "unchanged"),
        ("2", None, "updated"),
        ("3", "RJ", "retired"),
        ("4", None, "inserted"),
    ]
    assert_rows(merge_snapshot(*latest_rows), actions)
    assert_rows(
        merge_snapshot(*latest_rows).filter("merge_action != 'unchanged'"),
        [("3", "RJ", "retired")],
    )
    assert_rows(
        merge_snapshot(*latest_rows, row_to_retire),
        [(key, state, "unchanged") for key, state, _ in actions],
    )
