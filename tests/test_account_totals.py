"""Correctness and shuffle size of per-account totals on a large ledger. All rows are synthetic."""

from unittest.mock import Mock

import pytest

from claimtally.operators import claims, consolidation
from claimtally.operators.sizing import deal_groups
from claimtally.plans import sql
from claimtally.plans.catalog import JOBS
from tests.builders import make_ledger_line, with_row_ids, make_tax_id, write_tables
from tests.compare import assert_rows, create_duckdb_connection

JOB = "consolidate_every_account"


@pytest.fixture(autouse=True)
def large_ledger(spark):
    """Lower the partition size so a few hundred lines form a large ledger and over 16 a skewed registration key."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def dealt(monkeypatch):
    """Capture the DataFrames that the consolidation repartitions, in call order."""
    captured_dfs = []

    def repartition_spy(df, keys):
        captured_dfs.append(df)
        return deal_groups(df, keys)

    monkeypatch.setattr(consolidation, "deal_groups", repartition_spy)
    return captured_dfs


def get_string_values(row) -> list[str]:
    return [value for value in row if isinstance(value, str)]


def assert_matches_sql(spark, input_dir: str) -> None:
    assert_rows(
        JOBS[JOB](spark, input_dir),
        create_duckdb_connection(input_dir).sql(sql.build_statements()[JOB]).fetchall(),
    )


def test_shuffled_rows_include_registration_once_and_omit_archive_name(
    spark, tmp_path, dealt
):
    lines = [
        make_ledger_line(reg_ans, str(n), account=f"a{n}")
        for n in range(1, 300)
        for reg_ans in ("1", str(n + 1))
    ]
    registry = [("2", make_tax_id(7), "N", "M", "SP")]
    input_dir = write_tables(
        tmp_path,
        ledger_lines=with_row_ids(lines),
        company_registry=with_row_ids(registry),
    )
    assert_rows(
        JOBS[JOB](spark, input_dir), [("a1", make_tax_id(7), "N", 1, 2025, 1, 1)]
    )
    non_account_values = [
        [text for text in get_string_values(row) if not text.startswith("a")]
        for row in dealt[0].collect()
    ]
    assert sorted(non_account_values) == sorted([row[3]] for row in lines)


def test_frequent_descriptions_are_dictionary_encoded_in_every_shuffle(
    spark, tmp_path, dealt
):
    frequent_descriptions = [
        "Rent",
        "rent",
        "Rent ",
        "",
        "1",
        'two\r\nlines \\ "Saúde" \U0001f3e5',
    ]
    long_description = "long note " * 300
    accounts = [
        *[*frequent_descriptions, long_description] * 100,
        *(f"rare {n}" for n in range(2000)),
    ]
    lines = [
        make_ledger_line(str(1 + n % 3), str(n), account=account)
        for n, account in enumerate(accounts)
    ]
    registry = [(reg_ans, make_tax_id(7), "N", "M", "SP") for reg_ans in "123"]
    input_dir = write_tables(
        tmp_path,
        ledger_lines=with_row_ids(lines),
        company_registry=with_row_ids(registry),
    )
    assert_matches_sql(spark, input_dir)
    assert len(dealt) == 2
    for shuffled_df in dealt:
        unencoded = {row.descricao for row in shuffled_df.collect()}
        assert unencoded.isdisjoint(frequent_descriptions)
        assert long_description in unencoded and len(unencoded) > 1000


@pytest.mark.parametrize("account", [None, "long note " * 300], ids=["null", "long"])
def test_handles_ledger_without_encodable_descriptions(spark, tmp_path, account):
    lines = [
        make_ledger_line(str(1 + n % 100), str(n), account=account) for n in range(1000)
    ]
    registry = [("1", make_tax_id(7), "N", "M", "SP")]
    input_dir = write_tables(
        tmp_path,
        ledger_lines=with_row_ids(lines),
        company_registry=with_row_ids(registry),
    )
    assert_rows(
        JOBS[JOB](spark, input_dir),
        [(account, make_tax_id(7), "N", 1, 2025, 4500, 450)] if account else [],
    )


def test_second_join_excludes_totals_without_valid_company(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        claims, "company_filings", second_join := Mock(wraps=claims.company_filings)
    )
    registry = [
        ("1", make_tax_id(1), "own"),
        *((reg_ans, make_tax_id(2), "shared") for reg_ans in "23"),
        *(("4", make_tax_id(4), name) for name in ("old name", "new name")),
        ("5", "123", "invalid"),
        ("6", make_tax_id(6), None),
        ("7", make_tax_id(7), "also without a registration"),
        (None, make_tax_id(7), "also without a registration"),
    ]
    lines = [make_ledger_line(str(1 + n % 100), str(n)) for n in range(1000)]
    companies = with_row_ids((*row, "M", "SP") for row in registry)
    input_dir = write_tables(
        tmp_path, ledger_lines=with_row_ids(lines), company_registry=companies
    )
    assert_matches_sql(spark, input_dir)
    assert_rows(
        second_join.call_args.args[0].select("reg_ans"),
        [("2",), ("3",), ("4",), ("7",)],
    )


def test_edge_case_lines_match_sql_with_unique_and_shared_registry_keys(
    spark, tmp_path, no_broadcast
):
    registry = [
        *((reg_ans, make_tax_id(int(reg_ans)), "own") for reg_ans in ("1", "2")),
        *((reg_ans, make_tax_id(3), "shared") for reg_ans in ("3", "4", "5")),
        *[("6", make_tax_id(6), "listed twice")] * 2,
        *(("7", make_tax_id(7), name) for name in ("old name", "new name")),
        ("8", "123", "invalid"),
        ("9", make_tax_id(9), None),
        (None, make_tax_id(10), "no registration"),
    ]
    edge_cases = [
        ("1,00", "1T2025.zip", "x"),
        ("1,00", "1T2025.zip", "x"),
        ("2,01", "1T2025_b.zip", "x"),
        (None, "1T2025.zip", "X"),
        ("n/d", "5T0024.zip", "x "),
        ("3,00", "2T2025.zip", ""),
        ("4,00", "2T2025.zip", None),
        ("5,00", "0T2025.zip", "x"),
        ("6,00", "undated.zip", "x"),
    ]
    filers = [
        *map(str, range(1, 12)),
        *["001", " 3"] * 40,
        *["11"] * 3,
        "000",
        "",
        None,
    ]
    lines = [
        make_ledger_line(filer, amount, archive, account=account)
        for filer in filers
        for amount, archive, account in edge_cases
    ]
    companies = with_row_ids((*row, "M", "SP") for row in registry)
    input_dir = write_tables(
        tmp_path, ledger_lines=with_row_ids(lines), company_registry=companies
    )
    assert_matches_sql(spark, input_dir)


def test_edge_case_tables_match_sql(spark, awkward_dir):
    assert_matches_sql(spark, awkward_dir)
