"""Test that aggregations scale by adding partitions instead of growing them. All test data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from claimtally.operators.sizing import deal_groups
from claimtally.plans.catalog import JOBS
from tests.builders import make_ledger_line, with_row_ids, make_tax_id, write_tables
from tests.compare import assert_rows


@pytest.fixture
def small_splits(spark):
    """Lower the input split size so that a few thousand rows are treated as a large table."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def collect_with_max_partition_size(df) -> tuple[list[tuple], int]:
    rows = df.select("*", spark_partition_id()).collect()
    return [row[:-1] for row in rows], max(Counter(row[-1] for row in rows).values())


def test_tables_of_small_or_unknown_size_are_not_repartitioned(spark):
    for df in (
        spark.range(100),
        spark.sparkContext.parallelize([(1,)]).toDF("id bigint"),
    ):
        assert deal_groups(df, ["id"]) is df


@pytest.mark.parametrize("n_accounts", [1500, 6000])
def test_balance_continuity_partition_size_is_bounded(
    spark, tmp_path, small_splits, n_accounts
):
    balances = (
        ("0", "3", "1T2025.zip"),
        ("0", "5", "1T2025.zip"),
        ("7", "9", "2T2025.zip"),
    )
    lines = [
        make_ledger_line("1", closing, archive, opening=opening, code=str(n))
        for opening, closing, archive in balances
        for n in range(n_accounts)
    ]
    input_dir = write_tables(tmp_path, ledger_lines=with_row_ids(lines))
    rows, max_partition_size = collect_with_max_partition_size(
        JOBS["balance_continuity_breaks"](spark, input_dir)
    )
    assert_rows(
        rows,
        [
            ("1", str(n), 2025, 2, 2 * n_accounts + n + 1, 7, 5, 2)
            for n in range(n_accounts)
        ],
    )
    assert max_partition_size < 400


@pytest.mark.parametrize("n_accounts", [1500, 6000])
@pytest.mark.parametrize("large_registry", [False, True])
def test_account_consolidation_partition_size_is_bounded(
    request, spark, tmp_path, small_splits, large_registry, n_accounts
):
    if large_registry:
        request.getfixturevalue("no_broadcast")
    amounts = (("1", "1"), ("1", "2"), ("2", "6"), ("2", None))
    lines = [
        make_ledger_line(reg_ans, amount, account=f"a{n}")
        for reg_ans, amount in amounts
        for n in range(n_accounts)
    ]
    registry_rows = [(reg_ans, make_tax_id(7), "N", "M", "SP") for reg_ans in "12"]
    input_dir = write_tables(
        tmp_path,
        ledger_lines=with_row_ids(lines),
        company_registry=with_row_ids(registry_rows),
    )
    rows, max_partition_size = collect_with_max_partition_size(
        JOBS["consolidate_every_account"](spark, input_dir)
    )
    assert_rows(
        rows, [(f"a{n}", make_tax_id(7), "N", 1, 2025, 9, 3) for n in range(n_accounts)]
    )
    assert max_partition_size < 400
