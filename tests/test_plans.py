"""Check that physical query plans scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from claimtally.operators import downloads, periods
from claimtally.operators.near_matches import find_near_matches
from claimtally.plans.catalog import JOBS
from claimtally.sources import folders
from claimtally.sources.ledgers import open_archives
from claimtally.sources.tables import read_table

SINGLE_PASS_JOBS = [
    "approx_distinct_filers",
    "approx_expense_quantiles",
    "balance_continuity_breaks",
    "claims_lines",
    "consolidate_every_account",
    "corporate_group_totals",
    "expense_growth",
    "expense_lines",
    "expense_volatility",
    "expenses_as_of_registry",
    "expenses_by_state_and_category",
    "frequent_descriptions",
    "invalid_id_report",
    "join_fanout_audit",
    "leading_zero_impact",
    "orphan_registrations",
    "preview_per_archive",
    "resent_line_overstatement",
    "trend_adjusted_volatility",
    "unparsed_amounts",
]


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def find_ledger_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "ledger_lines.parquet" in node]


def capture_query_plans(spark, action) -> list[str]:
    """Run an action with AQE disabled and return the physical plan the session recorded for each query."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_recorded_plans() -> dict[int, str]:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    last_execution_id = max(get_recorded_plans(), default=-1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        action()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    return [
        plan
        for execution_id, plan in get_recorded_plans().items()
        if execution_id > last_execution_id
    ]


def find_column_scans(plans: list[str], table: str, column: str) -> list[str]:
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return [
        node
        for node in nodes
        if f"{table}.parquet" in node and re.search(f"ReadSchema: .*{column}", node)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "expense_lines",
        "consolidate_every_account",
        "quarantine_rejected_lines",
        "preview_per_archive",
    ],
)
def test_large_registry_join_scans_balances_once(spark, data_dir, no_broadcast, name):
    plans = capture_query_plans(spark, lambda: JOBS[name](spark, data_dir).collect())
    assert len(plans) > 1
    assert len(find_column_scans(plans, "ledger_lines", "vl_saldo_final")) == 1


def test_quarterly_run_scans_file_bytes_once_and_pushes_down_year_filter(
    spark, data_dir
):
    plans = capture_query_plans(
        spark, lambda: JOBS["quarterly_report_run"](spark, data_dir)
    )
    [scan] = find_column_scans(plans, "quarter_archives", "zip_bytes")
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(folder_year,.*archive_name", scan)
    assert len(find_column_scans(plans, "registry_files", "file_bytes")) == 1


def test_joined_archives_are_opened_lazily_across_multiple_partitions(spark, data_dir):
    current_downloads_df = downloads.get_current_downloads(
        read_table(spark, data_dir, "quarter_archives")
    )
    assert (
        capture_query_plans(spark, lambda: open_archives(current_downloads_df).rows())
        == []
    )
    assert (
        open_archives(current_downloads_df)
        .blocks.select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_ledger_is_scanned_once_without_python_udfs_or_nested_loop_joins(
    spark, data_dir, explain, name
):
    plan = explain(JOBS[name](spark, data_dir))
    assert len(find_ledger_scans(plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert len(plan) < 60_000


def test_account_filter_is_pushed_down_and_columns_are_pruned(spark, data_dir, explain):
    [scan] = find_ledger_scans(explain(JOBS["invalid_id_report"](spark, data_dir)))
    assert "EqualTo(descricao,Despesas com Eventos / Sinistros)" in scan
    assert "ReadSchema: struct<reg_ans:string,descricao:string>" in scan


def test_archive_filter_is_pushed_down(spark, data_dir, explain):
    [scan] = find_ledger_scans(
        explain(
            periods.filter_latest_archives(read_table(spark, data_dir, "ledger_lines"))
        )
    )
    assert re.search(r"PushedFilters: .*EqualTo\(folder_year,.*In\(archive_name", scan)


def test_unselected_archives_are_never_opened(spark, tmp_path):
    for name, size in {
        "2024/4T2024.zip": 100,
        "2025/1T2025.zip": 100,
        "2025/2T2025.zip": 1,
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    # With this limit, opening one of the larger files would fail.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    try:
        [selected] = folders.read_latest_archives(
            spark, str(tmp_path), count=1
        ).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert selected[1:] == (2025, "2T2025.zip", b"x")


def test_unbounded_tables_are_not_broadcast_above_threshold(
    spark, data_dir, explain, no_broadcast
):
    assert "Broadcast" not in explain(
        JOBS["expenses_by_state_and_category"](spark, data_dir)
    )


def test_oversized_near_match_blocks_use_sort_merge_join(spark, explain):
    names_df = spark.range(100).selectExpr("concat('PLANO', id) AS text")
    plan = explain(find_near_matches(names_df, crowd_size=2))
    joins = [node for node in plan.split("\n\n") if "Left keys [1]: [key#" in node]
    assert joins and all("SortMergeJoin" in node for node in joins)


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, explain):
    assert (
        len(
            re.findall(
                r"row_number\(\), 100, Partial",
                explain(JOBS["audit_sample"](spark, data_dir)),
            )
        )
        == 2
    )
