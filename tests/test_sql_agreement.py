"""Test that every job with an equivalent SQL statement returns the same result as that statement in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimtally.plans import sql
from claimtally.plans.catalog import JOBS
from tests.compare import assert_rows, create_duckdb_connection

STATEMENTS = sql.build_statements()

# Disable automatic broadcast joins for the edge-case dataset to exercise the join plans used for large tables.
_BROADCAST_LIMITS = {"data_dir": "10MB", "awkward_dir": "-1"}

# A standard deviation that falls on a half-cent boundary may round either up or down.
_ROUNDED_DEVIATIONS = {"expense_volatility", "trend_adjusted_volatility"}


@pytest.fixture(scope="module", params=_BROADCAST_LIMITS)
def runs(request, spark):
    """Return the input directory and a completed future per selected job. Jobs run concurrently to avoid idle cores."""
    input_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(name):
        result_df = JOBS[name](spark, input_dir)
        return result_df.columns, result_df.collect()

    spark.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", _BROADCAST_LIMITS[request.param]
    )
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_job, name) for name in sorted(selected_jobs)}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return input_dir, futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_result_matches_sql_statement(runs, name):
    input_dir, futures = runs
    columns, rows = futures[name].result()
    connection = create_duckdb_connection(input_dir)
    expected = connection.sql(STATEMENTS[name])
    assert columns == expected.columns
    assert_rows(
        rows,
        expected.fetchall(),
        tolerance=0.0101 if name in _ROUNDED_DEVIATIONS else 1e-12,
    )
