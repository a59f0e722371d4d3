"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import pytest

from claimtally.sources.tables import SCHEMAS


def _sort_key(row):
    return [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]


def sorted_rows(result) -> list[tuple]:
    rows = result.collect() if hasattr(result, "collect") else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual_rows = sorted_rows(actual)
    expected_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=tolerance)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sorted_rows(expected)
    ]
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if pair[0] != pair[1]
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def read_report_text(report_dir: Path) -> str:
    """Concatenate a published report's CSV part files in name order, keeping a single header."""
    parts = [path.read_bytes().decode() for path in sorted(report_dir.glob("*.csv"))]
    [header] = {part.partition("\n")[0] for part in parts}
    assert header.startswith("\N{BYTE ORDER MARK}")
    return header[1:] + "\n" + "".join(part.partition("\n")[2] for part in parts)
