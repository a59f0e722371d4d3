"""Reference DuckDB SQL for the jobs, defined over the input tables. The tests validate job output against it.

There is one file per job, written for clarity rather than speed. A statement may select from another by its
file name; helper queries that are not jobs live in ``shared``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def _resolve_dependencies(sql: str, queries: dict[str, str]) -> list[str]:
    """Return the names of a query's transitive dependencies in topological order."""
    direct_deps = [
        name for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql) if name in queries
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(queries[name], queries), name]
        )
    )


def build_statements() -> dict[str, str]:
    """Build a self-contained statement for each job with a SQL file, inlining its dependencies as CTEs."""
    job_queries = _read_sql_files(files(__name__))
    queries = job_queries | _read_sql_files(files(__name__) / "shared")

    def build_statement(job: str) -> str:
        ctes = ",\n".join(
            f"{name} AS (\n{queries[name]})"
            for name in [*_resolve_dependencies(job_queries[job], queries), job]
        )
        return f"WITH {ctes}\nSELECT * FROM {job}"

    return {job: build_statement(job) for job in sorted(job_queries)}
