"""Input table schemas and readers. Each table is a Parquet file or folder ``<name>.parquet`` in the data folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from claimtally.conventions import LEDGER_HEADERS, REGISTRY_HEADERS
from claimtally.operators.columns import require_columns, resolve_aliases

_REGISTRY_TEXT = dict.fromkeys(REGISTRY_HEADERS, "string")

SCHEMAS = {
    "ledger_lines": {
        "line_id": "bigint",
        "folder_year": "int",
        "archive_name": "string",
        "member_name": "string",
        "reg_ans": "string",
        "cd_conta": "string",
        "descricao": "string",
        "vl_saldo_inicial": "string",
        "vl_saldo_final": "string",
        "filed_at": "timestamp_ntz",
    },
    "company_registry": {"registry_row": "bigint", **_REGISTRY_TEXT},
    "registry_snapshots": {
        "snapshot_row": "bigint",
        "snapshot_date": "date",
        **_REGISTRY_TEXT,
    },
    "registry_files": {
        "file_id": "bigint",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "ledger_files": {
        "file_id": "bigint",
        "folder_year": "int",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "report_files": {
        "file_id": "bigint",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "legacy_registry_files": {
        "file_id": "bigint",
        "edition_date": "date",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "quarter_archives": {
        "archive_id": "bigint",
        "url": "string",
        "folder_year": "int",
        "archive_name": "string",
        "fetched_at": "timestamp_ntz",
        "zip_bytes": "binary",
    },
    "listing_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "html": "string",
    },
}

# Tables may still use their source files' header names, including legacy registry headers.
_REGISTRY_ALIASES = REGISTRY_HEADERS | {
    "registro_operadora": ("RegistroANS", *REGISTRY_HEADERS["registro_operadora"])
}
_PUBLISHED_HEADERS = {
    "ledger_lines": LEDGER_HEADERS,
    "company_registry": _REGISTRY_ALIASES,
    "registry_snapshots": _REGISTRY_ALIASES,
}


def declared_types(table: str, columns: Collection[str] = ()) -> dict[str, str]:
    """Return a table's declared column types, optionally limited to ``columns``."""
    return {
        name: dtype
        for name, dtype in SCHEMAS[table].items()
        if name in columns or not columns
    }


def schema_ddl(table: str, columns: Collection[str] = ()) -> str:
    """Return a table's declared schema as a DDL string, optionally limited to ``columns``."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in declared_types(table, columns).items()
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{table}.parquet"


def conform_to_schema(
    df: DataFrame, table: str, columns: Collection[str] = ()
) -> DataFrame:
    """Select ``columns`` (all by default) and cast them to the table's declared types. Fail fast if any is missing."""
    expected_types = declared_types(table, columns)
    if df.dtypes == list(expected_types.items()):
        return df
    resolved = require_columns(
        resolve_aliases(df, _PUBLISHED_HEADERS.get(table, {})), expected_types, table
    )
    return resolved.selectExpr(
        *(
            f"cast({name} AS {dtype}) AS {name}"
            for name, dtype in expected_types.items()
        )
    )


def read_table(
    spark: SparkSession, data_dir: str, table: str, columns: Collection[str] = ()
) -> DataFrame:
    """Read a table from the data folder. If ``columns`` is given, only those columns are required and returned."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table)), table, columns
    )
