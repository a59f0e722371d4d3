"""Builders for small test corpora. All generated words and texts are synthetic."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "row",
    "group",
    "node",
    "score",
    "size",
    "value",
    "name",
    "keeper",
    "words",
    "load",
    "_word",
    "a.b",
)


def generate_text(seed, n_words: int = 80) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def create_documents_df(spark, rows, n_partitions: int = 3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(n_partitions)


def with_clashing_columns(docs, *extra_columns: str):
    return docs.select(
        "*", *(lit("mine").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(data_dir: str, table: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return connection.sql(query).fetchall()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
