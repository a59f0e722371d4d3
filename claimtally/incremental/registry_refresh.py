"""Sync the company table with registry snapshots, soft-deleting companies that are no longer listed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from claimtally.conventions import COMPANY_RECORD_COLUMNS
from claimtally.incremental.layouts import COMPANY_RECORD_DDL
from claimtally.operators.ranking import first_per_key
from claimtally.sinks.batches import BatchStore, Table

COMPANIES = Table(
    "companies",
    f"reg_ans string, {COMPANY_RECORD_DDL}, last_change string, changed_in string",
    key=("reg_ans",),
)


def merge(
    store: BatchStore, label: str, snapshot: DataFrame, file_order: Column | str
) -> bool:
    """Upsert a full registry snapshot, deduplicated to the first row per registration number.

    Only changed companies are written. Idempotent per ``label``.
    """
    record = struct(*COMPANY_RECORD_COLUMNS)
    keyed = snapshot.filter(col("reg_ans").isNotNull()).withColumn("incoming", record)
    incoming = first_per_key(
        keyed.select("reg_ans", "incoming", struct(file_order).alias("at")),
        ["reg_ans"],
        "at",
    )
    stored = store.read(COMPANIES).select(
        "reg_ans", record.alias("stored"), "last_change"
    )
    action = expr("""
        CASE
          WHEN stored IS NULL THEN 'inserted'
          WHEN incoming IS NULL THEN 'retired'
          WHEN incoming != stored THEN 'updated'
          ELSE 'unchanged'
        END""")
    joined = stored.join(incoming, "reg_ans", "full").withColumn("action", action)
    changed = joined.filter(
        "action IN ('inserted', 'updated') OR (action = 'retired') != (last_change = 'retired')"
    )
    upserts = changed.withColumn("record", coalesce("incoming", "stored")).select(
        "reg_ans",
        "record.*",
        col("action").alias("last_change"),
        lit(label).alias("changed_in"),
    )
    return store.commit(label, {COMPANIES: upserts})


def read_merged_companies(store: BatchStore) -> DataFrame:
    """Return every company ever listed with its action in the latest merge. Retired companies remain ``retired``."""
    is_action_current = col("changed_in").isin(store.labels()[-1:]) | (
        col("last_change") == "retired"
    )
    action = when(is_action_current, col("last_change")).otherwise("unchanged")
    return store.read(COMPANIES).select(
        "reg_ans", *COMPANY_RECORD_COLUMNS, action.alias("merge_action")
    )
