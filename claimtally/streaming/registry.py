"""Streaming job over registry snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, max_by, struct

from claimtally.conventions import COMPANY_RECORD_COLUMNS
from claimtally.incremental.layouts import COMPANY_RECORD_DDL
from claimtally.operators.history import listing_recency_order
from claimtally.operators.registry import companies
from claimtally.sinks.batches import Table
from claimtally.streaming.runner import StreamJob, make_table_sink

CURRENT_COMPANIES = Table(
    "current_companies",
    f"reg_ans string, {COMPANY_RECORD_DDL}, first_listed date, last_listed date, n_editions bigint",
    key=("reg_ans",),
)


def build_current_registry_job() -> StreamJob:
    """Build a job that maintains the latest record per registration number, even if snapshots arrive out of order.

    The state for each registration number is a single record plus one date per snapshot.
    """

    def get_latest_records(snapshots: DataFrame) -> DataFrame:
        listings = companies(snapshots).filter(col("reg_ans").isNotNull())
        latest = listings.groupBy("reg_ans").agg(
            max_by(struct(*COMPANY_RECORD_COLUMNS), listing_recency_order()).alias(
                "record"
            ),
            collect_set("snapshot_date").alias("days"),
        )
        return latest.selectExpr(
            "reg_ans",
            "record.*",
            "array_min(days) AS first_listed",
            "array_max(days) AS last_listed",
            "size(days) AS n_editions",
        )

    return StreamJob(
        "registry_snapshots", get_latest_records, make_table_sink(CURRENT_COMPANIES)
    )
