"""Derive company history from registry snapshots: SCD Type 2 versions, as-of joins and identity clusters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    last,
    max_by,
    sort_array,
    struct,
    when,
)

from claimtally.conventions import COMPANY_RECORD_COLUMNS
from claimtally.functions.money import money_sum
from claimtally.functions.periods import (
    is_calendar_quarter,
    quarter_index,
    quarter_index_from_date,
)
from claimtally.operators.components import connected_components
from claimtally.operators.joins import skew_aware_join
from claimtally.operators.ranking import first_per_key
from claimtally.workspace import materialize


def listing_recency_order() -> Column:
    """Return a sort key that is highest for a registration's first row in its latest snapshot."""
    return struct("snapshot_date", bitwise_not("snapshot_row"))


def _deduplicate_listings(snapshots: DataFrame) -> DataFrame:
    """Keep the first row per registration and snapshot. This bounds the size of per-registration window partitions."""
    with_registration = snapshots.filter(col("reg_ans").isNotNull())
    listings = with_registration.select(
        "reg_ans", "snapshot_date", "snapshot_row", *COMPANY_RECORD_COLUMNS
    )
    return first_per_key(listings, ["reg_ans", "snapshot_date"], "snapshot_row").drop(
        "snapshot_row"
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of consecutive snapshots that list a registration unchanged.

    ``valid_to`` is exclusive: it is the date of the first snapshot after the run, or null if there is none.
    """
    # There is only one entry per distinct date, so the list is small enough to collect and broadcast.
    snapshot_dates = snapshots.agg(
        sort_array(collect_set("snapshot_date")).alias("days")
    )
    calendar = snapshot_dates.selectExpr(
        "inline(arrays_zip(days, slice(days, 2, size(days)))) AS (snapshot_date, next_date)"
    )
    listings = _deduplicate_listings(snapshots).join(
        broadcast(calendar), "snapshot_date"
    )

    date_window = Window.partitionBy("reg_ans").orderBy("snapshot_date")
    record = struct(*COMPANY_RECORD_COLUMNS)
    is_same_version = (lag("next_date").over(date_window) == col("snapshot_date")) & (
        lag(record).over(date_window) == record
    )
    flagged = listings.withColumn("starts", when(is_same_version, 0).otherwise(1))
    numbered = flagged.withColumn(
        "version_no", F.sum("starts").over(date_window).cast("int")
    )
    versions = numbered.groupBy("reg_ans", "version_no", *COMPANY_RECORD_COLUMNS).agg(
        F.min("snapshot_date").alias("valid_from"),
        max_by("next_date", "snapshot_date").alias("valid_to"),
    )
    return versions.select(
        "reg_ans", "version_no", "valid_from", "valid_to", *COMPANY_RECORD_COLUMNS
    )


def join_totals_as_of_quarter_end(
    filings: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join each registration's quarterly total to its latest listing on or before the quarter's last day.

    Totals and listings are unioned and the latest listing is forward-filled per registration, which avoids
    joining each quarter to every snapshot.
    """
    totals = (
        filings.filter(col("reg_ans").isNotNull() & is_calendar_quarter())
        .groupBy("reg_ans", "Ano", "Trimestre")
        .agg(money_sum("total").alias("ValorDespesas"))
        .withColumn("quarter", quarter_index())
    )
    listings = _deduplicate_listings(snapshots).select(
        "reg_ans",
        quarter_index_from_date("snapshot_date").alias("quarter"),
        struct("snapshot_date", *COMPANY_RECORD_COLUMNS).alias("listing"),
    )
    as_of_window = Window.partitionBy("reg_ans").orderBy(
        "quarter", asc_nulls_last("listing.snapshot_date")
    )
    forward_filled = totals.unionByName(listings, allowMissingColumns=True).withColumn(
        "in_force", last("listing", ignorenulls=True).over(as_of_window)
    )
    return forward_filled.filter(col("Ano").isNotNull()).select(
        "reg_ans", "Ano", "Trimestre", "ValorDespesas", "in_force.*"
    )


def find_identity_clusters(company_rows: DataFrame) -> DataFrame:
    """Cluster registrations that are linked by valid tax keys, directly or transitively.

    Each registration is linked to the smallest registration of its tax key (the anchor), which takes one edge
    per registration instead of one per pair.
    """
    key_pairs = materialize(
        company_rows.filter(col("reg_ans").isNotNull())
        .select("reg_ans", when(col("is_valid"), col("CNPJ")).alias("CNPJ"))
        .distinct()
    )
    anchors = (
        key_pairs.filter(col("CNPJ").isNotNull())
        .groupBy("CNPJ")
        .agg(F.min("reg_ans").alias("anchor"))
    )
    edges = skew_aware_join(key_pairs, anchors, "CNPJ", "left", split_left=["reg_ans"])
    components = connected_components(
        edges.select("reg_ans", "anchor")
    ).withColumnRenamed("node", "reg_ans")

    # Count each tax key only at its anchor to avoid double counting.
    registrations = edges.groupBy("reg_ans").agg(
        count_if(expr("reg_ans = anchor")).alias("n_anchored")
    )
    members = materialize(
        registrations.join(components, "reg_ans", "left").select(
            "reg_ans",
            coalesce("component", "reg_ans").alias("cluster_id"),
            "n_anchored",
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("n_registrations"), F.sum("n_anchored").alias("n_tax_ids")
    )
    members_with_sizes = skew_aware_join(
        members, cluster_sizes, "cluster_id", split_left=["reg_ans"]
    )
    return members_with_sizes.select(
        "reg_ans", "cluster_id", "n_registrations", "n_tax_ids"
    )
