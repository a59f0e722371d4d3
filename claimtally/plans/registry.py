"""Jobs that process the company registry and its historical snapshots."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.conventions import CLAIM_COLUMNS, REGISTRY_ENCODING
from claimtally.incremental.layouts import COMPANY_RECORD_DDL
from claimtally.operators import corrections, history, names, registry
from claimtally.plans.inputs import Inputs
from claimtally.sinks.batches import BatchStore, Table
from claimtally.sources.registry import (
    read_legacy_records,
    read_ordered_registry,
    registry_records,
)
from claimtally.workspace import new_folder

VERSIONS = Table(
    "versions",
    f"reg_ans string, version_no int, valid_from date, valid_to date, {COMPANY_RECORD_DDL}",
    rebuilt=True,
)


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each registry row's tax ID to 14 digits and validate it, with a reason for each rejection."""
    return Inputs(spark, data_dir).companies.select(
        "registry_row", "CNPJ", "verdict", "is_valid", "valid_unpadded"
    )


def first_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry by tax ID, keeping the first row in file order, so joins to it can't fan out."""
    return registry.first_rows(Inputs(spark, data_dir).companies)


def repeated_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registry rows with a duplicate tax ID, numbered and with exact duplicates flagged."""
    return registry.find_duplicate_key_rows(Inputs(spark, data_dir).companies)


def conflicting_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which attributes (registration, category, state) conflict for each duplicate tax ID."""
    return registry.find_conflicts(Inputs(spark, data_dir).companies)


def registry_conflict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate tax IDs in the registry and how many of them have conflicting rows."""
    return registry.summarize_conflicts(Inputs(spark, data_dir).companies)


def repair_double_encoded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake in legal names where UTF-8 was decoded as Latin-1 one or more times."""
    return names.repair_names(Inputs(spark, data_dir).table("company_registry"))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names under different tax IDs, which suggest mistyped IDs or duplicate registrations."""
    return names.find_similar_names(
        registry.first_rows(Inputs(spark, data_dir).companies)
    )


def registry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each company's version history with validity dates (SCD Type 2) from the registry snapshots.

    Writes the result as a new version of the ``registry_history/versions`` table.
    """
    store = BatchStore(
        spark, f"{output_dir or new_folder(spark, 'tables')}/registry_history"
    )
    store.commit(
        store.next_label(),
        {VERSIONS: history.build_version_history(Inputs(spark, data_dir).editions)},
    )
    return store.read(VERSIONS)


def expenses_as_of_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quarterly claims to the registry as of quarter end, so closed and renamed companies keep their history."""
    inputs = Inputs(spark, data_dir)
    return history.join_totals_as_of_quarter_end(inputs.filings, inputs.editions)


def company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registrations into businesses, linking them by shared tax IDs in any registry snapshot."""
    inputs = Inputs(spark, data_dir)
    return history.find_identity_clusters(
        inputs.companies.unionByName(inputs.editions, allowMissingColumns=True)
    )


def tax_id_corrections(
    spark: SparkSession, data_dir: str, registry_encoding: str = REGISTRY_ENCODING
) -> DataFrame:
    """Propose a tax ID for each rejected company from its other rows and snapshots, with the amount it would recover.

    Sources in order of precedence: latest registry files, current table, historical snapshots, legacy files.
    """
    inputs = Inputs(spark, data_dir)
    ledger = inputs.ledger("archive_name", *CLAIM_COLUMNS)
    latest_registry = registry.companies(
        registry_records(inputs.table("registry_files"), registry_encoding)
    )
    legacy_registry = registry.companies(
        read_legacy_records(inputs.table("legacy_registry_files"))[0]
    )
    sources = {
        "newest": corrections.as_evidence(latest_registry, "file_id", "row_no"),
        "current": corrections.as_evidence(inputs.companies, "registry_row"),
        "snapshot": corrections.as_evidence(
            inputs.editions, "snapshot_row", date="snapshot_date"
        ),
        "legacy": corrections.as_evidence(
            legacy_registry, "file_id", "row_no", date="edition_date"
        ),
    }
    return corrections.propose_tax_id_corrections(ledger, inputs.companies, sources)


def registry_change_impact(
    spark: SparkSession, data_dir: str, registry_encoding: str = REGISTRY_ENCODING
) -> DataFrame:
    """Find the main report's rows that are added, removed or changed when the latest registry replaces the current one."""
    inputs = Inputs(spark, data_dir)
    latest_registry = registry.companies(
        read_ordered_registry(inputs.table("registry_files"), registry_encoding)
    )
    return corrections.diff_reports(inputs.filings, inputs.companies, latest_registry)
