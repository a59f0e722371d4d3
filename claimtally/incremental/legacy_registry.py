"""Incremental ingestion of legacy registry editions, processing each file exactly once."""

from pyspark.sql import DataFrame

from claimtally.operators import registry
from claimtally.sinks.batches import BatchStore, Table
from claimtally.sources.registry import read_legacy_records

EDITIONS = Table(
    "legacy_editions",
    """file_id bigint, row_no bigint, edition_date date, reg_ans string, CNPJ string, is_valid boolean,
       RazaoSocial string, Modalidade string, UF string""",
)
QUARANTINE = Table(
    "legacy_set_aside",
    "file_id bigint, edition_date date, file_name string, status string, detail string",
)
PROCESSED_FILES = Table("legacy_files", "file_id bigint")


def import_files(
    store: BatchStore, files: DataFrame, encoding: str | None = None
) -> bool:
    """Ingest new files, validate their tax IDs and return whether any new files were found.

    Files that are unreadable or missing a column yield no rows and are quarantined with the reason. The first
    import fixes the store's ``encoding``, because processed files are never reread.
    """
    store.require_setting("encoding", encoding or "detected")
    new_files = files.join(store.read(PROCESSED_FILES), "file_id", "left_anti")
    if new_files.isEmpty():
        return False
    records, quarantined = read_legacy_records(new_files, encoding)
    return store.commit(
        store.next_label(),
        {
            EDITIONS: registry.companies(records),
            QUARANTINE: quarantined,
            PROCESSED_FILES: new_files,
        },
    )
