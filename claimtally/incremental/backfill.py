"""Backfill historical expense lines into a table partitioned by year and quarter."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, count_distinct, lit

from claimtally.conventions import ARCHIVE_KEY
from claimtally.functions.money import money_sum
from claimtally.operators import claims
from claimtally.sinks.batches import BatchStore, Table
from claimtally.workspace import materialize

EXPENSE_LINES = Table(
    "expense_lines",
    """folder_year int, archive_name string, line_id bigint, registry_row bigint, reg_ans string, CNPJ string,
       RazaoSocial string, ValorDespesas decimal(18,2), Ano int, Trimestre int""",
    partition_by=("Ano", "Trimestre"),
)
COMPLETED_ARCHIVES = Table("finished_archives", "folder_year int, archive_name string")

_MAX_ARCHIVES_PER_BATCH = 1_000


def load(
    store: BatchStore,
    ledger: DataFrame,
    companies: DataFrame,
    lines_per_batch: int = 10_000_000_000,
    max_batches: int | None = None,
) -> int:
    """Load pending archives, oldest first, and return the number loaded.

    Whole archives are added to a batch until it reaches ``lines_per_batch``, which roughly bounds the work lost on
    interruption. Each batch commits its lines and its ``COMPLETED_ARCHIVES`` entries atomically.
    """
    catalog = materialize(ledger.groupBy(*ARCHIVE_KEY).agg(count("*").alias("n_lines")))
    n_batches = n_loaded = 0
    while n_batches != max_batches:
        pending = catalog.join(
            store.read(COMPLETED_ARCHIVES), list(ARCHIVE_KEY), "left_anti"
        ).orderBy(*ARCHIVE_KEY)
        archives = _fill_batch(pending.take(_MAX_ARCHIVES_PER_BATCH), lines_per_batch)
        if not archives:
            break
        batch_filter = _build_archive_filter(archives)
        lines = claims.expense_lines(
            ledger.filter(batch_filter), companies, line_id=[*ARCHIVE_KEY, "line_id"]
        )
        store.commit(
            store.next_label(),
            {EXPENSE_LINES: lines, COMPLETED_ARCHIVES: catalog.filter(batch_filter)},
        )
        n_batches += 1
        n_loaded += len(archives)
    return n_loaded


def _fill_batch(pending: Iterable[Row], line_budget: int) -> list[Row]:
    batch = []
    for archive in pending:
        batch.append(archive)
        line_budget -= archive.n_lines
        if line_budget <= 0:
            break
    return batch


def _build_archive_filter(archives: list[Row]) -> Column:
    """Build an archive predicate from literals to enable partition pruning and row group skipping."""
    condition = lit(False)
    for year in {archive.folder_year for archive in archives}:
        names = [
            archive.archive_name for archive in archives if archive.folder_year == year
        ]
        condition |= (col("folder_year") == year) & col("archive_name").isin(names)
    return condition


def summarize_archives(store: BatchStore) -> DataFrame:
    """Return the row count, distinct company count and total amount for each completed archive."""
    rows = store.read(EXPENSE_LINES).unionByName(
        store.read(COMPLETED_ARCHIVES), allowMissingColumns=True
    )
    return rows.groupBy(*ARCHIVE_KEY).agg(
        count("line_id").alias("n_rows"),
        count_distinct("reg_ans").alias("n_companies"),
        money_sum("ValorDespesas").alias("total"),
    )
