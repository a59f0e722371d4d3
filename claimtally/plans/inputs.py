"""Source tables in a data directory and the derived DataFrames shared across jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimtally.conventions import DATED_CLAIM_COLUMNS
from claimtally.operators import claims, consolidation, listings, registry
from claimtally.sources.tables import read_table


class Inputs:
    """Lazy accessor for input tables. Nothing is computed or cached on the cluster."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table and validate its columns."""
        return read_table(self._spark, self._data_dir, name)

    def ledger(self, *columns: str) -> DataFrame:
        """Read the given columns of the raw ledger lines. Only these columns are required to exist."""
        return read_table(self._spark, self._data_dir, "ledger_lines", columns)

    @cached_property
    def lines(self) -> DataFrame:
        """The raw ledger lines with their ID, archive, account description, registration and balances."""
        return self.ledger("line_id", *DATED_CLAIM_COLUMNS)

    @cached_property
    def companies(self) -> DataFrame:
        """The current registry, with join keys and tax ID validation results."""
        return registry.companies(self.table("company_registry"))

    @cached_property
    def editions(self) -> DataFrame:
        """The historical registry snapshots, with join keys and tax ID validation results."""
        return registry.companies(self.table("registry_snapshots"))

    @cached_property
    def pages(self) -> DataFrame:
        """The links from the latest fetch of each directory page."""
        return listings.get_current_pages(self.table("listing_pages"))

    @cached_property
    def filings(self) -> DataFrame:
        """The claims aggregated by registration number and archive, without tracking source order."""
        return claims.get_claims_filings(self.ledger(*DATED_CLAIM_COLUMNS))

    @cached_property
    def totals(self) -> DataFrame:
        """The consolidated totals per company and quarter, for all periods."""
        return consolidation.compute_quarterly_totals(self.filings, self.companies)
