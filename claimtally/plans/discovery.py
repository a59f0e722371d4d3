"""Jobs that discover the archives each site publishes and reconcile them with the downloads."""

from pyspark.sql import DataFrame, SparkSession

from claimtally.conventions import ARCHIVES_PER_RUN
from claimtally.operators import downloads, listings
from claimtally.plans.inputs import Inputs


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from the latest fetch of each directory page, in document order."""
    return listings.explode_links(Inputs(spark, data_dir).pages)


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years each site publishes and identify the latest."""
    return listings.get_published_years(Inputs(spark, data_dir).pages)


def select_latest_archives(
    spark: SparkSession, data_dir: str, n_archives: int = ARCHIVES_PER_RUN
) -> DataFrame:
    """Select the archives for a quarterly run: the last ``n_archives`` by name in each site's latest year."""
    return listings.latest_archives(Inputs(spark, data_dir).pages, n_archives)


def select_quarters_across_years(
    spark: SparkSession, data_dir: str, n_archives: int = ARCHIVES_PER_RUN
) -> DataFrame:
    """Select each site's latest quarters across year folders, so a run early in the year still covers three."""
    return listings.select_latest_quarters(Inputs(spark, data_dir).pages, n_archives)


def archive_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listed and downloaded archives to find those that are missing, corrupt or no longer listed."""
    inputs = Inputs(spark, data_dir)
    return downloads.find_catalog_gaps(
        listings.get_listed_archives(inputs.pages), inputs.table("quarter_archives")
    )


def archive_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose claims were added, withdrawn or restated when an archive was republished."""
    return downloads.find_restatements(
        Inputs(spark, data_dir).table("quarter_archives")
    )
