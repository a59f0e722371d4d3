"""Discover published archives from the sites' directory listings.

Each page's links are kept in one array, bounded by the page size. Only those arrays are
shuffled, never the HTML.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    col,
    concat,
    desc,
    explode,
    expr,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from claimtally.conventions import ARCHIVES_PER_RUN, PERIOD_KEY
from claimtally.functions.links import extract_hrefs
from claimtally.functions.periods import (
    is_calendar_quarter,
    period_from_name,
    year_from_href,
)
from claimtally.operators.ranking import last_per_key


def get_current_pages(fetches: DataFrame) -> DataFrame:
    """Return ``url`` and ``hrefs`` from the latest fetch of each URL.

    If that fetch failed, ``hrefs`` is null. Older fetches are stale, so they are not used as a fallback.
    """
    hrefs = when(col("http_status") == 200, extract_hrefs("html"))
    pages = fetches.filter("url IS NOT NULL").select(
        "url", "fetched_at", "page_id", hrefs.alias("hrefs")
    )
    return last_per_key(pages, ["url"], struct("fetched_at", "page_id")).select(
        "url", "hrefs"
    )


def explode_links(pages: DataFrame) -> DataFrame:
    """Return one row per link, numbered from 1 in document order."""
    return pages.selectExpr("url", "posexplode(hrefs)").selectExpr(
        "url", "pos + 1 AS link_no", "col AS href"
    )


def _linked_years() -> Column:
    return array_compact(transform("hrefs", year_from_href))


def _archive_hrefs() -> Column:
    return array_distinct(F.filter("hrefs", lambda href: href.endswith(".zip")))


def get_published_years(pages: DataFrame) -> DataFrame:
    """Count each page's links per year folder and flag its latest year."""
    sites = pages.select(col("url").alias("site_url"), _linked_years().alias("years"))
    year_links = sites.withColumn("last_year", array_max("years")).withColumn(
        "Ano", explode("years")
    )
    return year_links.groupBy("site_url", "Ano").agg(
        F.count("*").alias("n_links"),
        (col("Ano") == F.max("last_year")).alias("latest"),
    )


def _get_year_folder_pages(pages: DataFrame, year: Column) -> DataFrame:
    """Return the pages of the sites' year folders, with ``site_url`` and ``folder_year``."""
    sites = pages.select(col("url").alias("site_url"), year.alias("folder_year"))
    return sites.withColumn("url", expr("concat(site_url, folder_year, '/')")).join(
        pages, "url"
    )


def latest_archives(pages: DataFrame, count: int = ARCHIVES_PER_RUN) -> DataFrame:
    """Return the last ``count`` archives by name in each site's latest year, with no fallback to earlier years."""
    folders = _get_year_folder_pages(pages, array_max(_linked_years()))
    latest_hrefs = F.slice(sort_array(_archive_hrefs(), asc=False), 1, count)
    archives = folders.select(
        "site_url",
        "url",
        "folder_year",
        posexplode(latest_hrefs).alias("index", "href"),
    )
    return archives.withColumns(period_from_name("href", "folder_year")).selectExpr(
        "site_url",
        "index + 1 AS place",
        "href",
        "concat(url, href) AS archive_url",
        *PERIOD_KEY
    )


def select_latest_quarters(
    pages: DataFrame, count: int = ARCHIVES_PER_RUN
) -> DataFrame:
    """Select one archive for each of a site's latest ``count`` calendar quarters, across all year folders."""
    folders = _get_year_folder_pages(pages, explode(array_distinct(_linked_years())))
    archives = folders.withColumn("href", explode(_archive_hrefs()))
    dated_archives = archives.withColumns(
        period_from_name("href", "folder_year")
    ).filter(is_calendar_quarter())
    quarters = dated_archives.groupBy("site_url", *PERIOD_KEY).agg(
        F.max(concat("url", "href")).alias("archive_url")
    )
    rank = row_number().over(
        Window.partitionBy("site_url").orderBy(desc("Ano"), desc("Trimestre"))
    )
    return quarters.select(
        "site_url", rank.alias("place"), "archive_url", *PERIOD_KEY
    ).filter(col("place") <= count)


def get_listed_archives(pages: DataFrame) -> DataFrame:
    """Return the ``url`` of every linked archive, across all years."""
    return pages.select("url", explode(_archive_hrefs()).alias("href")).select(
        concat("url", "href").alias("url")
    )
