"""Jobs that publish CSV reports, from the full quarterly pipeline to individual reports."""

from pyspark.sql import DataFrame, SparkSession

from claimtally import conventions
from claimtally.conventions import (
    ARCHIVES_PER_RUN,
    CLAIMS_ACCOUNT,
    COMPANY_QUARTER_KEY,
    LEDGER_ENCODING,
    REGISTRY_ENCODING,
    REPORT_BASE_NAME,
)
from claimtally.functions.identifiers import normalize_tax_id
from claimtally.operators import claims, downloads, listings, periods
from claimtally.plans.inputs import Inputs
from claimtally.quarterly_run import publish_archive_reports
from claimtally.sinks.audit import report_conflict_counts
from claimtally.sinks.conflict_report import conflict_report
from claimtally.sinks.report_set import (
    build_all_reports,
    build_consolidation_reports,
    build_enrichment_reports,
)
from claimtally.sinks.reports import Report, publish
from claimtally.sources.reports import (
    read_published_cells,
    read_published_records,
    read_published_sizes,
    summary_rows,
)
from claimtally.workspace import (
    materialize,
    materialize_all,
    new_folder,
    run_concurrently,
)

_CONFLICTS_REPORT_NAME = conventions.REGISTRY_CONFLICTS_REPORT.format(
    base=REPORT_BASE_NAME
)


def quarterly_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    n_archives: int = ARCHIVES_PER_RUN,
    ledger_encoding: str = LEDGER_ENCODING,
    registry_encoding: str = REGISTRY_ENCODING,
) -> DataFrame:
    """Run the end-to-end pipeline, from directory pages, ZIP archives and registry files to the six reports.

    Selects each site's latest archives from its directory pages and reads their current downloads. Returns the
    enriched report.
    """
    inputs = Inputs(spark, data_dir)

    def select_archives() -> DataFrame:
        archives = inputs.table("quarter_archives")
        links = listings.latest_archives(inputs.pages, n_archives).selectExpr(
            "archive_url AS url", "href", "Ano"
        )
        selected = downloads.with_zip_bytes(
            links.join(downloads.get_current_catalog(archives), "url"), archives
        )
        return selected.selectExpr(
            "url", "href AS archive_name", "Ano AS folder_year", "zip_bytes"
        )

    registry_files = inputs.table("registry_files")
    report_dir = output_dir or new_folder(spark, "reports")
    return publish_archive_reports(
        select_archives,
        registry_files,
        report_dir,
        account,
        ledger_encoding,
        registry_encoding,
    )


def quarterly_report_from_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    n_archives: int = ARCHIVES_PER_RUN,
) -> DataFrame:
    """Publish the six reports for the latest archives from ledger lines already loaded into a table.

    Returns the enriched report.
    """
    inputs = Inputs(spark, data_dir)

    def read_filings() -> DataFrame:
        return claims.get_claims_filings(
            periods.filter_latest_archives(inputs.lines, n_archives),
            account,
            claims.TABLE_ORDER,
        )

    reports = build_all_reports(spark, read_filings, lambda: inputs.companies)
    reports.publish(output_dir or new_folder(spark, "reports"))
    return reports.main


def consolidate_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
) -> DataFrame:
    """Compute total and mean claims per company and quarter for all periods, excluding invalid tax IDs.

    Writes the result as a report, along with the volatility, invalid tax ID and name conflict reports.
    """
    inputs = Inputs(spark, data_dir)
    reports = build_consolidation_reports(
        claims.get_claims_filings(inputs.lines, account, claims.TABLE_ORDER),
        inputs.companies,
    )
    reports.publish(output_dir or new_folder(spark, "reports"))
    return reports.main


def audit_and_enrich(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the registry and enrich externally supplied summaries with registration, category and state.

    Writes the enriched report, the conflict report and, under ``_audit``, duplicate and conflicting tax ID counts.
    Nothing is written if the enrichment changes the row count.
    """
    inputs = Inputs(spark, data_dir)
    report_dir = output_dir or new_folder(spark, "reports")
    normalized = summary_rows(inputs.table("report_files")).withColumn(
        "CNPJ", normalize_tax_id("CNPJ")
    )
    summaries, companies = materialize_all(normalized, inputs.companies)
    reports = build_enrichment_reports(
        summaries, companies, row_id=("file_id", "row_no")
    )
    run_concurrently(
        spark,
        lambda: reports.publish(report_dir),
        lambda: report_conflict_counts(companies, report_dir),
    )
    return reports.main


def report_set_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_name: str = REPORT_BASE_NAME,
) -> DataFrame:
    """Publish the six reports for all periods, overwriting existing ones even if the new report is empty.

    Returns each report's header and record count, read back from the output directory.
    """
    inputs = Inputs(spark, data_dir)
    filings = claims.get_claims_filings(inputs.lines, order=claims.TABLE_ORDER)
    reports = build_all_reports(spark, lambda: filings, lambda: inputs.companies)
    return read_published_sizes(
        spark, *reports.publish(output_dir or new_folder(spark, "reports"), base_name)
    )


def report_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the consolidated table as a sorted CSV report and return its records as written."""
    report = Report(materialize(Inputs(spark, data_dir).totals), COMPANY_QUARTER_KEY)
    [report_dir] = publish(
        spark, output_dir or new_folder(spark, "reports"), {REPORT_BASE_NAME: report}
    )
    return read_published_records(spark, report_dir)


def registry_conflict_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each conflicting tax ID's registry records side by side, with the differing values tagged.

    The column count depends on the data, so the report is returned in long format, one row per non-empty cell.
    """
    report = conflict_report(Inputs(spark, data_dir).companies)
    [report_dir] = publish(
        spark,
        output_dir or new_folder(spark, "reports"),
        {_CONFLICTS_REPORT_NAME: report},
    )
    return read_published_cells(spark, report_dir, "CNPJ")
