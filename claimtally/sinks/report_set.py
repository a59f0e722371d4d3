"""Builders for a run's six reports. They share one ledger scan, and the registry is audited concurrently."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimtally import conventions
from claimtally.conventions import COMPANY_KEY, COMPANY_QUARTER_KEY, REPORT_BASE_NAME
from claimtally.operators import consolidation, names
from claimtally.sinks.conflict_report import conflict_report
from claimtally.sinks.reports import Publishable, Report, publish
from claimtally.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class ReportSet:
    """Reports that are computed and validated but not yet written, plus the main report's DataFrame."""

    main: DataFrame
    reports: dict[str, Publishable]

    def publish(self, output_dir: str, base_name: str = REPORT_BASE_NAME) -> list[str]:
        """Write all reports, overwriting their previous versions, and return their folders."""
        reports_by_name = {
            name.format(base=base_name): report for name, report in self.reports.items()
        }
        return publish(self.main.sparkSession, output_dir, reports_by_name)


def _build_consolidated_set(filings: DataFrame, companies: DataFrame) -> ReportSet:
    totals = materialize(consolidation.compute_quarterly_totals(filings, companies))
    reports = {
        conventions.CONSOLIDATED_REPORT: Report(totals, COMPANY_QUARTER_KEY),
        conventions.VOLATILITY_REPORT: Report(
            consolidation.compute_volatility(totals), COMPANY_KEY
        ),
    }
    return ReportSet(totals, reports)


def _build_enriched_set(filings: DataFrame, companies: DataFrame) -> ReportSet:
    consolidated = _build_consolidated_set(filings, companies)
    enriched = consolidation.require_same_row_count(
        consolidated.main, consolidation.enrich(consolidated.main, companies)
    )
    return ReportSet(
        enriched,
        consolidated.reports
        | {conventions.ENRICHED_REPORT: Report(enriched, COMPANY_QUARTER_KEY)},
    )


def _build_quality_reports(
    filings: DataFrame, companies: DataFrame, candidates: DataFrame
) -> dict[str, Report]:
    # A global sort samples its input first, so materialize the pairs to avoid computing them twice.
    name_pairs = materialize(names.find_conflict_pairs(filings, candidates))
    return {
        conventions.INVALID_IDS_REPORT: Report(
            consolidation.find_invalid_tax_id_filers(filings, companies)
        ),
        conventions.NAME_PAIRS_REPORT: Report(
            name_pairs, ("CNPJ", "RazaoSocial1", "RazaoSocial2")
        ),
    }


def build_consolidation_reports(filings: DataFrame, companies: DataFrame) -> ReportSet:
    """Build the consolidated table and the reports on volatility, invalid tax IDs and conflicting names."""

    def prepare_registry() -> tuple[DataFrame, DataFrame]:
        materialized = materialize(companies)
        return materialized, names.find_conflict_candidates(materialized)

    spark = filings.sparkSession
    filings_df, (companies_df, candidates) = run_concurrently(
        spark, lambda: materialize(filings), prepare_registry
    )
    consolidated, quality_reports = run_concurrently(
        spark,
        lambda: _build_consolidated_set(filings_df, companies_df),
        lambda: _build_quality_reports(filings_df, companies_df, candidates),
    )
    return ReportSet(consolidated.main, consolidated.reports | quality_reports)


def build_enrichment_reports(
    summaries: DataFrame, companies: DataFrame, row_id: Sequence[str]
) -> ReportSet:
    """Build the enriched report for any consolidated table, ordered by ``row_id``, and the registry audit.

    Raises :class:`RowCountError` if the enrichment changes the number of rows.
    """
    enriched, audit = run_concurrently(
        summaries.sparkSession,
        lambda: consolidation.require_same_row_count(
            summaries, consolidation.enrich(summaries, companies)
        ),
        lambda: {conventions.REGISTRY_CONFLICTS_REPORT: conflict_report(companies)},
    )
    return ReportSet(
        enriched,
        audit | {conventions.ENRICHED_REPORT: Report(enriched, row_id, hidden=row_id)},
    )


def build_all_reports(
    spark: SparkSession,
    read_filings: Callable[[], DataFrame],
    read_companies: Callable[[], DataFrame],
) -> ReportSet:
    """Build the enriched table, the four consolidation reports and the full registry audit.

    The two readers run concurrently. Raises :class:`RowCountError` if the enrichment changes the number of rows.
    """

    def prepare_registry() -> list:
        materialized = materialize(read_companies())
        return [
            materialized,
            *run_concurrently(
                spark,
                lambda: names.find_conflict_candidates(materialized),
                lambda: conflict_report(materialized),
            ),
        ]

    filings, (companies, candidates, audit) = run_concurrently(
        spark, lambda: materialize(read_filings()), prepare_registry
    )
    enriched, quality_reports = run_concurrently(
        spark,
        lambda: _build_enriched_set(filings, companies),
        lambda: _build_quality_reports(filings, companies, candidates),
    )
    return ReportSet(
        enriched.main,
        enriched.reports
        | quality_reports
        | {conventions.REGISTRY_CONFLICTS_REPORT: audit},
    )
