"""Use other registry snapshots to propose tax ID corrections for rejected companies and to diff the report."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from claimtally.conventions import COMPANY_QUARTER_KEY
from claimtally.functions.money import money_sum, zero_if_null, multiply_money
from claimtally.operators import claims, consolidation
from claimtally.operators.joins import skew_aware_join
from claimtally.workspace import materialize

_COMPARED_COLUMNS = (
    "ValorDespesas",
    "MediaTrimestral",
    *consolidation.ENRICHMENT_COLUMNS,
)


def as_evidence(
    companies: DataFrame, *position_columns: str, date: str = "NULL"
) -> DataFrame:
    """Select registry rows with a valid tax key, adding their ``evidence_date`` and ``position`` in the source files."""
    return companies.filter("is_valid AND reg_ans IS NOT NULL").selectExpr(
        "reg_ans",
        "CNPJ",
        f"date({date}) AS evidence_date",
        f"array({', '.join(position_columns)}) AS position",
    )


def _propose_tax_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Pick the best tax key per registration, ranked by source priority, then latest date, then first position."""
    labelled_sources = (
        df.withColumns({"evidence_source": lit(name), "rank": lit(rank)})
        for rank, (name, df) in enumerate(sources.items())
    )
    sort_key = struct("rank", (-unix_date("evidence_date")).alias("age"), "position")
    best_candidate = min_by(
        struct(col("CNPJ").alias("proposed_cnpj"), "evidence_source", "evidence_date"),
        sort_key,
    )
    grouped = reduce(DataFrame.unionByName, labelled_sources).groupBy("reg_ans")
    return grouped.agg(
        best_candidate.alias("best"), count_distinct("CNPJ").alias("n_candidates")
    )


def propose_tax_id_corrections(
    ledger: DataFrame, companies: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Propose a tax ID for each company that files under an invalid one, using ``sources`` in priority order.

    ``held_total`` is the sum of all its claims, and ``released_total`` is the part that the totals would include once
    the ID is corrected. IDs are never guessed: without evidence there is no proposal and ``released_total`` is zero.
    """
    lines = claims.get_undated_claims(ledger)
    archive_totals = lines.groupBy("reg_ans", "archive_name").agg(
        F.sum("ValorDespesas").alias("total")
    )
    # No fallback year is needed: whether a line has a quarter doesn't depend on its folder.
    registration_totals = (
        claims.with_period(archive_totals, fallback_year=lit(None))
        .groupBy("reg_ans")
        .agg(
            money_sum("total").alias("held"),
            money_sum(expr("nvl2(Trimestre, total, NULL)")).alias("dated"),
        )
    )
    filers = registration_totals.join(
        _propose_tax_keys(sources), "reg_ans", "left"
    ).withColumnRenamed("reg_ans", "REG_ANS")
    rejected = consolidation.get_rejected_companies(companies)
    rejected_counts = rejected.groupBy(*rejected.columns).agg(
        count("*").alias("copies")
    )
    is_recoverable = col("best").isNotNull() & col("RazaoSocial").isNotNull()
    return skew_aware_join(
        rejected_counts, filers, "REG_ANS", split_left=["CNPJ", "RazaoSocial"]
    ).select(
        *rejected.columns,
        "best.*",
        coalesce("n_candidates", lit(0)).alias("n_candidates"),
        multiply_money("held", "copies").alias("held_total"),
        zero_if_null(when(is_recoverable, multiply_money("dated", "copies"))).alias(
            "released_total"
        ),
    )


def diff_reports(
    filings: DataFrame, old_companies: DataFrame, new_companies: DataFrame
) -> DataFrame:
    """Return the main report rows that the new registry adds, withdraws or changes. The ledger is aggregated once."""
    filings = materialize(filings)

    def build_report(companies: DataFrame, side: str) -> DataFrame:
        companies = materialize(companies)
        enriched = consolidation.enrich(
            consolidation.compute_quarterly_totals(filings, companies), companies
        )
        return enriched.select(
            *COMPANY_QUARTER_KEY, struct(*_COMPARED_COLUMNS).alias(side)
        )

    joined = build_report(old_companies, "old").join(
        build_report(new_companies, "new"), list(COMPANY_QUARTER_KEY), "full"
    )
    diff_exprs = (
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in _COMPARED_COLUMNS
    )
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        *COMPANY_QUARTER_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' ELSE 'changed' END AS change_kind",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(', ', {', '.join(diff_exprs)})) AS changed_columns",
        "old.ValorDespesas AS old_total",
        "new.ValorDespesas AS new_total",
    )
