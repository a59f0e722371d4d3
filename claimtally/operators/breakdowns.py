"""Aggregate the consolidated totals by state, plan category and corporate group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, struct

from claimtally.functions.identifiers import corporate_root
from claimtally.functions.money import (
    TOTAL_TYPE,
    divide_to_cents,
    money_sum,
    safe_ratio,
)
from claimtally.operators.consolidation import enrich
from claimtally.operators.ranking import top_k
from claimtally.workspace import materialize


def _aggregate_by_tax_key(totals: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one enriched row per tax key and quarter, summed across all company names for that key."""
    return enrich(
        totals.groupBy("Ano", "Trimestre", "CNPJ").agg(
            money_sum("ValorDespesas").alias("total")
        ),
        companies,
    )


def aggregate_by_state_and_category(
    totals: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate each quarter's totals by state and category, with subtotals for each and a grand total.

    Each company belongs to exactly one (state, category) pair, so subtotals are additive and need no distinct count.
    """
    period_key = ["Ano", "Trimestre"]
    base_totals = (
        _aggregate_by_tax_key(totals, companies)
        .groupBy(*period_key, "UF", "Modalidade")
        .agg(count("*").alias("n_companies"), F.sum("total").alias("total"))
    )
    grouping_sets = [
        [*period_key, "UF", "Modalidade"],
        [*period_key, "UF"],
        [*period_key, "Modalidade"],
        period_key,
    ]
    groups = base_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        expr(
            "array('state_category', 'state', 'category', 'all')[int(grouping_id())] AS breakdown"
        ),
        F.sum("n_companies").alias("n_companies"),
        money_sum("total").alias("total"),
    )
    mean = divide_to_cents("total", "n_companies", TOTAL_TYPE).alias("mean_per_company")
    return groups.select(
        *period_key, "breakdown", "UF", "Modalidade", "n_companies", "total", mean
    )


def top_companies_by_claims(
    totals: DataFrame, companies: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` companies by claims per state and quarter, with their share of the state total."""
    group_key = ["Ano", "Trimestre", "UF"]
    company_totals = materialize(
        _aggregate_by_tax_key(totals, companies).select(*group_key, "CNPJ", "total")
    )
    top_df = top_k(company_totals, group_key, [desc("total"), "CNPJ"], k)
    state_totals = company_totals.groupBy(*group_key).agg(
        money_sum("total").alias("state_total")
    )
    share = safe_ratio(col("total"), col("state_total")).alias("share")
    return top_df.join(state_totals, group_key).select(
        *group_key, "place", "CNPJ", "total", "state_total", share
    )


def aggregate_by_corporate_group(totals: DataFrame) -> DataFrame:
    """Aggregate quarterly totals by corporate group and identify the member with the largest consolidated total."""
    sort_key = struct(-col("ValorDespesas"), "CNPJ", "RazaoSocial")
    groups = totals.groupBy(
        corporate_root("CNPJ").alias("cnpj_root"), "Ano", "Trimestre"
    ).agg(
        count_distinct("CNPJ").alias("n_tax_ids"),
        money_sum("ValorDespesas").alias("total"),
        F.min(sort_key).alias("lead"),
    )
    return groups.withColumns(
        {"lead_cnpj": col("lead.CNPJ"), "lead_name": col("lead.RazaoSocial")}
    ).drop("lead")
