"""Legal name checks: conflicts within a tax ID, near duplicates across tax IDs, and mojibake repair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein, struct, when

from claimtally.conventions import COMPANY_KEY, PERIOD_KEY
from claimtally.functions.text import fold, undo_double_encoding
from claimtally.operators import claims
from claimtally.operators.columns import with_columns_evaluated_once
from claimtally.operators.joins import skew_aware_join, generate_pairs
from claimtally.operators.near_matches import MAX_EDITS, find_near_matches
from claimtally.operators.ranking import first_per_key, last_per_key
from claimtally.workspace import materialize


def _filter_multi_name_tax_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose tax key has more than one distinct non-null name in ``df``."""
    multi_name_keys = (
        df.select(*COMPANY_KEY)
        .dropna()
        .distinct()
        .groupBy("CNPJ")
        .count()
        .filter("count > 1")
    )
    return skew_aware_join(
        df,
        multi_name_keys.select("CNPJ"),
        "CNPJ",
        "left_semi",
        split_left=["registry_row"],
    )


def find_conflict_candidates(companies: DataFrame) -> DataFrame:
    """Return the small subset of registry rows that could have a name conflict, regardless of the ledger."""
    return materialize(
        _filter_multi_name_tax_keys(
            companies.select("registry_row", "reg_ans", *COMPANY_KEY)
        )
    )


def find_conflict_lines(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """Return all expense lines for tax keys that file under multiple names.

    Conflicts are detected among registry rows that have a claims line, and only the conflicting lines are parsed.
    """
    claims_lines = claims.with_registration_key(claims.filter_by_account(ledger))
    conflicting = _filter_multi_name_tax_keys(
        materialize(
            claims.filter_companies_with_filings(
                claims_lines, find_conflict_candidates(companies)
            )
        )
    )
    matched = skew_aware_join(
        claims_lines,
        conflicting,
        "reg_ans",
        split_left=["line_id"],
        split_right=["registry_row"],
    )
    return claims.with_period(claims.with_amounts(matched)).select(
        "line_id", *claims.EXPENSE_COLUMNS
    )


def find_conflict_pairs(filings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return every pair of names sharing a tax key, valid or not, with the amount of each name's first line.

    The name read first is listed first and determines the period. A null name can't cause a conflict, but is
    included in an existing one. Rows are deduplicated by name before pairing, so each pair is one report row.
    ``candidates`` is the registry, or the subset returned by :func:`find_conflict_candidates`.
    """
    named_filings = claims.company_filings(filings, candidates).selectExpr(
        *COMPANY_KEY, "recency", "position", "registry_row", *PERIOD_KEY, "first_amount"
    )
    first_in_archive = first_per_key(
        named_filings, [*COMPANY_KEY, "recency"], struct("position", "registry_row")
    )
    first_lines = materialize(last_per_key(first_in_archive, COMPANY_KEY, "recency"))
    is_read_earlier = expr(
        """
        a.recency > b.recency
        OR a.recency = b.recency AND (a.position, a.registry_row) < (b.position, b.registry_row)"""
    )
    return generate_pairs(
        _filter_multi_name_tax_keys(first_lines),
        "CNPJ",
        ["RazaoSocial"],
        is_read_earlier,
    ).selectExpr(
        "CNPJ",
        "a.RazaoSocial AS RazaoSocial1",
        "b.RazaoSocial AS RazaoSocial2",
        "a.Trimestre",
        "a.Ano",
        "a.first_amount AS ValorDespesas1",
        "b.first_amount AS ValorDespesas2",
    )


def classify_name_pairs(pairs: DataFrame) -> DataFrame:
    """Classify name pairs by the edit distance between their normalized forms."""
    with_distance = with_columns_evaluated_once(
        pairs,
        distance=levenshtein(fold(col("RazaoSocial1")), fold(col("RazaoSocial2"))),
    )
    distance = col("distance")
    kind = (
        when(distance.isNull(), "missing_name")
        .when(distance == 0, "formatting")
        .when(distance <= MAX_EDITS, "typo")
        .otherwise("different")
    )
    return with_distance.select(
        "CNPJ", "RazaoSocial1", "RazaoSocial2", "distance", kind.alias("kind")
    )


def find_similar_names(company_names: DataFrame) -> DataFrame:
    """Find pairs of tax keys whose normalized names are within two edits. Expects one row per tax key.

    Each distinct name is searched once, regardless of how many companies share it.
    """
    normalized = materialize(
        with_columns_evaluated_once(company_names, text=fold(col("RazaoSocial")))
        .filter("text != ''")
        .select("CNPJ", "text")
    )
    exact_matches = generate_pairs(
        normalized, "text", ["CNPJ"], expr("a.CNPJ < b.CNPJ")
    )
    near_matches = materialize(find_near_matches(normalized))
    with_first_key = skew_aware_join(
        near_matches,
        normalized.toDF("one", "text1"),
        "text1",
        split_left=["text2"],
        split_right=["one"],
    )
    with_both_keys = skew_aware_join(
        with_first_key,
        normalized.toDF("other", "text2"),
        "text2",
        split_left=["one"],
        split_right=["other"],
    )
    ordered_pairs = with_both_keys.selectExpr(
        "least(one, other) AS CNPJ1", "greatest(one, other) AS CNPJ2", "distance"
    )
    return ordered_pairs.union(exact_matches.selectExpr("a.CNPJ", "b.CNPJ", "0"))


def repair_names(registry: DataFrame) -> DataFrame:
    """Repair double-encoded accents in each registry row's name and report the encoding layers removed."""
    repaired = with_columns_evaluated_once(
        registry, repair=undo_double_encoding(col("razao_social"))
    )
    return repaired.selectExpr(
        "registry_row", "repair.text AS RazaoSocial", "repair.n_repairs"
    )
