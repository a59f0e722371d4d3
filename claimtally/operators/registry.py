"""Company registry operators: key normalization, validation, deduplication and duplicate tax ID audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    split,
    when,
)

from claimtally.conventions import CONFLICT_TAG, REGISTRY_HEADERS
from claimtally.functions.identifiers import (
    TAX_ID_LENGTH,
    extract_digits,
    normalize_registration_number,
    normalize_tax_id,
    validate_tax_key,
)
from claimtally.operators.columns import with_columns_evaluated_once, require_columns
from claimtally.operators.joins import skew_aware_join
from claimtally.operators.ranking import first_per_key, with_group_row_number
from claimtally.workspace import materialize

# Attributes that must be consistent across a tax ID's records, mapped from audit label to column name.
AUDITED_ATTRIBUTES = {
    "REGISTRO_OPERADORA": "reg_ans",
    "Modalidade": "Modalidade",
    "UF": "UF",
}


def companies(registry: DataFrame, pad: bool = True) -> DataFrame:
    """Normalize the registry's join keys, ``reg_ans`` and ``CNPJ``, keeping the raw tax ID in ``tax_id_text``.

    Tax IDs are validated here, once per registry row, and ledger lines inherit ``is_valid`` through the join.
    """
    require_columns(registry, REGISTRY_HEADERS, "the registry")
    renamed = registry.select(
        *(name for name in registry.columns if name not in REGISTRY_HEADERS),
        normalize_registration_number("registro_operadora").alias("reg_ans"),
        col("cnpj").alias("tax_id_text"),
        col("razao_social").alias("RazaoSocial"),
        col("modalidade").alias("Modalidade"),
        col("uf").alias("UF"),
    )
    validated = with_columns_evaluated_once(
        renamed, CNPJ=normalize_tax_id("tax_id_text", pad)
    ).withColumn("verdict", validate_tax_key("CNPJ"))
    is_valid = col("verdict") == "valid"
    is_full_length = length(extract_digits("tax_id_text")) == TAX_ID_LENGTH
    return validated.withColumns(
        {"is_valid": is_valid, "valid_unpadded": is_valid & is_full_length}
    )


def _select_keyed_records(company_rows: DataFrame) -> DataFrame:
    return company_rows.filter(col("CNPJ").isNotNull()).select(
        "CNPJ",
        "registry_row",
        col("reg_ans").alias("RegistroANS"),
        "RazaoSocial",
        "Modalidade",
        "UF",
    )


def first_rows(company_rows: DataFrame) -> DataFrame:
    """Deduplicate by tax key, keeping the first row in file order. Its nulls are not filled from later rows."""
    return first_per_key(_select_keyed_records(company_rows), ["CNPJ"], "registry_row")


def find_duplicate_key_rows(company_rows: DataFrame) -> DataFrame:
    """Return all rows with a duplicate tax key, numbered per key; ``is_copy`` flags duplicates of an earlier row."""
    records = _select_keyed_records(company_rows)
    attributes = ["RegistroANS", "RazaoSocial", "Modalidade", "UF"]
    duplicate_keys = records.groupBy("CNPJ").count().filter("count > 1").select("CNPJ")
    duplicate_rows = materialize(
        skew_aware_join(
            records, duplicate_keys, "CNPJ", "left_semi", split_left=["registry_row"]
        )
    )
    numbered = with_group_row_number(
        duplicate_rows, ["CNPJ"], ["registry_row"], "record_no", "n_records"
    )
    first_occurrences = duplicate_rows.groupBy("CNPJ", *attributes).agg(
        F.min("registry_row").alias("original_row")
    )
    joined = numbered.join(
        first_occurrences.select("original_row"),
        col("registry_row") == col("original_row"),
        "left",
    )
    return joined.select(
        "registry_row",
        "CNPJ",
        col("record_no").cast("int"),
        "n_records",
        *attributes,
        col("original_row").isNull().alias("is_copy"),
    )


def _aggregate_by_tax_key(company_rows: DataFrame) -> DataFrame:
    """Return the row count and conflicting attributes for each tax key.

    Values conflict exactly when their min and max differ, which avoids three distinct counts.
    """
    conflict_labels = (
        when(F.min(column) != F.max(column), label)
        for label, column in AUDITED_ATTRIBUTES.items()
    )
    return (
        company_rows.filter(col("CNPJ").isNotNull())
        .groupBy("CNPJ")
        .agg(
            concat_ws(", ", *conflict_labels).alias("Colunas_Inconsistentes"),
            count("*").alias("Total_Registros"),
        )
    )


def find_conflicts(company_rows: DataFrame) -> DataFrame:
    """Find tax keys whose rows disagree on an audited attribute. Nulls are ignored in the comparison."""
    return _aggregate_by_tax_key(company_rows).filter(
        col("Colunas_Inconsistentes") != ""
    )


def summarize_conflicts(company_rows: DataFrame) -> DataFrame:
    """Return a single row with the number of duplicate tax keys and how many of them have conflicts."""
    return _aggregate_by_tax_key(company_rows).agg(
        count_if(col("Total_Registros") > 1).alias("total_cnpjs_duplicados"),
        count_if(col("Colunas_Inconsistentes") != "").alias("total_com_inconsistencia"),
    )


def tag_conflicting_records(
    company_rows: DataFrame, conflicting_keys: DataFrame
) -> DataFrame:
    """Return the rows of conflicting tax keys, tagging every value of a conflicting attribute."""

    def tag_if_conflicting(label: str, column: str) -> Column:
        has_conflict = array_contains(split("Colunas_Inconsistentes", ", "), label)
        return concat(column, when(has_conflict, CONFLICT_TAG).otherwise("")).alias(
            label
        )

    conflicting_rows = skew_aware_join(
        company_rows, conflicting_keys, "CNPJ", split_left=["registry_row"]
    )
    tagged_columns = (
        tag_if_conflicting(label, column)
        for label, column in AUDITED_ATTRIBUTES.items()
    )
    return conflicting_rows.select(
        *conflicting_keys.columns, "registry_row", *tagged_columns
    )
