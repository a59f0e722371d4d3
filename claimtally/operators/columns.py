"""Helpers to validate required columns, resolve aliases and avoid re-evaluating expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from claimtally.errors import MissingColumnsError


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with a ``MissingColumnsError`` listing the missing columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
    return df


def resolve_aliases(
    df: DataFrame, column_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rename columns to their canonical names, using the first alias present and dropping the others.

    Aliases are resolved once per table, so a lower-priority alias never fills in missing values of a
    higher-priority one.
    """
    renames, columns_to_drop = {}, set()
    for name, aliases in column_aliases.items():
        if matches := [
            alias for alias in dict.fromkeys([name, *aliases]) if alias in df.columns
        ]:
            renames |= {matches[0]: name} if matches[0] != name else {}
            columns_to_drop.update(matches[1:])
    return (
        df.drop(*columns_to_drop).withColumnsRenamed(renames)
        if renames or columns_to_drop
        else df
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer inlines a column's expression into every filter that uses it, so a predicate that references a
    cleaned value thirty times would compute it thirty times. A generator acts as an optimization barrier.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.withColumn("_pinned", values).selectExpr(
        "* EXCEPT (_pinned)", "inline(array(_pinned))"
    )
