"""Join key normalization for registration numbers and company tax IDs (CNPJ), and check digit validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    lit,
    lpad,
    regexp_replace,
    substring,
    when,
)

TAX_ID_LENGTH = 14

# The official modulo-11 weights of the two CNPJ check digits, from left to right.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def normalize_registration_number(col_name: str) -> Column:
    """Strip surrounding spaces and leading zeros from a registration number; null if the result is empty."""
    return expr(f"nullif(trim(LEADING '0' FROM trim(`{col_name}`)), '')")


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def normalize_tax_id(tax_id: Column | str, pad: bool = True) -> Column:
    """Return the digits of a tax ID, or null if there are none.

    Spreadsheets and type inference drop leading zeros, so short IDs are zero-padded to 14 digits.
    About 1% of random short numbers pass validation once padded; with ``pad=False`` they all fail.
    """
    digits = extract_digits(tax_id)
    length = F.length(digits)
    width = greatest(length, lit(TAX_ID_LENGTH)) if pad else length
    return lpad(digits, when(length > 0, width), "0")


def _check_digit_mismatch_sql(col_name: str, weights: tuple[int, ...]) -> str:
    def digit_sql(position: int) -> str:
        return f"(ascii(substr(`{col_name}`, {position}, 1)) - 48)"

    weighted_sum = " + ".join(
        f"{digit_sql(position)} * {weight}"
        for position, weight in enumerate(weights, 1)
    )
    return f"({weighted_sum}) * 10 % 11 % 10 != {digit_sql(len(weights) + 1)}"


def validate_tax_key(col_name: str) -> Column:
    """Validate a normalized tax ID, returning ``valid`` or the first failed rule. Never null."""
    return expr(f"""
        CASE
          WHEN `{col_name}` IS NULL THEN 'missing'
          WHEN length(`{col_name}`) > {TAX_ID_LENGTH} THEN 'too_long'
          WHEN length(`{col_name}`) < {TAX_ID_LENGTH} THEN 'too_short'
          WHEN `{col_name}` = repeat(left(`{col_name}`, 1), {TAX_ID_LENGTH}) THEN 'same_digits'
          WHEN {_check_digit_mismatch_sql(col_name, FIRST_CHECK_WEIGHTS)} THEN 'first_check'
          WHEN {_check_digit_mismatch_sql(col_name, SECOND_CHECK_WEIGHTS)} THEN 'second_check'
          ELSE 'valid'
        END""")


def corporate_root(tax_key: Column | str) -> Column:
    """Return the first eight digits of a normalized tax ID, shared by all branches of a corporate group."""
    return substring(tax_key, 1, 8)
