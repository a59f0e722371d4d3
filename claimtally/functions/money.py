"""Exact decimal arithmetic for monetary amounts, with half-even rounding applied only once."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, replace, try_multiply, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_STANDARD_AMOUNT_PATTERN = r"^-?[0-9]{1,16}+,[0-9][0-9]\z"
_NUMBER_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def _significant_digits_sql(number: str) -> str:
    return f"trim(BOTH '0' FROM regexp_replace(string({number}), '[eE].*|[^0-9]', ''))"


def parse_amount(col_name: str, money_type: str = AMOUNT_TYPE) -> Column:
    """Parse a string column as a decimal amount, returning null on invalid input or overflow.

    Both comma and dot are decimal separators, so ``1.234`` parses as 1.23 and ``1.234,56`` is invalid. Exponents
    are allowed. Spark's cast rounds half-up, which differs from half-even only for exact half cents. Those cast
    losslessly to three decimal places and are then rounded half-even.
    """
    raw = f"`{col_name}`"
    normalized = f"replace({raw}, ',', '.')"
    scale3_amount = f"try_cast({normalized} AS decimal(38,3))"
    return expr(f"""
        CASE
          WHEN {raw} RLIKE r'{_STANDARD_AMOUNT_PATTERN}' THEN cast({normalized} AS {money_type})
          WHEN {raw} RLIKE r'{_NUMBER_PATTERN}' THEN
            CASE
              WHEN abs(double({normalized})) < 1e-3 THEN cast(0 AS {money_type})
              WHEN abs(double({normalized})) > 1e34 THEN NULL
              WHEN {_significant_digits_sql(scale3_amount)} = {_significant_digits_sql(raw)}
                THEN try_cast(bround({scale3_amount}, 2) AS {money_type})
              ELSE try_cast({normalized} AS {money_type})
            END
        END""")


def balance_change(opening: Column, closing: Column) -> Column:
    """Return closing minus opening balance, or null if either is null or the result overflows."""
    return (closing - opening).try_cast(AMOUNT_TYPE)


def zero_if_null(total: Column | str) -> Column:
    """Replace a null total with 0.00."""
    return coalesce(total, lit(0)).cast(TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact sum, returning 0.00 if there are none."""
    return zero_if_null(F.sum(amount))


def multiply_money(total: Column | str, count: Column | str) -> Column:
    """Multiply a total by a count, keeping two decimal places."""
    return try_multiply(total, count).cast(TOTAL_TYPE)


def divide_to_cents(
    total_col: str, divisor_col: str, money_type: str = AMOUNT_TYPE
) -> Column:
    """Divide a money column by a positive integer column, rounding half-even; null for a zero divisor.

    Decimal division is slow and already rounds its quotient, causing double-rounding errors for groups with billions
    of rows. Below 2**51 cents, floating-point error is too small to cross a half-cent boundary. For larger totals,
    the part that divides into an even number of cents is split off, and the remainder adds zero, one or two cents.
    """
    total = f"`{total_col}`"
    count = f"`{divisor_col}`"
    rem = f"({total} % ({count} * 0.02))"
    rem_cents = f"CASE WHEN abs({rem}) <= {count} * 0.005 THEN 0 WHEN abs({rem}) < {count} * 0.015 THEN 1 ELSE 2 END"
    return expr(f"""
        CASE
          WHEN {count} = 0 THEN NULL
          WHEN abs({total}) < 1e13BD THEN cast(bigint(rint(bigint({total} * 100) / {count})) * 0.01 AS {money_type})
          ELSE cast(({total} - {rem}) / {count} + int(sign({total})) * {rem_cents} * 0.01 AS {money_type})
        END""")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def format_decimal_comma(amount: Column) -> Column:
    """Format an amount with a decimal comma and two decimal places, without thousands separators or an exponent."""
    return replace(amount.cast("decimal(38,2)").cast("string"), lit("."), lit(","))
