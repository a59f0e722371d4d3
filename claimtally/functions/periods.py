"""Quarter parsing from file names, and quarter arithmetic across year boundaries."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    quarter,
    regexp_extract,
    substring,
    when,
    year,
)

from claimtally.errors import ConfigurationError

# Match periods such as 3T2025 and year folder links such as 2025/.
_PERIOD_PATTERN = "[0-9]T[0-9]{4}"
_YEAR_FOLDER_PATTERN = r"^20[0-9]{2}/\z"


def period_from_name(
    name: Column | str, fallback_year: Column | str
) -> dict[str, Column]:
    """Parse the first period in a name into ``Trimestre`` and ``Ano`` expressions for ``withColumns``.

    Quarter 0 becomes null, while 5 to 9 are preserved. A name without a period yields a null quarter and
    ``fallback_year``.
    """
    period = regexp_extract(name, _PERIOD_PATTERN, 0)
    return {
        "Trimestre": when(period > "1", substring(period, 1, 1).cast("int")),
        "Ano": coalesce(
            when(period != "", substring(period, 3, 4).cast("int")), fallback_year
        ),
    }


def year_from_href(href: Column) -> Column:
    """Extract the year from a year folder link; null for any other link."""
    return when(href.rlike(_YEAR_FOLDER_PATTERN), substring(href, 1, 4).cast("int"))


def is_calendar_quarter() -> Column:
    """Return whether ``Trimestre`` is between 1 and 4."""
    return col("Trimestre").between(1, 4)


def quarter_index() -> Column:
    """Convert ``Ano`` and ``Trimestre`` to a sequential quarter index."""
    return expr("Ano * 4 + Trimestre - 1")


def quarter_index_from_date(date: Column | str) -> Column:
    """Return the index of the quarter containing a date."""
    return year(date) * 4 + quarter(date) - 1


def period_from_index(index: Column) -> dict[str, Column]:
    """Convert a quarter index to ``Trimestre`` and ``Ano`` expressions for ``withColumns``."""
    return {
        "Trimestre": (index % 4 + 1).cast("int"),
        "Ano": floor(index / 4).cast("int"),
    }


def quarter_end() -> Column:
    """Return the last day of the row's quarter, or null if it is not a calendar quarter."""
    return when(
        is_calendar_quarter(), expr("last_day(make_date(Ano, Trimestre * 3, 1))")
    )


def normalize_timestamp(text: str) -> str:
    """Normalize an ISO date or timestamp to a canonical format for string comparison."""
    try:
        return str(datetime.fromisoformat(str(text)))
    except ValueError as error:
        raise ConfigurationError(f"{text!r} is no date and time") from error
