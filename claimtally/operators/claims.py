"""Transform raw ledger rows into claims lines, expense lines and filings.

A *claims line* is a typed ledger row of the claims account, and an *expense line* is a claims line joined to a
registry row. A *filing* aggregates one registration's lines in one archive. Jobs that produce totals join filings
rather than lines: this pre-aggregates the ledger before its first shuffle and keeps large companies from skewing
the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from claimtally.conventions import ARCHIVE_KEY, CLAIMS_ACCOUNT, COMPANY_KEY, PERIOD_KEY
from claimtally.functions.identifiers import normalize_registration_number
from claimtally.functions.money import balance_change, money_sum, parse_amount
from claimtally.functions.periods import period_from_name
from claimtally.operators.columns import with_columns_evaluated_once
from claimtally.operators.joins import skew_aware_join
from claimtally.operators.ranking import top_k

EXPENSE_COLUMNS = (
    "registry_row",
    "reg_ans",
    *COMPANY_KEY,
    "ValorDespesas",
    *PERIOD_KEY,
)


@dataclass(frozen=True)
class ReadingOrder:
    """Sort order for ledger lines: the ``recency`` columns descending, then ``position`` ascending."""

    recency: tuple[str, ...]
    position: tuple[str, ...]


TABLE_ORDER = ReadingOrder(recency=ARCHIVE_KEY, position=("line_id",))
DOWNLOAD_ORDER = ReadingOrder(
    recency=("archive_name",), position=("url", "member_name", "row_no")
)


def filter_by_account(ledger: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Keep rows whose description matches ``account`` exactly, including case, whitespace and accents."""
    return ledger.filter(col("descricao") == account)


def with_registration_key(ledger: DataFrame) -> DataFrame:
    """Normalize ``reg_ans`` for use as a join key."""
    return ledger.withColumn("reg_ans", normalize_registration_number("reg_ans"))


def with_period(
    rows: DataFrame, fallback_year: Column | str = "folder_year"
) -> DataFrame:
    """Add ``Trimestre`` and ``Ano`` from the archive's name and folder."""
    return with_columns_evaluated_once(
        rows, **period_from_name("archive_name", fallback_year)
    )


def with_amounts(ledger: DataFrame) -> DataFrame:
    """Add the ``opening`` and ``closing`` balances and their difference, the expense ``ValorDespesas``."""
    balances = with_columns_evaluated_once(
        ledger,
        opening=parse_amount("vl_saldo_inicial"),
        closing=parse_amount("vl_saldo_final"),
    )
    return balances.withColumn(
        "ValorDespesas", balance_change(col("opening"), col("closing"))
    )


def get_undated_claims(ledger: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Return claims lines without period columns, for jobs that aggregate per archive before parsing its name."""
    return with_amounts(with_registration_key(filter_by_account(ledger, account)))


def claims_lines(ledger: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Return the account's rows with registration key, amounts and period. Duplicates and negative amounts are kept."""
    return with_period(get_undated_claims(ledger, account))


def join_claims_to_registry(
    ledger: DataFrame,
    companies: DataFrame,
    account: str = CLAIMS_ACCOUNT,
    line_id: Sequence[str] = ("line_id",),
    how: str = "inner",
) -> DataFrame:
    """Join each claims line to every registry row with the same registration. Null keys never match.

    ``line_id`` lists the columns that identify a line. Hot keys are detected without reading the balance columns.
    """
    join_keys = with_registration_key(filter_by_account(ledger, account))
    return skew_aware_join(
        claims_lines(ledger, account),
        companies,
        "reg_ans",
        how,
        split_left=line_id,
        split_right=["registry_row"],
        left_keys=join_keys,
    )


def expense_lines(
    ledger: DataFrame,
    companies: DataFrame,
    account: str = CLAIMS_ACCOUNT,
    line_id: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Extract claims lines from raw ledger rows and add the company's tax key and name."""
    company_lookup = companies.select("registry_row", "reg_ans", *COMPANY_KEY)
    return join_claims_to_registry(ledger, company_lookup, account, line_id).select(
        *line_id, *EXPENSE_COLUMNS
    )


def filings(
    lines: DataFrame, order: ReadingOrder | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate lines by registration, archive and the ``by`` columns.

    The result has the period, ``n_lines``, ``n_amounts`` (count of non-null amounts) and ``total``. If ``order`` is
    given, it also has ``first_amount``, the amount of the filing's first line, and that line's sort keys:
    ``recency`` (descending), then ``position``.
    """
    grouped = lines.groupBy("reg_ans", *ARCHIVE_KEY, *by)
    aggregates = (
        F.count("*").alias("n_lines"),
        F.count("ValorDespesas").alias("n_amounts"),
        money_sum("ValorDespesas").alias("total"),
    )
    if not order:
        return with_period(grouped.agg(*aggregates))
    position = expr(f"({', '.join(order.position)})")
    first_line_aggregates = F.min(position).alias("position"), min_by(
        "ValorDespesas", position
    ).alias("first_amount")
    return with_period(grouped.agg(*aggregates, *first_line_aggregates)).withColumn(
        "recency", struct(*order.recency)
    )


def get_claims_filings(
    ledger: DataFrame, account: str = CLAIMS_ACCOUNT, order: ReadingOrder | None = None
) -> DataFrame:
    """Aggregate raw ledger rows into filings for one account."""
    return filings(get_undated_claims(ledger, account), order)


def company_filings(
    summed: DataFrame, companies: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Join each filing to every registry row with the same registration.

    If the filings have a finer grain than one per archive name, ``split_by`` lists the extra grouping columns.
    """
    return skew_aware_join(
        summed,
        companies,
        "reg_ans",
        split_left=[*ARCHIVE_KEY, *split_by],
        split_right=["registry_row"],
    )


def filter_companies_with_filings(
    lines_or_filings: DataFrame, companies: DataFrame
) -> DataFrame:
    """Keep registry rows whose registration appears in the given lines or filings."""
    filers = lines_or_filings.select("reg_ans").distinct()
    return skew_aware_join(
        companies, filers, "reg_ans", "left_semi", split_left=["registry_row"]
    )


def get_first_expense_lines(
    ledger: DataFrame, companies: DataFrame, count: int = 10
) -> DataFrame:
    """Return the first ``count`` expense lines of each archive, with their rank in ``place``.

    Only the first ``count`` matched lines per archive can qualify, so the limit is applied before parsing and
    before the join fans out.
    """
    account_rows = with_registration_key(filter_by_account(ledger))
    registry_keys = companies.select("reg_ans").distinct()
    matched = skew_aware_join(
        account_rows, registry_keys, "reg_ans", "left_semi", split_left=["line_id"]
    )
    first_lines = top_k(matched, ARCHIVE_KEY, ["line_id"], count).drop("place")
    joined = company_filings(with_period(with_amounts(first_lines)), companies)
    ranked = top_k(joined, ARCHIVE_KEY, ["line_id", "registry_row"], count)
    return ranked.select(*ARCHIVE_KEY, "place", "line_id", *EXPENSE_COLUMNS)
