"""Streaming jobs over ledger lines."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, pandas_udf, when

from claimtally.conventions import (
    ARCHIVE_KEY,
    BALANCE_COLUMNS,
    CLAIM_COLUMNS,
    CLAIMS_ACCOUNT,
    COMPANY_KEY,
    COMPANY_QUARTER_KEY,
    DATED_CLAIM_COLUMNS,
)
from claimtally.functions.money import TOTAL_TYPE, money_sum, multiply_money
from claimtally.functions.periods import quarter_end
from claimtally.incremental.layouts import COMPANY_QUARTER_DDL
from claimtally.operators import claims, consolidation
from claimtally.operators.joins import skew_aware_join
from claimtally.sinks.batches import BatchStore, Table
from claimtally.streaming.runner import StreamJob, make_table_sink
from claimtally.workspace import materialize

QUARTER_TOTALS = Table(
    "quarter_totals",
    f"""{COMPANY_QUARTER_DDL}, ValorDespesas decimal(28,2), MediaTrimestral decimal(18,2), n_lines bigint,
        n_amounts bigint""",
    key=COMPANY_QUARTER_KEY,
)
ALERTS = Table(
    "invalid_id_alerts",
    """CNPJ string, REG_ANS string, RazaoSocial string, n_lines bigint, held_total decimal(28,2),
       first_filed date, last_filed date""",
    key=("CNPJ", "REG_ANS", "RazaoSocial"),
)
DAILY_INTAKE = Table(
    "daily_intake",
    "filing_day date, n_lines bigint, n_late bigint, n_claims bigint, n_null_amount bigint, claims_total decimal(28,2)",
    key=("filing_day",),
)
DISTINCT_LINES = Table(
    "distinct_lines",
    """folder_year int, archive_name string, reg_ans string, cd_conta string, descricao string,
       vl_saldo_inicial string, vl_saldo_final string""",
)


def build_quarterly_totals_job(
    companies: DataFrame, account: str = CLAIMS_ACCOUNT
) -> StreamJob:
    """Build a job that incrementally updates each company's quarterly totals.

    Each micro-batch is aggregated and added to the stored totals of the affected companies, which are upserted in one
    commit. The stored table is the job's only state. ``companies`` must not change for the lifetime of a store;
    replay into a new store to apply a different registry snapshot.
    """
    companies = materialize(companies)

    def merge_totals(batch_df: DataFrame, store: BatchStore) -> dict[Table, DataFrame]:
        batch_totals = consolidation.compute_quarterly_sums(
            claims.get_claims_filings(batch_df, account), companies
        ).alias("new")
        joined = batch_totals.join(
            store.read(QUARTER_TOTALS).alias("old"), list(COMPANY_QUARTER_KEY), "left"
        )
        merged_totals = joined.selectExpr(
            *COMPANY_QUARTER_KEY,
            f"cast(total + coalesce(ValorDespesas, 0) AS {TOTAL_TYPE}) AS total",
            *(
                f"new.{column} + coalesce(old.{column}, 0) AS {column}"
                for column in ("n_lines", "n_amounts")
            ),
        )
        return {QUARTER_TOTALS: consolidation.with_total_and_mean(merged_totals)}

    return StreamJob(
        "ledger_lines",
        lambda ledger: claims.filter_by_account(ledger, account),
        merge_totals,
        DATED_CLAIM_COLUMNS,
    )


def read_quarterly_totals(store: BatchStore) -> DataFrame:
    """Read the consolidated quarterly totals, including the ledger line count for each row."""
    return store.read(QUARTER_TOTALS).drop("n_amounts")


def build_invalid_id_alerts_job(
    companies: DataFrame, account: str = CLAIMS_ACCOUNT
) -> StreamJob:
    """Build a job that tracks companies filing claims under an invalid tax ID, and the amounts excluded as a result."""
    rejected = consolidation.get_rejected_companies(companies)
    rejected_counts = materialize(
        rejected.groupBy(*ALERTS.key).agg(count("*").alias("copies"))
    )

    def compute_alerts(ledger: DataFrame) -> DataFrame:
        totals = (
            claims.get_undated_claims(ledger, account)
            .groupBy(col("reg_ans").alias("REG_ANS"))
            .agg(
                count("*").alias("n_lines"),
                money_sum("ValorDespesas").alias("total"),
                F.min("filed_at").cast("date").alias("first_filed"),
                F.max("filed_at").cast("date").alias("last_filed"),
            )
        )
        scaled_columns = {
            "n_lines": col("n_lines") * col("copies"),
            "held_total": multiply_money("total", "copies"),
        }
        return skew_aware_join(
            totals, rejected_counts, "REG_ANS", split_right=COMPANY_KEY
        ).withColumns(scaled_columns)

    return StreamJob(
        "ledger_lines",
        compute_alerts,
        make_table_sink(ALERTS),
        (*CLAIM_COLUMNS, "filed_at"),
    )


def build_daily_intake_job(
    account: str = CLAIMS_ACCOUNT, grace_period_days: int = 90
) -> StreamJob:
    """Build a job that aggregates ledger lines by filing day.

    A line is late if it is filed more than ``grace_period_days`` after the end of its quarter.
    """

    def aggregate_by_day(ledger: DataFrame) -> DataFrame:
        is_claim = col("descricao") == account
        filed_lines = ledger.where(col("filed_at").isNotNull()).withColumns(
            {
                "filing_day": col("filed_at").cast("date"),
                **{c: when(is_claim, col(c)) for c in BALANCE_COLUMNS},
            }
        )
        return (
            claims.with_period(claims.with_amounts(filed_lines))
            .groupBy("filing_day")
            .agg(
                count("*").alias("n_lines"),
                count_if(
                    datediff("filing_day", quarter_end()) > grace_period_days
                ).alias("n_late"),
                count_if(is_claim).alias("n_claims"),
                count_if(is_claim & col("ValorDespesas").isNull()).alias(
                    "n_null_amount"
                ),
                money_sum("ValorDespesas").alias("claims_total"),
            )
        )

    return StreamJob(
        "ledger_lines",
        aggregate_by_day,
        make_table_sink(DAILY_INTAKE),
        (*ARCHIVE_KEY, "descricao", *BALANCE_COLUMNS, "filed_at"),
    )


def build_deduplication_job() -> StreamJob:
    """Build a job that appends each distinct line once, no matter how late its duplicates arrive.

    The state store holds a 128-bit digest per line instead of the full row. ``dropDuplicates`` alone would shuffle
    all duplicates of a line to one task, so each Arrow batch is deduplicated locally first.
    """

    @pandas_udf("boolean")
    def is_first_in_batch(digests: pd.Series) -> pd.Series:
        return ~digests.duplicated()

    def deduplicate(lines: DataFrame) -> DataFrame:
        # JSON preserves field boundaries and distinguishes nulls from empty strings.
        hashed = lines.withColumn(
            "digest", expr("substr(unhex(sha2(to_json(struct(*)), 256)), 1, 16)")
        )
        return hashed.where(
            is_first_in_batch.asNondeterministic()("digest")
        ).dropDuplicates(["digest"])

    return StreamJob(
        "ledger_lines",
        deduplicate,
        make_table_sink(DISTINCT_LINES),
        (*DATED_CLAIM_COLUMNS, "cd_conta"),
    )
