"""Loans, applications and repayments derived from the typed ledger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.dates import EXTRACT_DATE
from riskloom.functions.periods import truncate_to_month
from riskloom.functions.validity import is_customer_id, is_valid_date
from riskloom.operators.casting import apply_schema, filter_valid_dates
from riskloom.schemas import LOANS
from riskloom.sources.snapshots import SnapshotTable

LOAN_KEY = ("loan_id", "customer_id", "loan_start_date")
SNAPSHOT_KEY = ("loan_id", "customer_id", "snapshot_date")

# An active loan is scored once its third instalment is recorded.
PREDICTION_MOB = 3

_HAS_VALID_IDS = f"loan_id IS NOT NULL AND {is_customer_id('customer_id')}"


def get_distinct_loans(ledger: DataFrame, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Return one row per loan, customer and valid start date."""
    loans = (
        filter_valid_dates(ledger.filter(_HAS_VALID_IDS), as_of, "loan_start_date")
        .groupBy(*LOAN_KEY)
        .count()
    )
    # Lookups read the loans twice: for the cutoff dates and to join back. Spark would optimize a plain distinct
    # into each branch and scan the ledger twice; this always-true filter lets both branches reuse one shuffle.
    return loans.filter(F.col("count") > 0).drop("count")


def filter_origination_rows(ledger: DataFrame) -> DataFrame:
    """Select the origination rows (instalment 0), the small subset of the ledger that :func:`get_applications` reads."""
    originations = ledger.filter(f"installment_num = 0 AND {_HAS_VALID_IDS}")
    return originations.select(*SNAPSHOT_KEY, "installment_num", "loan_amt", "tenure")


def get_applications(ledger: DataFrame, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Return one row per loan, customer and valid snapshot date at month 0, with the requested amount and tenure."""
    return (
        filter_valid_dates(filter_origination_rows(ledger), as_of)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("loan_amt").alias("loan_amt"), F.max("tenure").alias("tenure"))
    )


def aggregate_repayments_before(
    ledger: DataFrame, mob: int = PREDICTION_MOB
) -> DataFrame:
    """Sum each loan's due, paid and overdue amounts before month ``mob``.

    A loan with nothing due is treated as up to date and gets a payment ratio of 1.
    """
    paid = F.col("total_paid")
    due = F.col("total_due")
    return (
        ledger.filter(
            F.col("installment_num").isin(*range(mob)) & F.expr(_HAS_VALID_IDS)
        )
        .groupBy("loan_id", "customer_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("paid_amt").alias("total_paid"),
            F.sum("due_amt").alias("total_due"),
            F.sum("overdue_amt").alias("total_overdue"),
        )
        .withColumn("payment_ratio", F.when(due > 0, paid / due).otherwise(1.0))
    )


class MonthlyLedger:
    """Valid ledger rows partitioned by calendar month, so late-arriving data only requires reloading the affected months."""

    def __init__(self, spark: SparkSession, path: str, as_of: date = EXTRACT_DATE):
        self.table = SnapshotTable(spark, path, monthly=True)
        self.as_of = as_of

    def load(self, raw_df: DataFrame, months: Sequence[date] | None = None) -> None:
        """Overwrite the given months (default: every month in the feed) with the feed's valid rows."""
        is_valid = f"{is_customer_id('customer_id')} AND {is_valid_date('snapshot_date', self.as_of)}"
        self.table.replace(
            apply_schema(raw_df, LOANS, filtered_on="snapshot_date").filter(is_valid),
            months,
        )

    def summary(self) -> DataFrame:
        """Count rows, distinct loans and overdue rows for each stored month."""
        return (
            self.table.read()
            .groupBy(truncate_to_month("snapshot_date").alias("snapshot_month"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("loan_id").alias("loan_count"),
                F.count_if(F.col("overdue_amt") > 0).alias("overdue_rows"),
            )
        )
