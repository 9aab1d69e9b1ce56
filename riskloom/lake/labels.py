"""Loan default labels, based on arrears within an instalment window or days past due at a given month on book."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.dates import EXTRACT_DATE
from riskloom.functions.metrics import null_to_false
from riskloom.functions.periods import truncate_to_month
from riskloom.lake.layout import Lake
from riskloom.lake.ledger import (
    LOAN_KEY,
    PREDICTION_MOB,
    SNAPSHOT_KEY,
    get_distinct_loans,
)
from riskloom.operators.casting import filter_valid_dates
from riskloom.operators.frames import alias_columns, stack
from riskloom.operators.joins import splittable_join
from riskloom.schemas import LOANS


@dataclass(frozen=True)
class OverdueWindow:
    """Defines default as an overdue amount above ``limit`` at any instalment from ``first`` to ``last``."""

    first: int = PREDICTION_MOB
    last: int = 6
    limit: float = 0.0

    @property
    def name(self) -> str:
        return f"overdue_{self.first}_to_{self.last}"

    @property
    def breached(self) -> Column:
        in_window = F.col("installment_num").between(self.first, self.last)
        return in_window & (F.col("overdue_amt") > self.limit)


@dataclass(frozen=True)
class PastDueDefinition:
    """Defines default as at least ``dpd`` days past due at ``mob`` months on book."""

    dpd: int = 30
    mob: int = 6

    @property
    def name(self) -> str:
        return f"{self.dpd}dpd_{self.mob}mob"

    @property
    def observed(self) -> Column:
        return F.col("mob") == self.mob

    @property
    def breached(self) -> Column:
        return F.col("dpd") >= self.dpd


def build_overdue_labels(
    ledger: DataFrame,
    window: OverdueWindow = OverdueWindow(),
    as_of: date = EXTRACT_DATE,
    extra_aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Label every loan in the typed ledger. Immature loans with no default yet get label 0 and ``is_mature`` false.

    ``extra_aggregates`` maps output names to additional per-loan aggregates, computed in the same shuffle.
    """
    extra_aggregates = extra_aggregates or {}
    outcomes = ledger.groupBy("loan_id").agg(
        F.max(window.breached).alias("defaulted"),
        F.max("installment_num").alias("last_installment"),
        *alias_columns(extra_aggregates),
    )
    return splittable_join(
        get_distinct_loans(ledger, as_of), outcomes, ["loan_id"]
    ).select(
        *LOAN_KEY,
        F.add_months("loan_start_date", window.first).alias("prediction_date"),
        F.add_months("loan_start_date", window.last).alias("observation_date"),
        null_to_false(F.col("defaulted")).cast("int").alias("label"),
        null_to_false(F.col("last_installment") >= window.last).alias("is_mature"),
        *extra_aggregates,
    )


def _max_dpd_per_loan(
    silver_loans: DataFrame, definition: PastDueDefinition
) -> DataFrame:
    """Return the maximum days past due per loan and snapshot at the observation month, as the ledger may have duplicates."""
    observed_df = silver_loans.filter(
        definition.observed & F.col("loan_id").isNotNull()
    )
    return observed_df.groupBy(*SNAPSHOT_KEY).agg(F.max("dpd").alias("dpd"))


def build_past_due_labels(
    silver_loans: DataFrame, definition: PastDueDefinition = PastDueDefinition()
) -> DataFrame:
    """Label loans that have reached the observation month, using that month's snapshot date as the label date."""
    return _max_dpd_per_loan(silver_loans, definition).select(
        *SNAPSHOT_KEY,
        definition.breached.cast("int").alias("label"),
        F.lit(definition.name).alias("label_def"),
    )


def run_label_store(
    lake: Lake, *snapshot_dates: date, dpd: int = 30, mob: int = 6
) -> None:
    """Rebuild the label store snapshots for the given dates from the silver ledger."""
    loans = lake.silver(LOANS).read(snapshot_dates)
    lake.label_store.replace(
        build_past_due_labels(loans, PastDueDefinition(dpd, mob)), snapshot_dates
    )


def default_rates_by_vintage(
    silver_loans: DataFrame,
    definition: PastDueDefinition = PastDueDefinition(),
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Return the number of matured loans and their default rate for each origination month."""
    defaulted = F.col("defaulted")
    return (
        filter_valid_dates(
            silver_loans.filter(F.col("loan_id").isNotNull()), as_of, "loan_start_date"
        )
        .groupBy(*LOAN_KEY)
        .agg(F.max(F.when(definition.observed, definition.breached)).alias("defaulted"))
        .groupBy(truncate_to_month("loan_start_date").alias("origination_month"))
        .agg(
            F.count("*").alias("loan_count"),
            F.count(defaulted).alias("matured_count"),
            F.count_if(defaulted).alias("default_count"),
        )
        .withColumn("default_rate", F.try_divide("default_count", "matured_count"))
    )


def compare_label_definitions(
    ledger: DataFrame,
    silver_loans: DataFrame,
    current: PastDueDefinition = PastDueDefinition(),
    alternative_dpd: int = 60,
    window: OverdueWindow = OverdueWindow(),
) -> DataFrame:
    """Count the labels per month that would change under an ``alternative_dpd`` threshold or under ``window``."""
    alternative = PastDueDefinition(alternative_dpd, current.mob)
    in_arrears = (
        ledger.filter(window.breached)
        .select("loan_id")
        .distinct()
        .withColumn("in_arrears", F.lit(True))
    )
    alternatives = {
        alternative.name: alternative.breached,
        window.name: null_to_false(F.col("in_arrears")),
    }
    current_label = F.col("now")
    alternative_label = F.col("then")
    return (
        splittable_join(
            _max_dpd_per_loan(silver_loans, current), in_arrears, ["loan_id"], "left"
        )
        .select(
            truncate_to_month("snapshot_date").alias("snapshot_month"),
            current.breached.alias("now"),
            stack(
                {"alternative": name, "then": defaulted}
                for name, defaulted in alternatives.items()
            ),
        )
        .groupBy("alternative", "snapshot_month")
        .agg(
            F.count("*").alias("label_count"),
            F.count_if(current_label).alias("current_defaults"),
            F.count_if(alternative_label).alias("alternative_defaults"),
            F.count_if(alternative_label & ~current_label).alias("newly_default"),
            F.count_if(current_label & ~alternative_label).alias("newly_clear"),
        )
    )
