"""Point-in-time borrower features from the typed customer feeds.

Every loan has its own cutoff date, which prevents leakage from the customer's later loans and snapshots.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.dates import EXTRACT_DATE
from riskloom.lake.ledger import PREDICTION_MOB, SNAPSHOT_KEY
from riskloom.operators.casting import filter_valid_dates
from riskloom.operators.temporal import as_of_join, history_join, sum_before_cutoff


def with_click_history(
    loans_df: DataFrame,
    clicks_df: DataFrame,
    feature_col: str = "fe_10",
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Add the click count and the mean and sample standard deviation of ``feature_col`` before the loan start date.

    The feature is an integer, so its sums are exact and the variance avoids catastrophic cancellation.
    """
    sum_exprs = {
        "_rows": "1",
        "_count": f"int({feature_col} IS NOT NULL)",
        "_sum": feature_col,
        "_squares": f"cast(bigint({feature_col}) * {feature_col} AS decimal(19, 0))",
    }
    sums_df = sum_before_cutoff(
        loans_df,
        "customer_id",
        "loan_start_date",
        filter_valid_dates(clicks_df, as_of),
        sum_exprs,
    )
    count, total = F.col("_count"), F.col("_sum")
    variance_numerator = (
        count * F.col("_squares") - total.cast("decimal(19,0)") * total
    ).cast("double")
    return sums_df.select(
        *loans_df.columns,
        F.zeroifnull("_rows").alias("history_rows"),
        F.try_divide(total, count).alias(f"{feature_col}_mean"),
        F.when(count > 1, F.sqrt(variance_numerator / count / (count - 1))).alias(
            f"{feature_col}_std"
        ),
    )


def with_financials_at_prediction(
    loans_df: DataFrame, financials_df: DataFrame, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Add income, salary and debt as of the prediction date, along with their staleness in days."""
    financial_cols = ("annual_income", "monthly_inhand_salary", "outstanding_debt")
    spine_df = loans_df.withColumn(
        "prediction_date", F.add_months("loan_start_date", PREDICTION_MOB)
    )
    history_df = filter_valid_dates(financials_df, as_of).select(
        "customer_id", "snapshot_date", *financial_cols
    )
    return as_of_join(
        spine_df, "customer_id", "prediction_date", {"financials": history_df}
    ).select(
        *spine_df.columns,
        F.col("financials.snapshot_date").alias("financials_date"),
        F.datediff("prediction_date", "financials.snapshot_date").alias(
            "staleness_days"
        ),
        *(f"financials.{name}" for name in financial_cols),
    )


def with_attribute_history(
    applications_df: DataFrame, attributes_df: DataFrame, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return one row per application and attribute snapshot available at application time, excluding name and SSN."""
    history_df = filter_valid_dates(attributes_df, as_of).select(
        "customer_id", "snapshot_date", "age", "occupation"
    )
    joined_df = history_join(
        applications_df.select(*SNAPSHOT_KEY),
        "customer_id",
        "snapshot_date",
        history_df,
        "attributes_date",
    )
    return joined_df.select(*SNAPSHOT_KEY, "attributes_date", "age", "occupation")
