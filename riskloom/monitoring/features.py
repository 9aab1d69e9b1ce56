"""Monitor model input features for distribution drift and missing values."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.periods import truncate_to_month, format_period
from riskloom.operators.frames import unpivot_numeric, stack
from riskloom.operators.stability import compute_psi

MAX_NULL_RATE = 0.10


def compute_monthly_drift(
    loans: DataFrame, features: Sequence[str], live_since: date
) -> DataFrame:
    """Compute each feature's monthly PSI from ``live_since`` onward, using earlier loans as the baseline."""
    prediction_date = F.col("prediction_date")
    month = F.col("prediction_month")
    dated_loans = loans.filter(prediction_date.isNotNull()).withColumn(
        "prediction_month",
        F.when(prediction_date >= live_since, truncate_to_month(prediction_date)),
    )
    feature_values = unpivot_numeric(dated_loans, features, keep=["prediction_month"])
    return (
        compute_psi(
            feature_values,
            ["name"],
            "prediction_month",
            "value",
            baseline=month.isNull(),
        )
        .filter(month.isNotNull())
        .select(
            F.col("name").alias("feature_name"),
            month,
            "value_count",
            "psi",
            "drift_status",
        )
    )


def compute_null_rates(
    loans: DataFrame, features: Sequence[str], max_null_rate: float = MAX_NULL_RATE
) -> DataFrame:
    """Compute each feature's null rate per month, for undated loans, and overall (period ``all``)."""
    monthly_counts = loans.groupBy(
        truncate_to_month("prediction_date").alias("month")
    ).agg(
        stack(
            {
                "feature_name": name,
                "loans": F.count("*"),
                "nulls": F.count("*") - F.count(name),
            }
            for name in features
        )
    )
    return (
        monthly_counts.withColumn(
            "period", F.explode(F.array(format_period(F.col("month")), F.lit("all")))
        )
        .groupBy("feature_name", "period")
        .agg(F.sum("loans").alias("loan_count"), F.sum("nulls").alias("null_count"))
        .withColumn("null_rate", F.col("null_count") / F.col("loan_count"))
        .withColumn("over_limit", F.col("null_rate") > max_null_rate)
    )
