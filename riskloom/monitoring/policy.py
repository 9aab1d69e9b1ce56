"""Governance rules over the monthly performance table, which has one row per model and month."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.metrics import null_to_false, relative_drop, round_metric
from riskloom.models.linear import newest_versions
from riskloom.monitoring.performance import MODEL_MONTH

# The minimum acceptable AUC, the maximum allowed gap between predicted and actual default rates,
# and the standard deviation of monthly AUC at or above which a model is considered unstable.
MIN_AUC = 0.70
MAX_RATE_GAP = 0.05
UNSTABLE_AUC_DEVIATION = 0.05

# Per-metric (red, green) thresholds: health is red below the first and can only be green above the second.
HEALTH_THRESHOLDS = {
    "roc_auc": (0.65, 0.70),
    "precision": (0.50, 0.60),
    "recall": (0.40, 0.50),
}

# Relative AUC drops that separate the severities low, medium, high and critical.
SEVERITY_THRESHOLDS = (0.05, 0.10, 0.15)


def check_auc_stability(monthly_metrics: DataFrame) -> DataFrame:
    """Check whether each model's monthly AUC is stable. Fewer than two months of AUC counts as unstable."""
    is_stable = round_metric("std_auc") < UNSTABLE_AUC_DEVIATION
    return (
        monthly_metrics.groupBy("model_id")
        .agg(
            F.count("roc_auc").alias("month_count"),
            F.avg("roc_auc").alias("mean_auc"),
            F.stddev_samp("roc_auc").alias("std_auc"),
        )
        .withColumn("stability", F.when(is_stable, "STABLE").otherwise("UNSTABLE"))
    )


def grade_health(monthly_metrics: DataFrame) -> DataFrame:
    """Assign a health status: red if any metric is red, green if all are green, and yellow otherwise."""
    any_red = reduce(
        or_, (round_metric(name) < red for name, (red, _) in HEALTH_THRESHOLDS.items())
    )
    all_green = reduce(
        and_,
        (round_metric(name) > green for name, (_, green) in HEALTH_THRESHOLDS.items()),
    )
    status = F.when(any_red, "red").when(all_green, "green").otherwise("yellow")
    return monthly_metrics.select(
        *MODEL_MONTH, *HEALTH_THRESHOLDS, status.alias("health")
    )


def detect_sustained_breaches(monthly_metrics: DataFrame, months: int = 2) -> DataFrame:
    """Flag a model for refresh after ``months`` consecutive calendar months of AUC breaches or of default rate breaches."""
    rate_gap = F.abs(F.col("predicted_default_rate") - F.col("actual_default_rate"))
    breaches = {
        "auc_breach": null_to_false(round_metric("roc_auc") < MIN_AUC),
        "rate_breach": null_to_false(round_metric(rate_gap) > MAX_RATE_GAP),
    }
    month_index = 12 * F.year("inference_month") + F.month("inference_month")
    rolling_window = (
        Window.partitionBy("model_id")
        .orderBy(month_index)
        .rangeBetween(1 - months, Window.currentRow)
    )
    triggers = {
        f"{metric}_trigger": F.count_if(f"{metric}_breach").over(rolling_window)
        == months
        for metric in ("auc", "rate")
    }
    return (
        monthly_metrics.withColumns(breaches)
        .select(*MODEL_MONTH, *breaches)
        .withColumns(triggers)
        .withColumn("refresh_due", F.col("auc_trigger") | F.col("rate_trigger"))
    )


def recommend_rollback(monthly_metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """Grade each month's AUC drop from the latest version's out-of-time AUC, and flag when to roll back."""
    baselines = newest_versions(versions).select(
        "model_id", F.col("oot_roc_auc").alias("baseline_auc")
    )
    medium, high, critical = SEVERITY_THRESHOLDS
    auc_drop = round_metric("auc_drop")
    severity = (
        F.when(auc_drop < medium, "low")
        .when(auc_drop < high, "medium")
        .when(auc_drop <= critical, "high")
        .when(auc_drop > critical, "critical")
    )
    return (
        monthly_metrics.select(*MODEL_MONTH, "roc_auc")
        .join(baselines, "model_id", "left")
        .withColumn("auc_drop", relative_drop(F.col("baseline_auc"), F.col("roc_auc")))
        .withColumns(
            {
                "severity": severity,
                "roll_back": null_to_false(
                    (auc_drop >= high) | (round_metric("roc_auc") < MIN_AUC)
                ),
            }
        )
    )
