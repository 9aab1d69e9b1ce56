"""Reports on stored model versions: model selection, feature importance and deployment readiness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.metrics import null_to_false, round_metric
from riskloom.models.linear import newest_versions
from riskloom.operators.frames import alias_columns, stack

# Pre-deployment thresholds: the minimum out-of-time AUC, its maximum absolute difference from the test
# AUC, and the train-minus-validation AUC gap at or above which a version counts as overfitted.
MIN_OOT_AUC = 0.80
MAX_OOT_GAP = 0.03
OVERFIT_GAP = 0.05


def select_best_per_run(
    versions: DataFrame, min_validation_samples: int = 100
) -> DataFrame:
    """Select each training run's best candidate by test AUC, and by validation AUC with accuracy as tiebreaker."""
    eligible_val_auc = F.when(
        F.col("val_samples") >= min_validation_samples, F.col("val_roc_auc")
    )
    criteria = stack(
        [
            {
                "criterion": "test",
                "winning_auc": F.col("test_roc_auc"),
                "tie_break": 0.0,
            },
            {
                "criterion": "validation",
                "winning_auc": eligible_val_auc,
                "tie_break": F.col("val_accuracy"),
            },
        ]
    )
    sort_key = F.struct(
        -F.col("winning_auc"), -F.col("tie_break"), "model_id", "version_id"
    )
    return (
        versions.select("snapshot_date", "version_id", "model_id", criteria)
        .dropna(subset="winning_auc")
        .groupBy("snapshot_date", "criterion")
        .agg(
            F.min_by(F.struct("version_id", "model_id", "winning_auc"), sort_key).alias(
                "winner"
            ),
            F.count("*").alias("candidate_count"),
        )
        .select("snapshot_date", "criterion", "winner.*", "candidate_count")
    )


def get_top_features(
    versions: DataFrame, weights: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` features by absolute weight for each model's latest version."""
    rank_window = Window.partitionBy("model_id").orderBy(
        F.abs("weight").desc(), "feature_name"
    )
    return (
        weights.join(
            newest_versions(versions).select("model_id", "version_id"), "version_id"
        )
        .select(
            "model_id",
            F.row_number().over(rank_window).alias("feature_rank"),
            "version_id",
            "feature_name",
            "weight",
        )
        .filter(F.col("feature_rank") <= top_n)
    )


def compute_out_of_time_trend(versions: DataFrame) -> DataFrame:
    """Return each non-null out-of-time AUC with its drop from validation, period-over-period change and trend."""
    auc = F.col("oot_auc")
    periods = F.posexplode("oot_period_aucs").alias("place", "oot_auc")
    period_window = Window.partitionBy("model_id", "version_id").orderBy("place")
    full_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drop = round_metric(F.col("val_roc_auc") - auc)
    delta = round_metric(auc - F.lag(auc).over(period_window))
    net_delta = round_metric(
        F.last(auc).over(full_window) - F.first(auc).over(full_window)
    )
    trend_cols = {
        "degradation": drop,
        "degradation_level": F.when(drop > 0.05, "significant")
        .when(drop > 0.02, "moderate")
        .otherwise("stable"),
        "auc_step": delta,
        "step_direction": F.when(delta > 0.01, "up")
        .when(delta < -0.01, "down")
        .when(delta.isNotNull(), "flat"),
        "overall_trend": F.when(net_delta < -0.05, "degrading")
        .when(net_delta > 0.02, "improving")
        .otherwise("stable"),
    }
    return (
        versions.select("version_id", "model_id", "val_roc_auc", periods)
        .dropna(subset="oot_auc")
        .select(
            "version_id",
            (F.col("place") + 1).alias("oot_period"),
            "model_id",
            auc,
            *alias_columns(trend_cols)
        )
    )


def run_deployment_checks(versions: DataFrame) -> DataFrame:
    """Check each version for out-of-time performance, stability and overfitting. Null metrics fail their check."""
    checks = {
        "oot_ok": null_to_false(F.col("oot_roc_auc") >= MIN_OOT_AUC),
        "stable_ok": null_to_false(
            round_metric(F.abs(F.col("oot_roc_auc") - F.col("test_roc_auc")))
            <= MAX_OOT_GAP
        ),
        "overfit_ok": null_to_false(
            round_metric(F.col("train_roc_auc") - F.col("val_roc_auc")) < OVERFIT_GAP
        ),
    }
    deployable = F.col("oot_ok") & F.col("stable_ok") & F.col("overfit_ok")
    return versions.select("version_id", "model_id", *alias_columns(checks)).withColumn(
        "deployable", deployable
    )
