"""The daily monitoring job: record each model's performance and drift, then decide on retraining."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.dates import LIVE_SINCE
from riskloom.errors import MissingInputError
from riskloom.functions.metrics import (
    PSI_CRITICAL,
    drift_status,
    concat_true_condition_names,
    round_metric,
)
from riskloom.monitoring.outcomes import with_outcomes
from riskloom.monitoring.performance import METRICS, MONTHLY_TABLE, monthly_metrics
from riskloom.operators.classification import SCORE, compute_classification_metrics
from riskloom.operators.stability import compute_psi
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table_with_schema, replace_table

RECORD_TABLE = "model_monitoring"


@dataclass(frozen=True)
class GateThresholds:
    min_roc_auc: float = 0.70
    min_precision: float = 0.60
    min_recall: float = 0.50
    critical_psi: float = PSI_CRITICAL


def require_predictions(spark: SparkSession, predictions_dir: str) -> None:
    if read_table_with_schema(spark, predictions_dir, "model_predictions").isEmpty():
        raise MissingInputError(
            f"there are no predictions to monitor in {predictions_dir}"
        )


def read_labelled_predictions(
    spark: SparkSession, predictions_dir: str, label_dir: str | None = None
) -> DataFrame:
    """Join predictions to their labels and materialize the result for reuse across reports.

    Labels are read from ``label_dir``, which defaults to ``predictions_dir``.
    """
    pairs = with_outcomes(
        read_table_with_schema(spark, predictions_dir, "model_predictions"),
        read_table_with_schema(spark, label_dir or predictions_dir, "labelled_loans"),
    )
    return materialize(
        pairs.select(
            "model_id",
            "inference_date",
            "inference_month",
            SCORE,
            "prediction_label",
            "label",
        )
    )


def build_monitoring_record(
    pairs: DataFrame, live_since: date = LIVE_SINCE
) -> DataFrame:
    """Return one nested row per model with overall metrics, confusion matrix (actual by predicted) and score drift."""
    is_live = F.col("live")
    cohorts = pairs.withColumn("live", F.col("inference_date") >= live_since)
    drift = compute_psi(cohorts, ["model_id"], "live", SCORE, baseline=~is_live).filter(
        is_live
    )
    return (
        compute_classification_metrics(pairs, ["model_id"])
        .join(drift.select("model_id", "psi"), "model_id", "left")
        .select(
            "model_id",
            F.current_timestamp().alias("monitored_at"),
            "total_samples",
            F.struct(*METRICS).alias("overall_metrics"),
            F.array(
                F.array("true_negatives", "false_positives"),
                F.array("false_negatives", "true_positives"),
            ).alias("confusion_matrix"),
            "psi",
            drift_status(round_metric("psi")).alias("drift_status"),
        )
    )


def decide_retraining(
    record: DataFrame, thresholds: GateThresholds = GateThresholds()
) -> DataFrame:
    """Flag the models that need retraining and list the reasons. Null metrics never count as a breach."""
    breaches = {
        "roc_auc": round_metric("roc_auc") < thresholds.min_roc_auc,
        "precision": round_metric("precision") < thresholds.min_precision,
        "recall": round_metric("recall") < thresholds.min_recall,
        "psi": round_metric("psi") >= thresholds.critical_psi,
    }
    return (
        record.select(
            "model_id", "total_samples", "overall_metrics.*", "psi", "drift_status"
        )
        .withColumn("reasons", concat_true_condition_names(breaches))
        .withColumn("retrain", F.col("reasons") != "")
    )


def monitor(
    pairs: DataFrame,
    output_dir: str,
    live_since: date = LIVE_SINCE,
    thresholds: GateThresholds = GateThresholds(),
) -> DataFrame:
    """Write the monitoring record and monthly performance table, then decide on retraining from the stored record."""
    record, _ = run_concurrently(
        pairs.sparkSession,
        [
            lambda: replace_table(
                build_monitoring_record(pairs, live_since), output_dir, RECORD_TABLE
            ),
            lambda: replace_table(monthly_metrics(pairs), output_dir, MONTHLY_TABLE),
        ],
    )
    return decide_retraining(record, thresholds)


def run_daily_monitoring(
    spark: SparkSession,
    predictions_dir: str,
    output_dir: str,
    live_since: date = LIVE_SINCE,
    thresholds: GateThresholds = GateThresholds(),
    label_dir: str | None = None,
) -> DataFrame:
    """Monitor the ``model_predictions`` table in ``predictions_dir`` and return the retraining decisions.

    ``labelled_loans`` is read from ``label_dir``, which defaults to ``predictions_dir``.
    """
    require_predictions(spark, predictions_dir)
    return monitor(
        read_labelled_predictions(spark, predictions_dir, label_dir),
        output_dir,
        live_since,
        thresholds,
    )
