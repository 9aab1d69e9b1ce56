"""Monitoring and governance reports over a directory of input tables. Outputs are written to scratch folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import Thresholds, TrainingConfig
from riskloom.dates import EXTRACT_DATE, LIVE_SINCE
from riskloom.lake.direct import build_current_labels
from riskloom.models.deployment import DeploymentManager
from riskloom.models.linear import load_linear_versions
from riskloom.monitoring import (
    actions,
    dashboard,
    features,
    gate,
    history,
    monthly,
    outcomes,
    performance,
    policy,
    rivals,
    scores,
    versions,
)
from riskloom.operators import classification
from riskloom.operators.frames import collect_bounded
from riskloom.operators.latest import get_max_row_per_key
from riskloom.plans.daily import DailyRun
from riskloom.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES
from riskloom.sources.scratch import materialize, make_scratch_folder
from riskloom.sources.tables import read_table_with_schema, replace_table


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_with_schema(spark, data_dir, "model_predictions")


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_with_schema(spark, data_dir, "labelled_loans")


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_with_schema(spark, data_dir, "model_versions")


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *loan_columns: str
) -> DataFrame:
    return outcomes.with_outcomes(
        _read_predictions(spark, data_dir), _read_loans(spark, data_dir), *loan_columns
    )


def _compute_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.monthly_metrics(_read_labelled_predictions(spark, data_dir))


def _match_batches(spark: SparkSession, data_dir: str) -> outcomes.BatchMatchResult:
    labels = build_current_labels(spark, data_dir)
    predictions = _read_predictions(spark, data_dir)
    return outcomes.match_batches(
        labels, predictions, make_scratch_folder(spark, "matches")
    )


def _monitor_every_month(
    spark: SparkSession, data_dir: str
) -> tuple[history.MetricsHistory, DataFrame]:
    metrics_history = history.MetricsHistory(
        spark, make_scratch_folder(spark, "monitoring")
    )
    labels = materialize(build_current_labels(spark, data_dir))
    return (
        metrics_history,
        monthly.monitor_months(
            labels, _read_predictions(spark, data_dir), metrics_history
        ).metrics,
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count, predicted defaults and score distribution per model and month."""
    return scores.summarize(
        outcomes.with_inference_month(_read_predictions(spark, data_dir)),
        performance.MODEL_MONTH,
    )


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each model's monthly scores across five risk bands."""
    return scores.summarize_risk_bands(_read_predictions(spark, data_dir))


def score_psi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly score drift (PSI) against each model's first month."""
    return scores.compute_monthly_psi(_read_predictions(spark, data_dir))


def score_moment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which the mean or standard deviation of a model's scores drifted from its baseline."""
    return scores.compute_moment_drift(_read_predictions(spark, data_dir))


def shadow_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between models that score the same loans in parallel."""
    return rivals.compute_agreement(_read_predictions(spark, data_dir))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every champion/challenger pair on the loans both scored and recommend whether to switch."""
    return rivals.compare_champion_challenger(
        _read_predictions(spark, data_dir), _read_loans(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly drift of every numeric feature against the training period."""
    return features.compute_monthly_drift(
        _read_loans(spark, data_dir), NUMERIC_FEATURES, LIVE_SINCE
    )


def feature_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's null rate, overall and by month."""
    return features.compute_null_rates(
        _read_loans(spark, data_dir), (*NUMERIC_FEATURES, *CATEGORY_FEATURES)
    )


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of default rates, metrics and AUC per model and month."""
    return replace_table(
        _compute_monthly_metrics(spark, data_dir),
        make_scratch_folder(spark, "monitoring"),
        performance.MONTHLY_TABLE,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix as counts and percentages."""
    return performance.confusion_cells(_read_labelled_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision, recall and F1, per class and averaged."""
    report = classification.build_classification_report(
        _read_labelled_predictions(spark, data_dir), ["model_id"]
    )
    return report.drop("predicted_no_default", "predicted_default")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve."""
    return performance.compute_roc_points(_read_labelled_predictions(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision and recall at every threshold."""
    return performance.compute_precision_recall_points(
        _read_labelled_predictions(spark, data_dir)
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's score histogram, overall and by true class."""
    return performance.histograms(gate.read_labelled_predictions(spark, data_dir))


def group_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted default rate across age and occupation groups."""
    return performance.compute_disparity(
        _read_labelled_predictions(spark, data_dir, "age", "occupation")
    )


def daily_monitoring_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's performance and score drift, and whether it needs retraining."""
    return gate.run_daily_monitoring(
        spark, data_dir, make_scratch_folder(spark, "monitoring")
    )


def performance_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables and return each model's ROC curve sampled at 1% intervals."""
    return dashboard.run_dashboard(
        spark, data_dir, make_scratch_folder(spark, "report")
    )[dashboard.ROC_TABLE]


def daily_score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline (scoring, monitoring, dashboard, gate) twice; return its overall and monthly metrics."""
    output_dirs = make_scratch_folder(spark, "daily"), make_scratch_folder(
        spark, "report"
    )
    daily_run = DailyRun(spark, data_dir, data_dir, *output_dirs, EXTRACT_DATE)
    for _ in range(2):
        daily_run.run()
    return daily_run.figures()


def auc_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model's monthly AUC is stable."""
    return policy.check_auc_stability(_compute_monthly_metrics(spark, data_dir))


def health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's monthly health status: red, yellow or green."""
    return policy.grade_health(_compute_monthly_metrics(spark, data_dir))


def consecutive_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a model has breached thresholds for two consecutive months and needs a refresh."""
    return policy.detect_sustained_breaches(_compute_monthly_metrics(spark, data_dir))


def rollback_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's AUC drop from the training baseline, with a rollback recommendation."""
    return policy.recommend_rollback(
        _compute_monthly_metrics(spark, data_dir), _read_versions(spark, data_dir)
    )


def model_rollback_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy every linear model, roll back those flagged in their latest month, and return the published scores."""
    loans = _read_loans(spark, data_dir)
    manager = DeploymentManager(
        spark,
        make_scratch_folder(spark, "deployments"),
        load_linear_versions(spark, data_dir),
    )
    manager.deploy_newest(loans)
    latest = get_max_row_per_key(
        rollback_severity(spark, data_dir), ["model_id"], ["inference_month"]
    )
    degraded_models = collect_bounded(
        latest.filter("roll_back").select("model_id", "inference_month"), "models"
    )
    for _ in range(2):
        for model_id, month in degraded_models:
            if manager.fallback(model_id):
                manager.roll_back(
                    loans, model_id, month, f"its AUC fell in {month:%Y-%m}"
                )
    return manager.published().select(
        "model_id",
        "loan_id",
        "version_id",
        "prediction_proba",
        "prediction_label",
        "replaced_proba",
        "active_version_id",
    )


def threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every monthly metric against its thresholds and training baseline."""
    return actions.grade_metrics(
        _compute_monthly_metrics(spark, data_dir),
        "inference_month",
        _read_versions(spark, data_dir),
        Thresholds.load(),
    )


def loan_id_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origination cohorts covered by each prediction batch."""
    return outcomes.compute_cohort_coverage(_read_predictions(spark, data_dir))


def match_matured_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join matured labels to the predictions from their corresponding batch."""
    return _match_batches(spark, data_dir).matches


def unmatched_label_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label snapshots where a model cannot be evaluated because it has no batch or no matching rows."""
    return _match_batches(spark, data_dir).gaps


def monthly_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's newly matured labels with the predictions made six months earlier."""
    _, metrics = _monitor_every_month(spark, data_dir)
    return metrics.select(*history.KEY, *monthly.MEASURES)


def monitoring_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metric trends between its first and last month from the stored history."""
    metrics_history, _ = _monitor_every_month(spark, data_dir)
    return history.compute_metric_trends(metrics_history.read())


def monitoring_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend routine monitoring, closer monitoring or retraining based on each model's latest metrics."""
    metrics_history, _ = _monitor_every_month(spark, data_dir)
    return actions.record_actions(
        metrics_history, _read_versions(spark, data_dir), Thresholds.load()
    ).select(
        *history.KEY,
        "total_samples",
        "roc_auc",
        "accuracy",
        F.col("metric_summary.roc_auc.status").alias("auc_status"),
        F.col("metric_summary.accuracy.status").alias("accuracy_status"),
        "action",
        F.array_join("alerts", ",").alias("alerts"),
    )


def latest_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models for the latest monitored month, with a recommendation and alerts."""
    joined = outcomes.join_matured_labels(
        build_current_labels(spark, data_dir), _read_predictions(spark, data_dir)
    )
    joined = materialize(
        joined.select(*history.KEY, "label", "prediction_proba", "prediction_label")
    )
    latest = joined.filter(
        joined["snapshot_month"] == joined.selectExpr("max(snapshot_month)").scalar()
    )
    return history.compare_latest(
        classification.compute_classification_metrics(latest, history.KEY),
        Thresholds.load(),
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best stored candidate of each training run, by test AUC and by the validation rule."""
    return versions.select_best_per_run(
        _read_versions(spark, data_dir), TrainingConfig.load().min_validation_samples
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features of each model's latest version."""
    return versions.get_top_features(
        _read_versions(spark, data_dir),
        read_table_with_schema(spark, data_dir, "model_weights"),
    )


def oot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's AUC degradation from validation and its trend across out-of-time periods."""
    return versions.compute_out_of_time_trend(_read_versions(spark, data_dir))


def deployment_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-deployment checks on every stored version."""
    return versions.run_deployment_checks(_read_versions(spark, data_dir))
