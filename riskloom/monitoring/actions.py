"""Grade metrics against configured thresholds and training baselines, and determine the required action."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import MetricThresholds, Thresholds
from riskloom.errors import MissingInputError
from riskloom.functions.metrics import relative_drop, round_metric
from riskloom.models.linear import newest_versions
from riskloom.monitoring.history import KEY, MetricsHistory
from riskloom.operators.frames import pin, stack

# Maps the status of a deciding metric to an action, in descending order of severity.
ACTIONS = {"CRITICAL": "retrain", "WARNING": "active_monitoring"}
NO_ACTION = "monitor"


def _with_baselines(
    metrics: DataFrame, versions: DataFrame, thresholds: Thresholds
) -> DataFrame:
    baseline_columns = sorted(
        {config.baseline for config in thresholds.metrics.values() if config.baseline}
    )
    return metrics.join(
        newest_versions(versions).select("model_id", *baseline_columns),
        "model_id",
        "left",
    )


def _grade_metric(name: str, config: MetricThresholds) -> dict[str, Column]:
    baseline = F.col(config.baseline) if config.baseline else F.lit(None).cast("double")
    degradation = relative_drop(baseline, F.col(name))
    value = round_metric(name)
    status = (
        F.when(value.isNull(), "UNKNOWN")
        .when(value < F.lit(config.critical), "CRITICAL")
        .when(
            (value < config.warning)
            | (round_metric(degradation) > F.lit(config.max_drop)),
            "WARNING",
        )
        .otherwise("OK")
    )
    return {
        "metric": F.lit(name),
        "priority": F.lit(config.priority),
        "metric_value": F.col(name),
        "baseline_value": baseline,
        "degradation": degradation,
        "status": status,
    }


def grade_metrics(
    metrics: DataFrame, period_column: str, versions: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the status and relative drop from the latest version's baseline per model, period and metric."""
    grades = stack(
        _grade_metric(name, config) for name, config in thresholds.metrics.items()
    )
    return _with_baselines(metrics, versions, thresholds).select(
        "model_id", period_column, grades
    )


def decide_actions(
    metrics: DataFrame, versions: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Add the required ``action``, the ``alerts`` that triggered it, and a ``metric_summary`` to each row."""
    grades = {
        name: _grade_metric(name, config) for name, config in thresholds.metrics.items()
    }
    summary = F.map_from_arrays(
        F.lit(list(grades)),
        F.array(
            *(
                F.struct(
                    grade["metric_value"].alias("value"),
                    grade["status"].alias("status"),
                    grade["priority"].alias("priority"),
                )
                for grade in grades.values()
            )
        ),
    )
    deciding_metrics = [
        name
        for name, config in thresholds.metrics.items()
        if config.priority in thresholds.deciding_priorities
    ]

    def build_decision(status: str, action: str) -> Column:
        alerts = F.filter(
            F.lit(deciding_metrics),
            lambda name: F.col("metric_summary")[name]["status"] == status,
        )
        return F.when(
            F.size(alerts) > 0,
            F.struct(F.lit(action).alias("action"), alerts.alias("alerts")),
        )

    default_decision = F.struct(
        F.lit(NO_ACTION).alias("action"),
        F.array().cast("array<string>").alias("alerts"),
    )
    return (
        _with_baselines(metrics, versions, thresholds)
        .withColumn("metric_summary", summary)
        .withColumn(
            "verdict",
            F.coalesce(
                *(build_decision(*rule) for rule in ACTIONS.items()), default_decision
            ),
        )
        .select(*metrics.columns, "verdict.*", "metric_summary")
    )


def record_actions(
    history: MetricsHistory,
    versions: DataFrame,
    thresholds: Thresholds,
    model_id: str | None = None,
) -> DataFrame:
    """Determine actions from the latest stored metrics of one or all models, and write the decisions as JSON."""
    stored_metrics = history.read()
    if model_id is not None:
        stored_metrics = stored_metrics.filter(F.col("model_id") == model_id)
    recency_rank = F.row_number().over(
        Window.partitionBy("model_id").orderBy(F.desc("snapshot_month"))
    )
    latest = stored_metrics.withColumn("age", recency_rank).filter(F.col("age") == 1)
    metrics = latest.select(
        *KEY,
        "total_samples",
        *thresholds.metrics,
        F.col("source_file").alias("metrics_file"),
    )
    decisions = pin(
        decide_actions(metrics, versions, thresholds).withColumn(
            "evaluated_at", F.current_timestamp()
        )
    )
    if decisions.isEmpty():
        raise MissingInputError(
            f"no metrics of {model_id} are stored in {history.folder}"
        )
    history.decisions.replace(decisions)
    return decisions
