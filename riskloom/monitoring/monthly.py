"""The monthly monitoring job: evaluate predictions from six months earlier against newly matured labels."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.dates import add_months
from riskloom.functions.periods import truncate_to_month
from riskloom.lake.layout import Lake
from riskloom.models.inference import get_prediction_store
from riskloom.monitoring.history import KEY, MetricsHistory
from riskloom.monitoring.outcomes import MATURITY_MONTHS, join_matured_labels
from riskloom.monitoring.performance import METRICS
from riskloom.monitoring.scores import summarize
from riskloom.operators.classification import (
    CONFUSION_CELLS,
    compute_classification_metrics,
)
from riskloom.operators.frames import collect_bounded, pin
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize

log = logging.getLogger(__name__)

_SCORE_STATISTICS = (
    "mean_proba",
    "median_proba",
    "std_proba",
    "min_proba",
    "max_proba",
)
MEASURES = ("total_samples", *CONFUSION_CELLS, *METRICS, *_SCORE_STATISTICS)


@dataclass(frozen=True)
class MonitoringRun:
    """The metrics that were recorded, and the model-months whose predictions matched no label."""

    metrics: DataFrame
    unmatched: DataFrame


def compute_metrics(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute classification metrics, score statistics and snapshot lineage per model and month."""
    pairs = materialize(
        join_matured_labels(labels, predictions).drop(
            "loan_id", "customer_id", "inference_timestamp"
        )
    )
    lineage = (
        F.max("model_type").alias("model_type"),
        F.sort_array(F.collect_set("inference_date")).alias("prediction_snapshots"),
        F.sort_array(F.collect_set("snapshot_date")).alias("label_snapshots"),
        F.current_timestamp().alias("monitored_at"),
    )
    return compute_classification_metrics(pairs, KEY).join(
        summarize(pairs, KEY, *lineage).drop("prediction_count"), list(KEY)
    )


def monitor_months(
    labels: DataFrame,
    predictions: DataFrame,
    history: MetricsHistory,
    snapshot_dates: Sequence[date] | None = None,
) -> MonitoringRun:
    """Record metrics for labels that matured in the months of ``snapshot_dates`` (all months by default).

    A month in which none of a model's predictions mature is skipped for that model, and any existing record is deleted.
    """
    maturity_month = F.add_months(truncate_to_month("inference_date"), MATURITY_MONTHS)
    model_months = predictions.select(
        "model_id", maturity_month.alias("snapshot_month")
    ).distinct()
    if snapshot_dates is None:
        months = history.json.months()
        model_months = model_months.filter(
            F.col("snapshot_month") <= labels.select(F.max("snapshot_date")).scalar()
        )
    else:
        months = [snapshot_date.replace(day=1) for snapshot_date in snapshot_dates]
        model_months = model_months.filter(F.col("snapshot_month").isin(months))
        labels = labels.filter(truncate_to_month("snapshot_date").isin(months))
        predictions = predictions.filter(maturity_month.isin(months))

    metrics, expected_keys = run_concurrently(
        history.spark,
        [lambda: pin(compute_metrics(labels, predictions)), lambda: pin(model_months)],
    )
    history.record(metrics, months)
    unmatched = expected_keys.join(metrics, list(KEY), "left_anti")
    for model_id, month in collect_bounded(unmatched, "model months"):
        log.warning(
            "no label of %s matches the predictions that %s made for it",
            month,
            model_id,
        )
    return MonitoringRun(metrics, unmatched)


def run_monthly_monitoring(lake: Lake, *snapshot_dates: date) -> MonitoringRun | None:
    """Run monitoring for the months of ``snapshot_dates``. Return ``None`` if the lake has no predictions table."""
    prediction_store = get_prediction_store(lake)
    if not prediction_store.table.exists():
        log.info("no monitoring until there are predictions in %s", lake.root)
        return None
    start_month = min(snapshot_dates).replace(day=1)
    labels = lake.label_store.read(since=start_month)
    predictions = prediction_store.read(since=add_months(start_month, -MATURITY_MONTHS))
    return monitor_months(
        labels, predictions, MetricsHistory.of_lake(lake), snapshot_dates
    )
