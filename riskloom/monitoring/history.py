"""Storage and reporting for the history of monthly metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.config import Thresholds
from riskloom.errors import MissingInputError
from riskloom.functions.metrics import null_to_false, round_metric
from riskloom.lake.layout import Lake
from riskloom.operators.frames import pin, stack
from riskloom.session import map_concurrently
from riskloom.sources import files
from riskloom.sources.snapshots import SnapshotTable

KEY = ("model_id", "snapshot_month")
HEADLINE_METRICS = ("roc_auc", "accuracy", "f1_score")

METRICS_SCHEMA = """
    model_id string, snapshot_month date, model_type string, total_samples bigint,
    true_positives bigint, false_positives bigint, true_negatives bigint, false_negatives bigint,
    accuracy double, precision double, recall double, f1_score double, roc_auc double,
    predicted_defaults bigint, predicted_share double,
    mean_proba double, median_proba double, std_proba double, min_proba double, max_proba double,
    prediction_snapshots array<date>, label_snapshots array<date>, monitored_at timestamp"""

DECISION_SCHEMA = """
    model_id string, snapshot_month date, total_samples bigint, action string, alerts array<string>,
    metric_summary map<string, struct<value: double, status: string, priority: string>>,
    metrics_file string, evaluated_at timestamp"""


class ModelMonthTable:
    """A table partitioned by model and month. Records retain their key columns so each file is self-contained."""

    def __init__(self, spark: SparkSession, path: str, file_format: str, schema: str):
        full_schema = f"{schema}, model string, month date"
        self._table = SnapshotTable(
            spark,
            path,
            "month",
            split_by="model",
            file_format=file_format,
            declared_schema=full_schema,
        )

    def has_records(self) -> bool:
        return bool(files.list_children(self._table.spark, self._table.path))

    def replace(self, records: DataFrame, superseded: Sequence[date] = ()) -> None:
        output_df = records.withColumns(
            {"model": F.col("model_id"), "month": F.col("snapshot_month")}
        )
        self._table.replace(output_df, superseded=superseded)

    def months(self) -> list[date]:
        return self._table.dates()

    def read(self) -> DataFrame:
        """Read all records using the declared schema and add a ``source_file`` column."""
        return (
            self._table.read()
            .withColumn("source_file", F.col("_metadata.file_path"))
            .drop("model", "month")
        )


class MetricsHistory:
    """Monthly metrics, stored as Parquet for analysis and as JSON for downstream jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.parquet = ModelMonthTable(
            spark, files.join(folder, "metrics"), "parquet", METRICS_SCHEMA
        )
        self.json = ModelMonthTable(
            spark, files.join(folder, "metrics_json"), "json", METRICS_SCHEMA
        )
        self.decisions = ModelMonthTable(
            spark, files.join(folder, "decisions"), "json", DECISION_SCHEMA
        )

    @classmethod
    def of_lake(cls, lake: Lake) -> "MetricsHistory":
        return cls(lake.spark, lake.path("gold", "monitoring"))

    def record(self, metrics: DataFrame, superseded: Sequence[date] = ()) -> None:
        """Overwrite the model-month partitions in ``metrics`` and delete other records in the ``superseded`` months."""
        map_concurrently(
            self.spark,
            (self.parquet, self.json),
            lambda table: table.replace(metrics, superseded),
        )

    def read(self) -> DataFrame:
        if not self.json.has_records():
            raise MissingInputError(f"no monitoring history is stored in {self.folder}")
        return self.json.read()


def compute_metric_trends(
    history: DataFrame, metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Compute the change in each metric between each model's first and last monitored months."""
    month = F.col("snapshot_month")
    change = round_metric("metric_change")
    endpoint_aggregates = stack(
        {
            "metric": name,
            "month_count": F.count("*"),
            "first_month": F.min(month),
            "last_month": F.max(month),
            "first_metric": F.min_by(name, month),
            "last_metric": F.max_by(name, month),
        }
        for name in metrics
    )
    direction = (
        F.when(change > 0, "Improving")
        .when(change < 0, "Degrading")
        .when(change == 0, "Stable")
    )
    return (
        history.groupBy("model_id")
        .agg(endpoint_aggregates)
        .withColumn("metric_change", F.col("last_metric") - F.col("first_metric"))
        .withColumn("direction", direction)
    )


def compare_latest(history: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Rank the models monitored in the latest month by AUC, recommend the best one, and add alert flags.

    A metric alerts below its critical threshold, or below its warning threshold if no critical one is set.
    """

    def is_below_threshold(name: str) -> Column:
        config = thresholds.metrics[name]
        return null_to_false(
            round_metric(name)
            < (config.warning if config.critical is None else config.critical)
        )

    history = pin(
        history.select(*KEY, "total_samples", *HEADLINE_METRICS, "precision", "recall")
    )
    latest = history.filter(
        F.col("snapshot_month") == history.select(F.max("snapshot_month")).scalar()
    )
    month_window = Window.partitionBy("snapshot_month")
    auc_order = round_metric("roc_auc").desc_nulls_last()
    has_auc = F.col("roc_auc").isNotNull()
    return latest.withColumns(
        {
            "auc_rank": F.when(
                has_auc, F.dense_rank().over(month_window.orderBy(auc_order))
            ),
            "recommended": has_auc
            & (F.row_number().over(month_window.orderBy(auc_order, "model_id")) == 1),
            "auc_alert": is_below_threshold("roc_auc"),
            "accuracy_alert": is_below_threshold("accuracy"),
            "f1_alert": is_below_threshold("f1_score"),
        }
    )
