"""Aggregate tables for the performance dashboard. Their size scales with the number of models, not loans."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.metrics import safe_ratio
from riskloom.monitoring.gate import read_labelled_predictions
from riskloom.monitoring.performance import (
    MONTHLY_TABLE,
    confusion_cells,
    histograms,
    monthly_metrics,
)
from riskloom.operators.classification import compute_threshold_counts
from riskloom.operators.frames import pin
from riskloom.session import run_concurrently
from riskloom.sources.tables import replace_table, replace_tables

ROC_TABLE = "roc_grid"
PRECISION_RECALL_TABLE = "precision_recall_grid"

_MODEL_COLUMNS = ("model_id", "positive_count", "negative_count")


def build_curve_grids(pairs: DataFrame) -> dict[str, DataFrame]:
    """Compute exact ROC and precision-recall curves in 1% steps for each model with samples of both classes.

    ``tpr`` is the maximum true positive rate at a false positive rate of at most ``fpr_percent``, and
    ``precision`` is the maximum precision at a recall of at least ``recall_percent``.
    """
    true_positives = F.col("true_positives")
    # False positive rate and recall are both non-decreasing, so each model has at most 201 buckets.
    buckets = pin(
        compute_threshold_counts(pairs, ["model_id"])
        .filter((F.col("positive_count") > 0) & (F.col("negative_count") > 0))
        .groupBy(
            *_MODEL_COLUMNS,
            F.expr(
                "int((100 * false_positives + negative_count - 1) div negative_count)"
            ).alias("fpr_percent"),
            F.expr("int(100 * true_positives div positive_count)").alias(
                "recall_percent"
            ),
        )
        .agg(
            F.max(true_positives / F.col("positive_count")).alias("tpr"),
            F.max(
                safe_ratio(true_positives, true_positives + F.col("false_positives"))
            ).alias("precision"),
        )
    )
    return {
        ROC_TABLE: _cumulative_max_rate(
            buckets, "fpr_percent", F.asc("fpr_percent"), "tpr"
        ),
        PRECISION_RECALL_TABLE: _cumulative_max_rate(
            buckets, "recall_percent", F.desc("recall_percent"), "precision"
        ),
    }


def _cumulative_max_rate(
    buckets: DataFrame, axis: str, sort_order: Column, rate: str
) -> DataFrame:
    """Return the cumulative maximum of ``rate`` at each percent of ``axis``, including those with no bucket."""
    percents = F.explode(F.sequence(F.lit(0), F.lit(100))).alias(axis)
    grid = (
        buckets.select(*_MODEL_COLUMNS)
        .distinct()
        .select("*", percents, F.lit(0.0).alias(rate))
    )
    points = grid.unionByName(buckets.select(grid.columns))
    cumulative_max = F.max(rate).over(
        Window.partitionBy("model_id").orderBy(sort_order)
    )
    return points.select(
        "model_id", axis, cumulative_max.alias(rate), "positive_count", "negative_count"
    ).distinct()


def publish_dashboard(pairs: DataFrame, report_dir: str) -> dict[str, DataFrame]:
    """Overwrite all chart tables and return the stored tables. ``pairs`` is scanned several times."""
    builders = {
        "confusion_matrix": confusion_cells,
        "score_histogram": histograms,
        MONTHLY_TABLE: monthly_metrics,
    }
    jobs = [
        lambda name=name: replace_table(builders[name](pairs), report_dir, name)
        for name in builders
    ]
    curve_tables, *other_tables = run_concurrently(
        pairs.sparkSession,
        [lambda: replace_tables(build_curve_grids(pairs), report_dir), *jobs],
    )
    return curve_tables | dict(zip(builders, other_tables))


def run_dashboard(
    spark: SparkSession, gold_dir: str, report_dir: str, label_dir: str | None = None
) -> dict[str, DataFrame]:
    """Publish the dashboard tables for the ``model_predictions`` table in ``gold_dir``.

    ``labelled_loans`` is read from ``label_dir``, which defaults to ``gold_dir``.
    """
    return publish_dashboard(
        read_labelled_predictions(spark, gold_dir, label_dir), report_dir
    )
