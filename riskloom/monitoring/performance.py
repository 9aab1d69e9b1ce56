"""Classification performance reports for loan default models. Each takes prediction-label ``pairs`` as input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.metrics import equal_width_bin, safe_ratio
from riskloom.models.preprocessing import UNKNOWN
from riskloom.operators.classification import (
    CONFUSION_CELLS,
    SCORE,
    confusion_counts,
    compute_classification_metrics,
    compute_threshold_counts,
)
from riskloom.operators.frames import pin, stack, union_by_name
from riskloom.operators.joins import join_summary, build_lookup_table

MODEL_MONTH = ("model_id", "inference_month")
METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")
MONTHLY_TABLE = "monthly_performance"


def monthly_metrics(pairs: DataFrame) -> DataFrame:
    """Compute default rates, classification metrics and exact AUC per model and inference month."""
    tp, fp, _, fn = map(F.col, CONFUSION_CELLS)
    total = F.col("total_samples")
    return compute_classification_metrics(pairs, MODEL_MONTH).select(
        *MODEL_MONTH,
        total.alias("sample_count"),
        ((tp + fn) / total).alias("actual_default_rate"),
        ((tp + fp) / total).alias("predicted_default_rate"),
        *METRICS,
    )


def confusion_cells(pairs: DataFrame) -> DataFrame:
    """Return each model's confusion matrix as four rows of counts and percentages, including empty cells."""
    total = sum(map(F.col, CONFUSION_CELLS))
    cells = stack(
        {
            "actual_label": actual,
            "prediction_label": predicted,
            "sample_count": F.col(name),
            "percent_of_total": 100 * F.col(name) / total,
        }
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return pairs.groupBy("model_id").agg(*confusion_counts()).select("model_id", cells)


def compute_roc_points(pairs: DataFrame) -> DataFrame:
    """Compute true and false positive rates at every distinct score of each model."""
    rates = {
        "tpr": F.try_divide("true_positives", "positive_count"),
        "fpr": F.try_divide("false_positives", "negative_count"),
    }
    return (
        compute_threshold_counts(pairs, ["model_id"])
        .withColumns(rates)
        .drop("positive_count", "negative_count")
    )


def compute_precision_recall_points(pairs: DataFrame) -> DataFrame:
    """Compute precision and recall at every distinct score of each model."""
    true_positives = F.col("true_positives")
    predicted_positives = true_positives + F.col("false_positives")
    return compute_threshold_counts(pairs, ["model_id"]).select(
        "model_id",
        "threshold",
        predicted_positives.alias("flagged_count"),
        safe_ratio(true_positives, predicted_positives).alias("precision"),
        safe_ratio(true_positives, F.col("positive_count")).alias("recall"),
    )


def histograms(
    pairs: DataFrame, overall_bins: int = 50, class_bins: int = 30
) -> DataFrame:
    """Compute equal-width histograms over each model's score range, overall and by true class.

    Empty bins are included. ``pairs`` is scanned twice: once for the ranges and once for the counts.
    """
    min_score = F.col("low")
    max_score = F.col("high")
    num_bins = F.col("bins")
    score_ranges = build_lookup_table(
        pairs.groupBy("model_id").agg(
            F.min(SCORE).alias("low"), F.max(SCORE).alias("high")
        )
    )
    bins_per_series = {
        "all": overall_bins,
        "label_0": class_bins,
        "label_1": class_bins,
    }
    series = stack(
        {"series": name, "bins": bins} for name, bins in bins_per_series.items()
    )
    bin_keys = ["model_id", "series", "bin"]
    counts = (
        join_summary(pairs, score_ranges, ["model_id"])
        .select("*", series)
        .filter("series = 'all' OR series = if(label = 1, 'label_1', 'label_0')")
        .withColumn(
            "bin",
            F.zeroifnull(equal_width_bin(F.col(SCORE), min_score, max_score, num_bins)),
        )
        .groupBy(bin_keys)
        .count()
    )
    grid = score_ranges.select("*", series).withColumn(
        "bin", F.explode(F.sequence(F.lit(0), num_bins - 1))
    )
    edges = grid.select(
        *bin_keys,
        (min_score + F.col("bin") * (max_score - min_score) / num_bins).alias(
            "lower_edge"
        ),
    )
    return (
        union_by_name([edges, counts])
        .groupBy(bin_keys)
        .agg(
            F.max("lower_edge").alias("lower_edge"),
            F.zeroifnull(F.sum("count")).alias("sample_count"),
        )
    )


def compute_disparity(pairs: DataFrame) -> DataFrame:
    """Compute predicted and actual default rates by 10-year ``age`` band and by ``occupation`` for fair-lending review.

    ``rate_ratio`` is a group's predicted default rate divided by the model's overall predicted rate.
    """
    age_band = (F.floor(F.col("age") / 10) * 10).cast("string").alias("age")
    count_columns = ("sample_count", "flagged", "defaulted")
    dimensions = stack(
        {"dimension": name, "group_name": F.coalesce(name, F.lit(UNKNOWN))}
        for name in ("age", "occupation")
    )
    group_counts = pin(
        pairs.groupBy("model_id", age_band, "occupation")
        .agg(
            F.count("*").alias("sample_count"),
            F.sum("prediction_label").alias("flagged"),
            F.sum("label").alias("defaulted"),
        )
        .select("model_id", *count_columns, dimensions)
        .groupBy("model_id", "dimension", "group_name")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    overall_rates = group_counts.groupBy("model_id").agg(
        (F.sum("flagged") / F.sum("sample_count")).alias("overall_rate")
    )
    predicted_rate = F.col("flagged") / F.col("sample_count")
    return group_counts.join(overall_rates, "model_id").select(
        "model_id",
        "dimension",
        "group_name",
        "sample_count",
        predicted_rate.alias("predicted_default_rate"),
        (F.col("defaulted") / F.col("sample_count")).alias("actual_default_rate"),
        F.try_divide(predicted_rate, "overall_rate").alias("rate_ratio"),
    )
