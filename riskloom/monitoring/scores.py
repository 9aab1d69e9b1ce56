"""Score distribution and drift metrics, available at inference time, months before labels mature."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.metrics import null_to_false, round_metric
from riskloom.monitoring.outcomes import with_inference_month
from riskloom.monitoring.performance import MODEL_MONTH
from riskloom.operators.classification import SCORE
from riskloom.operators.frames import stack
from riskloom.operators.quantiles import median, prepare_median
from riskloom.operators.stability import compute_psi

RISK_BAND_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)

# Drift thresholds for the relative change in score mean and standard deviation.
MAX_MEAN_SHIFT = 0.15
MAX_STD_SHIFT = 0.20


def summarize(
    predictions: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the count, predicted defaults and exact score statistics per group, plus any ``extra_aggs``."""
    return (
        prepare_median(predictions, group_cols, SCORE)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("prediction_count"),
            F.count_if(F.col("prediction_label") == 1).alias("predicted_defaults"),
            F.avg("prediction_label").alias("predicted_share"),
            F.avg(SCORE).alias("mean_proba"),
            median().alias("median_proba"),
            F.stddev_pop(SCORE).alias("std_proba"),
            F.min(SCORE).alias("min_proba"),
            F.max(SCORE).alias("max_proba"),
            *extra_aggs,
        )
    )


def summarize_risk_bands(
    predictions: DataFrame, edges: Sequence[float] = RISK_BAND_EDGES
) -> DataFrame:
    """Summarize scores by risk band per model and month. Bands are ``(low, high]``, so a score of 0 has no band."""
    score = F.col(SCORE)
    counts = {
        f"{low}-{high}": F.count_if((score > low) & (score <= high))
        for low, high in pairwise(edges)
    }
    bands = stack(
        {
            "band": band,
            "band_count": count,
            "band_share": F.try_divide(count, sum(counts.values())),
            "mean_proba": F.avg(score),
            "std_proba": F.stddev_samp(score),
        }
        for band, count in counts.items()
    )
    return with_inference_month(predictions).groupBy(*MODEL_MONTH).agg(bands)


def compute_monthly_psi(predictions: DataFrame) -> DataFrame:
    """Compute the monthly population stability index (PSI) against each model's first month."""
    return compute_psi(
        with_inference_month(predictions), ["model_id"], "inference_month", SCORE
    ).drop("value_count")


def compute_moment_drift(
    predictions: DataFrame,
    max_mean_shift: float = MAX_MEAN_SHIFT,
    max_std_shift: float = MAX_STD_SHIFT,
) -> DataFrame:
    """Compute monthly drift in score mean and standard deviation relative to each model's first month."""
    moments = (
        with_inference_month(predictions)
        .groupBy(*MODEL_MONTH)
        .agg(F.avg(SCORE).alias("mean_proba"), F.stddev_pop(SCORE).alias("std_proba"))
    )
    month_window = Window.partitionBy("model_id").orderBy("inference_month")
    shifts, drift_flags = {}, {}
    for moment, threshold in (("mean", max_mean_shift), ("std", max_std_shift)):
        value = F.col(f"{moment}_proba")
        baseline = F.first(value).over(month_window)
        shifts[f"{moment}_shift"] = F.try_divide(value - baseline, baseline)
        drift_flags[f"{moment}_drift"] = null_to_false(
            round_metric(F.abs(f"{moment}_shift")) > threshold
        )
    return moments.withColumns(shifts).withColumns(drift_flags)
