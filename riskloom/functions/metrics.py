"""Metric expressions shared by the performance, drift and governance reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Population stability index (PSI) thresholds at or above which drift is a warning or critical.
PSI_WARNING = 0.1
PSI_CRITICAL = 0.2


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def round_metric(value: Column | str) -> Column:
    """Round to nine decimal places so floating-point noise does not push a metric across a threshold."""
    return F.round(value, 9)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def relative_drop(baseline: Column, value: Column) -> Column:
    """Return the decrease from the baseline as a fraction of it, or null for a zero baseline."""
    return F.try_divide(baseline - value, baseline)


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class from its confusion matrix counts."""
    return {
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1_score": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }


def equal_width_bin(
    value: Column, lower: Column, upper: Column, num_bins: int
) -> Column:
    """Return the bin index, clamped between 0 and ``num_bins - 1``. Returns null for a zero-width range."""
    bin_index = F.floor(F.try_divide(num_bins * (value - lower), upper - lower))
    clamped = F.least(F.greatest(bin_index, F.lit(0)), F.lit(num_bins - 1))
    return F.when(value.isNotNull() & (upper > lower), clamped.cast("int"))


def drift_status(psi: Column) -> Column:
    return (
        F.when(psi < PSI_WARNING, "No Drift")
        .when(psi < PSI_CRITICAL, "Warning")
        .when(psi.isNotNull(), "Critical Drift")
    )


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
