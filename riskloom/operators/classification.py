"""Confusion counts, exact ROC AUC and full curves for any grouping of predictions.

The input has ``label``, ``prediction_label`` and ``prediction_proba``. Ranking a model's scores in
a single window would send all of its rows to one task. Instead, rows are first aggregated by score.
For the AUC, the distinct scores are split into equal-sized ranges. For curves, they are ranked in
nested log-scale buckets (cells), where the finite precision of a double limits each window partition
to about two million rows. Both approaches scale regardless of the number of scores or their skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.metrics import precision_recall_f1, safe_ratio
from riskloom.operators.frames import alias_columns, stack

SCORE = "prediction_proba"

# (actual, predicted) labels for each confusion matrix cell.
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "true_negatives": (0, 0),
    "false_negatives": (1, 0),
}

_RANGES_PER_PARTITION = 4
_MAX_RANGE_BITS = 16

_LEVELS = ("_coarse_cell", "_fine_cell", SCORE)
_FINE_CELL_BITS = 32
_COARSE_CELL_BITS = 21
# Shifts the natural logarithm of the smallest positive double above zero.
_LOG_OFFSET = 746


def confusion_counts(weight: Column | int = 1) -> list[Column]:
    """Return aggregate expressions for the four confusion counts, counting each row ``weight`` times."""
    actual = F.col("label")
    predicted = F.col("prediction_label")
    return [
        F.sum(
            F.when((actual == label) & (predicted == prediction), weight).otherwise(0)
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]


def confusion_rates() -> dict[str, Column]:
    """Return expressions for sample count, accuracy, precision, recall and F1 from the confusion counts."""
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    total = tp + fp + tn + fn
    return {
        "total_samples": total,
        "accuracy": safe_ratio(tp + tn, total),
        **precision_recall_f1(tp, fp, fn),
    }


def _assign_cells(score_counts: DataFrame) -> DataFrame:
    score = F.col(SCORE)
    log_score = F.coalesce(
        F.signum(score) * (F.log(F.abs(score)) + _LOG_OFFSET), F.lit(0.0)
    )
    bucketed = score_counts.withColumn(
        "_fine_cell", F.floor(log_score * 2**_FINE_CELL_BITS)
    )
    return bucketed.withColumn(
        "_coarse_cell", F.shiftright("_fine_cell", _COARSE_CELL_BITS)
    )


def _cell_key(group_cols: Sequence[str], levels: Sequence[str]) -> list[str]:
    """Return the partition key, finest level first: Spark sorts fast only on a high-cardinality leading column."""
    return [*reversed(levels), *group_cols]


def _assign_ranges(score_counts: DataFrame) -> DataFrame:
    """Add ``_range``, a bucket index that increases with the score. Buckets have roughly equal row counts.

    Boundaries are approximate quantiles, a few per shuffle partition. They affect load balance, never the result.
    """
    num_partitions = int(
        score_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bits = min(
        (_RANGES_PER_PARTITION * num_partitions - 1).bit_length(), _MAX_RANGE_BITS
    )
    fractions = ", ".join(f"{i / 2**bits}D" for i in range(2**bits))
    boundaries = score_counts.selectExpr(
        f"percentile_approx({SCORE}, array({fractions}), {8 << bits})"
    ).scalar()
    bucketed = score_counts.withColumns({"_cuts": boundaries, "_range": F.lit(0)})
    for step in (1 << bit for bit in reversed(range(bits))):
        bucketed = bucketed.withColumn(
            "_range",
            F.expr(f"_range + if({SCORE} > _cuts[_range + {step}], {step}, 0)"),
        )
    return bucketed.drop("_cuts")


def compute_classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, derived rates and the exact ``roc_auc`` for each group.

    The AUC is the fraction of (default, non-default) pairs in which the default scores higher, with
    ties counting as half. It is null if only one class is present. Each pair is counted at exactly
    one level: at a tied score, within a range, or between ranges.
    """
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    positives = (tp + fn).cast("double")
    negatives = tn + fp
    sums = alias_columns({name: F.sum(name) for name in (*CONFUSION_CELLS, "_wins")})
    # This no-op filter stops Spark pruning the counts from the boundary subquery, so it reuses the shuffle (no rescan).
    score_counts = (
        predictions.groupBy(*group_cols, SCORE)
        .agg(*confusion_counts())
        .filter(tp + fp + tn + fn >= 0)
    )
    counts = _assign_ranges(score_counts).withColumn("_wins", positives * negatives / 2)
    for keys, order_col in ((["_range", *group_cols], SCORE), (group_cols, "_range")):
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        negatives_below = F.coalesce(F.sum(negatives).over(preceding_window), F.lit(0))
        counts = (
            counts.withColumn("_wins", F.col("_wins") + positives * negatives_below)
            .groupBy(*keys)
            .agg(*sums)
        )
    auc = F.try_divide("_wins", positives * negatives)
    return counts.withColumns({**confusion_rates(), "roc_auc": auc}).drop("_wins")


def build_classification_report(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall and F1 for each group, with macro and support-weighted averages.

    The last two columns split the support by predicted label, so the two class rows form the confusion matrix.
    """
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    neg = precision_recall_f1(tn, fn, fp)
    pos = precision_recall_f1(tp, fp, fn)
    macro_avg = {name: (neg[name] + pos[name]) / 2 for name in neg}
    weighted_avg = {
        name: (neg[name] * (tn + fp) + pos[name] * (tp + fn)) / (tp + fp + tn + fn)
        for name in neg
    }
    report_rows = [
        ("No Default", neg, tn, fp),
        ("Default", pos, fn, tp),
        ("macro avg", macro_avg, tn + fn, fp + tp),
        ("weighted avg", weighted_avg, tn + fn, fp + tp),
    ]
    report = stack(
        {
            "report_row": name,
            **rates,
            "support": n_neg + n_pos,
            "predicted_no_default": n_neg,
            "predicted_default": n_pos,
        }
        for name, rates, n_neg, n_pos in report_rows
    )
    return (
        predictions.groupBy(*group_cols)
        .agg(*confusion_counts())
        .select(*group_cols, report)
    )


def compute_threshold_counts(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative counts per group and distinct score for the ROC and precision-recall curves.

    ``true_positives`` and ``false_positives`` count the rows that score at least ``threshold``;
    ``positive_count`` and ``negative_count`` are the group's totals.
    """
    score_counts = predictions.groupBy(*group_cols, SCORE).agg(
        F.count_if(F.col("label") == 1).alias("_ones"),
        F.count_if(F.col("label") == 0).alias("_zeros"),
    )
    return _accumulate_counts(
        _assign_cells(score_counts), list(group_cols), _LEVELS
    ).select(
        *group_cols,
        F.col(SCORE).alias("threshold"),
        "true_positives",
        "false_positives",
        "positive_count",
        "negative_count",
    )


def _accumulate_counts(
    df: DataFrame, keys: list[str], levels: Sequence[str]
) -> DataFrame:
    """Compute cumulative counts in descending score order.

    Each cell starts with an offset row that holds the counts of all higher cells and the group totals.
    """
    *parent_levels, level = levels
    cell_window = Window.partitionBy(*_cell_key(keys, parent_levels))
    window = cell_window.orderBy(F.desc_nulls_first(level)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if parent_levels:
        cells = df.groupBy(*keys, *parent_levels).agg(
            F.sum("_ones").alias("_ones"), F.sum("_zeros").alias("_zeros")
        )
        offsets = _accumulate_counts(cells, keys, parent_levels).select(
            *keys,
            *parent_levels,
            (F.col("true_positives") - F.col("_ones")).alias("_ones"),
            (F.col("false_positives") - F.col("_zeros")).alias("_zeros"),
            "positive_count",
            "negative_count",
        )
        df = df.unionByName(offsets, allowMissingColumns=True)
        totals = {
            name: F.first(name).over(window)
            for name in ("positive_count", "negative_count")
        }
    else:
        totals = {
            "positive_count": F.sum("_ones").over(cell_window),
            "negative_count": F.sum("_zeros").over(cell_window),
        }
    running_counts = {
        "true_positives": F.sum("_ones").over(window),
        "false_positives": F.sum("_zeros").over(window),
    }
    return df.withColumns(running_counts | totals).filter(F.col(level).isNotNull())
