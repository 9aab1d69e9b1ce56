"""Per-split evaluation metrics for newly trained models, used for metadata and model selection."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from riskloom.operators.classification import compute_classification_metrics
from riskloom.operators.frames import collect_bounded
from riskloom.operators.splits import SplitWindow


@dataclass(frozen=True)
class SplitResult:
    samples: int = 0
    accuracy: float | None = None
    roc_auc: float | None = None


def evaluate_splits(
    scored_df: DataFrame, model_column: str
) -> Mapping[tuple[object, str], SplitResult]:
    """Return results keyed by (model, split). Empty splits have zero samples and ``None`` metrics."""
    group_cols = [model_column, "split"]
    metrics_df = compute_classification_metrics(scored_df, group_cols).select(
        *group_cols, "total_samples", "accuracy", "roc_auc"
    )
    rows = collect_bounded(metrics_df, "models and splits")
    return defaultdict(
        SplitResult,
        {(model, split): SplitResult(*metrics) for model, split, *metrics in rows},
    )


def argmax(scores: Sequence[tuple[float | None, ...]]) -> int:
    """Return the index of the largest tuple, taking the first on ties. ``None`` sorts below any number."""
    sort_keys = [
        tuple(-math.inf if value is None else value for value in score)
        for score in scores
    ]
    return sort_keys.index(max(sort_keys))


def build_window_metadata(
    windows: Sequence[SplitWindow], results: Mapping[str, SplitResult]
) -> dict[str, object]:
    """Return per-window results and the summary metrics stored in a ``model_versions`` row.

    The earliest out-of-time window is used as the monitoring baseline.
    """
    sorted_windows = sorted(windows, key=lambda window: window.start)
    oot_results = [
        results[window.name]
        for window in sorted_windows
        if window.name.startswith("oot")
    ]
    train, validation, test = (
        results.get(name, SplitResult()) for name in ("train", "validation", "test")
    )
    baseline = oot_results[0] if oot_results else SplitResult()
    return {
        "windows": [
            {**asdict(window), **asdict(results[window.name])}
            for window in sorted_windows
        ],
        "train_roc_auc": train.roc_auc,
        "val_samples": validation.samples,
        "val_roc_auc": validation.roc_auc,
        "val_accuracy": validation.accuracy,
        "test_roc_auc": test.roc_auc,
        "oot_roc_auc": baseline.roc_auc,
        "oot_accuracy": baseline.accuracy,
        "oot_period_aucs": [result.roc_auc for result in oot_results],
    }
