"""Model selection: train three candidates on a random split and register the one with the best test AUC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.lake.feature_table import FEATURE_TABLE
from riskloom.lake.ledger import LOAN_KEY
from riskloom.models.estimators import Boosting, Forest, LogisticSpec, ModelSpec
from riskloom.models.evaluation import evaluate_splits, argmax
from riskloom.models.fitting import Effort, fit_models, score
from riskloom.models.registry import ModelRegistry, ModelVersion
from riskloom.operators.frames import create_local_df
from riskloom.operators.splits import stratified_split
from riskloom.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table

BEST_MODEL = "best_model"
TEST_PREDICTIONS = "test_predictions"
CANDIDATES = (LogisticSpec(), Forest(), Boosting())

_LEADERBOARD_SCHEMA = """
    model_name string, train_samples bigint, test_samples bigint, train_auc double, test_auc double, is_best boolean"""


@dataclass(frozen=True)
class SelectionResult:
    winner: ModelVersion
    leaderboard: DataFrame


def train_and_register(
    loans_df: DataFrame,
    registry: ModelRegistry,
    candidates: Sequence[ModelSpec] = CANDIDATES,
    extra_metadata: Mapping[str, object] | None = None,
    effort: Effort = Effort(),
) -> SelectionResult:
    """Fit the candidates on a stratified 80/20 split and register the best by test AUC; ties go to the first.

    The selected model is saved with its preprocessor, its test predictions and any ``extra_metadata``.
    """
    keys = [name for name in LOAN_KEY if name in loans_df.columns]
    split_df = stratified_split(loans_df, keys)
    train_df = split_df.filter(F.col("split") == "train")
    models = fit_models(
        train_df, keys, candidates, NUMERIC_FEATURES, CATEGORY_FEATURES, effort=effort
    )
    # Scoring a forest costs far more than a shuffle, so repartition to keep a low file count from limiting parallelism.
    scored_df = score(
        split_df.repartition(*keys),
        [({"candidate": i}, model) for i, model in enumerate(models)],
    )
    scored_df = materialize(
        scored_df.select(
            *keys, "candidate", "split", "label", "prediction_proba", "prediction_label"
        )
    )
    results = evaluate_splits(scored_df, "candidate")
    candidate_metrics = [
        {
            "model_name": spec.model_type,
            "train_samples": results[i, "train"].samples,
            "test_samples": results[i, "test"].samples,
            "train_auc": results[i, "train"].roc_auc,
            "test_auc": results[i, "test"].roc_auc,
        }
        for i, spec in enumerate(candidates)
    ]
    best_index = argmax([(metrics["test_auc"],) for metrics in candidate_metrics])
    test_predictions_df = scored_df.filter(
        (F.col("candidate") == best_index) & (F.col("split") == "test")
    ).drop("candidate", "split")
    aucs = {
        f"{name}_roc_auc": results[best_index, name].roc_auc
        for name in ("train", "test")
    }
    metadata = {
        **candidate_metrics[best_index],
        **aucs,
        "candidates": candidate_metrics,
        **(extra_metadata or {}),
    }
    best_version = registry.register(
        BEST_MODEL,
        models[best_index],
        metadata,
        {TEST_PREDICTIONS: test_predictions_df},
    )
    rows = [
        (*metrics.values(), i == best_index)
        for i, metrics in enumerate(candidate_metrics)
    ]
    return SelectionResult(
        best_version, create_local_df(loans_df.sparkSession, rows, _LEADERBOARD_SCHEMA)
    )


def run_training(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    candidates: Sequence[ModelSpec] = CANDIDATES,
    effort: Effort = Effort(),
) -> SelectionResult:
    """Train on the feature table in ``feature_dir`` and add the best model to the registry in ``model_dir``."""
    return train_and_register(
        read_table(spark, feature_dir, FEATURE_TABLE),
        ModelRegistry(spark, model_dir),
        candidates,
        effort=effort,
    )
