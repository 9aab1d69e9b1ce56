"""Train the monthly models from the feature and label stores using temporal splits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import TrainingConfig
from riskloom.errors import MissingInputError
from riskloom.lake.feature_store import get_feature_names, build_training_set
from riskloom.lake.layout import Lake
from riskloom.lake.ledger import SNAPSHOT_KEY
from riskloom.lake.loan_types import most_frequent_terms
from riskloom.models.evaluation import evaluate_splits, build_window_metadata
from riskloom.models.fitting import fit_models, score
from riskloom.models.registry import ModelRegistry, ModelVersion
from riskloom.operators.classification import build_classification_report
from riskloom.operators.frames import collect_bounded
from riskloom.operators.splits import temporal_split
from riskloom.session import map_concurrently
from riskloom.sources.scratch import materialize

SPLIT_PREDICTIONS = "split_predictions"
VALIDATION_REPORT = "validation_report"


def get_model_registry(lake: Lake) -> ModelRegistry:
    return ModelRegistry(lake.spark, lake.path("models"))


def train_monthly(
    lake: Lake,
    snapshot_date: date,
    config: TrainingConfig,
    model_ids: Sequence[str] | None = None,
) -> dict[str, ModelVersion]:
    """Train and register ``model_ids`` (all configured models by default) using data as of ``snapshot_date``.

    Each version stores its predictions for every split in the ``split_predictions`` table, and its
    classification report and confusion matrix for the validation split in ``validation_report``.
    """
    model_ids = list(model_ids or config.models)
    windows = config.windows(snapshot_date)
    labelled_df = build_training_set(lake, snapshot_date, worst_label_only=True)
    loans_df = temporal_split(labelled_df, "snapshot_date", windows)
    split_label_defs = collect_bounded(
        loans_df.select("split", "label_def").distinct(), "splits and label definitions"
    )
    for required_split in ("train", "validation"):
        if all(row.split != required_split for row in split_label_defs):
            raise MissingInputError(
                f"the {required_split} window of {snapshot_date} holds no labelled loans"
            )

    specs = [config.models[model_id] for model_id in model_ids]
    train_df = loans_df.filter(F.col("split") == "train")
    loan_types = most_frequent_terms(train_df, config.loan_type_features)
    fitted_models = fit_models(
        train_df,
        SNAPSHOT_KEY,
        specs,
        get_feature_names(labelled_df),
        loan_types=loan_types,
        effort=config.effort,
    )
    models_by_id = dict(zip(model_ids, fitted_models))
    scored_df = score(
        loans_df,
        [({"model_id": model_id}, model) for model_id, model in models_by_id.items()],
    )
    scored_df = materialize(
        scored_df.select(
            *SNAPSHOT_KEY,
            "model_id",
            "split",
            "label",
            "prediction_proba",
            "prediction_label",
        )
    )
    split_metrics = evaluate_splits(scored_df, "model_id")

    def register_model(model_id: str) -> ModelVersion:
        metadata = {
            "snapshot_date": snapshot_date,
            "label_definition": ",".join(
                sorted({row.label_def for row in split_label_defs})
            ),
            **build_window_metadata(
                windows,
                {
                    window.name: split_metrics[model_id, window.name]
                    for window in windows
                },
            ),
        }
        model_scores_df = scored_df.filter(F.col("model_id") == model_id)
        tables = {
            SPLIT_PREDICTIONS: model_scores_df.drop("model_id"),
            VALIDATION_REPORT: build_classification_report(
                model_scores_df.filter(F.col("split") == "validation"), ["model_id"]
            ),
        }
        return get_model_registry(lake).register(
            model_id, models_by_id[model_id], metadata, tables
        )

    return map_concurrently(lake.spark, model_ids, register_model)


def read_validation_report(
    registry: ModelRegistry, model_id: str, version_id: int | None = None
) -> DataFrame:
    """Read the stored validation report for a model version (the latest by default) without rescoring."""
    version = (
        registry.newest(model_id)
        if version_id is None
        else registry.version(model_id, version_id)
    )
    if version is None:
        raise MissingInputError(f"{model_id} has no version in {registry.root}")
    return version.table(VALIDATION_REPORT)
