"""Batch inference jobs: daily over the feature table, monthly over the feature store."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.lake.feature_table import FEATURE_TABLE
from riskloom.lake.layout import Lake
from riskloom.models.fitting import FittedModel, score
from riskloom.models.linear import load_latest_linear_models, score_linear
from riskloom.models.monthly_training import get_model_registry
from riskloom.models.predictions import COLUMNS, PredictionStore, backfill
from riskloom.models.registry import ModelRegistry
from riskloom.models.selection import BEST_MODEL
from riskloom.session import run_concurrently
from riskloom.sources.tables import has_table, read_table, replace_table

log = logging.getLogger(__name__)

PREDICTIONS_TABLE = "model_predictions"
MONTHLY_MODELS = ("model_1", "model_2")


@dataclass(frozen=True)
class InferenceReport:
    """Predictions and summary statistics for a daily run, read back from the output table."""

    predictions: DataFrame
    absent_features: list[str]
    loan_count: int
    predicted_defaults: int
    mean_score: float | None


def run_daily_inference(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    output_dir: str,
    run_date: date,
) -> InferenceReport:
    """Score the whole feature table, labelled or not, and write ``model_predictions`` in the schema monitoring expects.

    If ``model_dir`` is the training registry, use its latest best model, regardless of type. If it contains
    the ``model_versions`` and ``model_weights`` tables, use the most recently trained linear model.
    ``inference_date`` is the loan's ``prediction_date``, falling back to ``run_date``.
    """
    loans_df = read_table(spark, feature_dir, FEATURE_TABLE)
    if best_version := ModelRegistry(spark, model_dir).newest(BEST_MODEL):
        model = best_version.load()
        scored_df = score(loans_df, [(best_version.identity, model)])
        missing_features = [
            name for name in model.preprocessor.features if name not in loans_df.columns
        ]
    elif has_table(spark, model_dir, "model_versions"):
        linear_model = load_latest_linear_models(spark, model_dir)[-1]
        scored_df = score_linear(loans_df, [linear_model])
        missing_features = linear_model.absent_features(loans_df)
    else:
        raise MissingInputError(
            f"no model is stored in {model_dir}: it has no winner and no table model_versions"
        )

    def get_column_or_null(name: str, data_type: str) -> Column:
        return (F.col(name) if name in loans_df.columns else F.lit(None)).cast(
            data_type
        )

    monitoring_cols = {
        "inference_date": F.coalesce(
            get_column_or_null("prediction_date", "date"), F.lit(run_date)
        ),
        "inference_timestamp": F.current_timestamp(),
        "actual_label": get_column_or_null("label", "int"),
    }
    predictions_df = replace_table(
        scored_df.withColumns(monitoring_cols).select(*COLUMNS, "actual_label"),
        output_dir,
        PREDICTIONS_TABLE,
    )
    summary = predictions_df.agg(
        F.count("*"),
        F.count_if(F.col("prediction_label") == 1),
        F.avg("prediction_proba"),
    ).first()
    log.info("scored %d loans: %d predicted defaults, mean score %s", *summary)
    return InferenceReport(predictions_df, missing_features, *summary)


def get_prediction_store(lake: Lake) -> PredictionStore:
    return PredictionStore(lake.spark, lake.path("gold", "predictions"))


def _load_latest_models(
    lake: Lake, model_ids: Sequence[str]
) -> list[tuple[dict[str, object], FittedModel]]:
    """Return (identity, model) for each model's latest version, or an empty list if any model is unregistered."""
    versions = [get_model_registry(lake).newest(model_id) for model_id in model_ids]
    if missing_ids := [
        model_id for model_id, version in zip(model_ids, versions) if version is None
    ]:
        log.info("no scoring until these models are stored: %s", ", ".join(missing_ids))
        return []
    models = run_concurrently(lake.spark, [version.load for version in versions])
    return [(version.identity, model) for version, model in zip(versions, models)]


def _read_applications(lake: Lake, snapshot_dates: Sequence[date] | None) -> DataFrame:
    return lake.feature_store.read(snapshot_dates).withColumnRenamed(
        "snapshot_date", "inference_date"
    )


def run_monthly_inference(
    lake: Lake, *snapshot_dates: date, model_ids: Sequence[str] = MONTHLY_MODELS
) -> bool:
    """Score applications for the given snapshot dates (all by default) using only registered models.

    The models are compared with each other, so scoring is skipped unless all of them are registered.
    Return whether scoring ran.
    """
    models = _load_latest_models(lake, model_ids)
    if models:
        store = get_prediction_store(lake)
        scored_df = score(_read_applications(lake, snapshot_dates or None), models)
        predictions_df = scored_df.withColumn(
            "inference_timestamp", F.current_timestamp()
        )
        store.publish(predictions_df, snapshot_dates or store.table.dates(), model_ids)
    return bool(models)


def run_monthly_backfill(
    lake: Lake,
    run_date: date,
    months: int = 8,
    model_ids: Sequence[str] = MONTHLY_MODELS,
) -> None:
    """Backfill recent months of predictions for newly trained models so monitoring can start immediately."""
    models = _load_latest_models(lake, model_ids)
    if models:
        scorers = {
            model_id: partial(score, models=[model])
            for model_id, model in zip(model_ids, models)
        }
        applications_df = _read_applications(lake, None).filter(
            F.col("inference_date") <= run_date
        )
        backfill(get_prediction_store(lake), applications_df, scorers, run_date, months)
