"""Model evaluation on temporal splits: performance decay, tuning on validation, and out-of-time promotion checks."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import TrainingConfig
from riskloom.models.estimators import LogisticSpec, ModelSpec
from riskloom.models.evaluation import (
    SplitResult,
    evaluate_splits,
    argmax,
    build_window_metadata,
)
from riskloom.models.fitting import FittedModel, fit_models, score
from riskloom.models.registry import ModelRegistry
from riskloom.operators.frames import create_local_df
from riskloom.operators.splits import SplitWindow, temporal_split
from riskloom.schemas import NUMERIC_FEATURES
from riskloom.session import run_concurrently

ROLLING_MODEL = "rolling_logistic"
C_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)
MIN_AUC_GAIN = 0.02

_SAMPLE_COUNTS_SCHEMA = "train_samples bigint, val_samples bigint, test_samples bigint"


def _split_loans(loans_df: DataFrame, windows: Sequence[SplitWindow]) -> DataFrame:
    return temporal_split(loans_df, "prediction_date", windows)


def _fit_on_train_split(
    split: DataFrame, specs: Sequence[ModelSpec]
) -> list[FittedModel]:
    return fit_models(
        split.filter(F.col("split") == "train"), ["loan_id"], specs, NUMERIC_FEATURES
    )


def evaluate_windows(
    loans_df: DataFrame,
    windows: Sequence[SplitWindow],
    spec: ModelSpec = LogisticSpec(),
) -> DataFrame:
    """Fit on the training window and return accuracy and AUC for every window, including empty ones.

    ``auc_drop`` is the validation AUC minus the window's AUC, which measures performance decay over time.
    """
    split_df = _split_loans(loans_df, windows)
    (model,) = _fit_on_train_split(split_df, [spec])
    results = evaluate_splits(
        score(split_df, [({"model": spec.model_type}, model)]), "model"
    )
    rows = [
        (*astuple(window), *astuple(results[spec.model_type, window.name]))
        for window in windows
    ]
    schema = "split string, start_date date, end_date date, loan_count bigint, accuracy double, roc_auc double"
    validation_auc = F.lit(results[spec.model_type, "validation"].roc_auc)
    return create_local_df(loans_df.sparkSession, rows, schema).withColumn(
        "auc_drop", validation_auc - F.col("roc_auc")
    )


def tune_regularisation(
    loans_df: DataFrame,
    run_date: date,
    config: TrainingConfig,
    c_values: Sequence[float] = C_VALUES,
) -> DataFrame:
    """Return one row per inverse L2 strength, flagging the best by validation AUC, then accuracy.

    Ties go to the strongest penalty. Test metrics are reported but not used for selection. No value
    is flagged as best if there are too few validation samples.
    """
    c_values = sorted(map(float, c_values))
    split_df = _split_loans(loans_df, config.windows(run_date))
    models = _fit_on_train_split(split_df, [LogisticSpec(c=c) for c in c_values])
    results = evaluate_splits(
        score(
            split_df, [({"c_value": c}, model) for c, model in zip(c_values, models)]
        ),
        "c_value",
    )
    best_index = argmax(
        [
            (results[c, "validation"].roc_auc, results[c, "validation"].accuracy)
            for c in c_values
        ]
    )
    rows = []
    for i, c in enumerate(c_values):
        train, validation, test = (
            results[c, name] for name in ("train", "validation", "test")
        )
        is_best = (
            i == best_index and validation.samples >= config.min_validation_samples
        )
        sample_counts = (train.samples, validation.samples, test.samples)
        rows.append(
            (
                c,
                *sample_counts,
                validation.roc_auc,
                validation.accuracy,
                test.roc_auc,
                is_best,
            )
        )
    metrics_schema = (
        "val_auc double, val_accuracy double, test_auc double, is_best boolean"
    )
    return create_local_df(
        loans_df.sparkSession,
        rows,
        f"c_value double, {_SAMPLE_COUNTS_SCHEMA}, {metrics_schema}",
    )


def rolling_retrain(
    loans_df: DataFrame,
    registry: ModelRegistry,
    run_dates: Sequence[date],
    config: TrainingConfig,
    min_gain: float = MIN_AUC_GAIN,
) -> DataFrame:
    """Register a candidate fitted on rolling windows per run date, and promote it if AUC improves by ``min_gain``.

    The candidate is compared with the production model on the run's last out-of-time window, and is
    always promoted if there is no production model. Any earlier candidate could be in production by then,
    so all are evaluated on that window. This lets runs be fitted and evaluated concurrently; only
    promotions are sequential.
    """
    spark, run_dates = loans_df.sparkSession, sorted(run_dates)
    windows = {run_date: config.windows(run_date, "relative") for run_date in run_dates}
    splits = {
        run_date: _split_loans(loans_df, windows[run_date]) for run_date in run_dates
    }
    fitted_models = run_concurrently(
        spark,
        [
            partial(_fit_on_train_split, split_df, [LogisticSpec()])
            for split_df in splits.values()
        ],
    )
    production_version = registry.production(ROLLING_MODEL)
    models = {"incumbent": production_version.load()} if production_version else {}
    models |= {
        str(run_date): model for run_date, (model,) in zip(run_dates, fitted_models)
    }

    def evaluate_run(run_date: date) -> Mapping[tuple[str, str], SplitResult]:
        tagged_models = [({"model": name}, model) for name, model in models.items()]
        candidate_index = list(models).index(str(run_date))
        scored_df = score(splits[run_date], [tagged_models[candidate_index]])
        if candidate_index:
            oot_df = _split_loans(loans_df, windows[run_date][-1:])
            scored_df = scored_df.unionByName(
                score(oot_df, tagged_models[:candidate_index])
            )
        return evaluate_splits(scored_df, "model")

    production_key = "incumbent" if production_version else None
    rows = []
    for run_date, results in zip(
        run_dates,
        run_concurrently(spark, [partial(evaluate_run, dt) for dt in run_dates]),
    ):
        candidate_key, oot_name = str(run_date), windows[run_date][-1].name
        candidate_results = {
            window.name: results[candidate_key, window.name]
            for window in windows[run_date]
        }
        candidate_auc = results[candidate_key, oot_name].roc_auc
        production_auc = results[production_key, oot_name].roc_auc
        meets_min_gain = (
            None not in (candidate_auc, production_auc)
            and round(candidate_auc - production_auc, 9) >= min_gain
        )
        should_promote = production_key is None or meets_min_gain
        metadata = {
            "snapshot_date": run_date,
            "production_auc": production_auc,
            **build_window_metadata(windows[run_date], candidate_results),
        }
        version = registry.register(ROLLING_MODEL, models[candidate_key], metadata)
        if should_promote:
            registry.promote(ROLLING_MODEL, version.version_id)
            production_key = candidate_key
        sample_counts = (
            candidate_results[name].samples
            for name in ("train", "validation", "test", oot_name)
        )
        rows.append(
            (run_date, *sample_counts, candidate_auc, production_auc, should_promote)
        )
    metrics_schema = "oot_samples bigint, candidate_auc double, production_auc double, promoted boolean"
    return create_local_df(
        spark, rows, f"run_date date, {_SAMPLE_COUNTS_SCHEMA}, {metrics_schema}"
    )
