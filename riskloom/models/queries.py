"""Training and scoring jobs that read a folder of input tables and write models and scores to scratch folders."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import WINDOW_MODES, TrainingConfig
from riskloom.dates import (
    EXTRACT_DATE,
    LATEST_RUN_DATE,
    LIVE_SINCE,
    add_months,
    month_starts,
)
from riskloom.functions.metrics import null_to_false
from riskloom.functions.sql import to_column_exprs
from riskloom.lake.direct import build_gold_lake
from riskloom.models import inference, retraining, selection
from riskloom.models.estimators import Forest, LogisticSpec
from riskloom.models.fitting import IMPORTANCE_TABLE, fit_models
from riskloom.models.linear import load_latest_linear_models, score_linear
from riskloom.models.monthly_training import (
    SPLIT_PREDICTIONS,
    get_model_registry,
    train_monthly,
    read_validation_report,
)
from riskloom.models.predictions import KEY, PredictionStore, backfill
from riskloom.models.preprocessing import (
    CategoryCodes,
    Standardizer,
    balanced_weight,
    profile_features,
    label_counts,
)
from riskloom.models.registry import ModelRegistry
from riskloom.operators import splits
from riskloom.operators.frames import (
    collect_bounded,
    create_local_df,
    alias_columns,
    pin,
    union_by_name,
)
from riskloom.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES
from riskloom.sources.scratch import make_scratch_folder
from riskloom.sources.tables import read_table_with_schema, replace_table

log = logging.getLogger(__name__)

QUARTERLY_RUN_DATES = (date(2024, 6, 1), date(2024, 9, 1), date(2024, 12, 1))


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_with_schema(spark, data_dir, "labelled_loans")


def _in_train_window() -> Column:
    (train_window,) = (
        window
        for window in TrainingConfig.load().windows(LATEST_RUN_DATE)
        if window.name == "train"
    )
    return F.col("prediction_date").between(train_window.start, train_window.end)


def _create_scratch_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, make_scratch_folder(spark, "models"))


def category_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each loan's categorical features. Vocabularies are fitted on past loans and saved for scoring."""
    loans_df = _read_loans(spark, data_dir)
    encoder = CategoryCodes.fit(
        loans_df.filter(F.col("prediction_date") < LIVE_SINCE), CATEGORY_FEATURES
    )
    encoder.save(spark, make_scratch_folder(spark, "codes"))
    return encoder.encode(loans_df).select(
        "loan_id", *(f"{name}_code" for name in CATEGORY_FEATURES)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign loans to a reproducible 80/20 split stratified by label, and add balanced class weights."""
    split_df = splits.stratified_split(
        _read_loans(spark, data_dir).select("loan_id", "label"), ["loan_id"]
    )
    return split_df.withColumn(
        "class_weight",
        balanced_weight(label_counts(split_df.filter(F.col("split") == "train"))),
    )


def temporal_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each loan's fixed and rolling window assignments, and return the loan count and default rate per window."""
    config = TrainingConfig.load()
    windows_by_mode = {
        mode: config.windows(LATEST_RUN_DATE, mode) for mode in WINDOW_MODES
    }
    assignments = {
        mode: splits.assign_window(F.col("prediction_date"), windows)
        for mode, windows in windows_by_mode.items()
    }
    assigned_df = _read_loans(spark, data_dir).select(
        "loan_id", "label", *alias_columns(assignments)
    )
    stored_df = replace_table(
        assigned_df, make_scratch_folder(spark, "splits"), "loan_splits"
    )
    summaries = (
        splits.summarize_windows(stored_df, mode, windows).select(
            F.lit(mode).alias("window_mode"), "*"
        )
        for mode, windows in windows_by_mode.items()
    )
    summary_df = pin(union_by_name(summaries))
    for empty_window in collect_bounded(
        summary_df.filter(F.col("loan_count") == 0), "windows"
    ):
        log.warning(
            "the %s window %s holds no loans",
            empty_window.window_mode,
            empty_window.split,
        )
    return summary_df


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize each loan's numeric features using statistics from the training window."""
    loans_df = _read_loans(spark, data_dir)
    in_train = _in_train_window()
    standardizer = Standardizer.fit(loans_df.filter(in_train), NUMERIC_FEATURES)
    standardizer.save(spark, make_scratch_folder(spark, "scales"))
    return loans_df.select(
        "loan_id",
        null_to_false(in_train).alias("is_train"),
        *alias_columns(to_column_exprs(standardizer.columns(loans_df))),
    )


def training_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the training window's feature statistics, the baseline for drift checks."""
    profile_df = profile_features(
        _read_loans(spark, data_dir).filter(_in_train_window()), NUMERIC_FEATURES
    )
    return replace_table(
        profile_df, make_scratch_folder(spark, "profile"), "feature_profile"
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class-balanced logistic model's intercept and coefficients, or no rows if a class is missing."""
    train_df = _read_loans(spark, data_dir).filter(_in_train_window())
    coefficients = {}
    if len(label_counts(train_df)) == 2:
        (model,) = fit_models(train_df, ["loan_id"], [LogisticSpec()], NUMERIC_FEATURES)
        coefficients = {"intercept": model.intercept, **model.weights()}
    return create_local_df(
        spark, coefficients.items(), "term string, coefficient double"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in a random forest fitted on all loans."""
    (forest,) = fit_models(
        _read_loans(spark, data_dir),
        ["loan_id"],
        [Forest()],
        NUMERIC_FEATURES,
        CATEGORY_FEATURES,
    )
    return (
        _create_scratch_registry(spark)
        .register("forest", forest, {})
        .table(IMPORTANCE_TABLE)
        .drop("weight")
    )


def train_select_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three candidates, register the best by test AUC, and return the leaderboard."""
    return selection.run_training(
        spark, data_dir, make_scratch_folder(spark, "models")
    ).leaderboard


def out_of_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's accuracy and AUC on train, validation, test and each out-of-time month."""
    *development_windows, first_oot = TrainingConfig.load().windows(LATEST_RUN_DATE)
    months = month_starts(first_oot.start, LATEST_RUN_DATE)
    oot_windows = [
        splits.SplitWindow(
            f"oot_{month:%Y_%m}", month, add_months(month, 1) - timedelta(1)
        )
        for month in months
    ]
    return retraining.evaluate_windows(
        _read_loans(spark, data_dir), [*development_windows, *oot_windows]
    )


def tune_on_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's validation and test metrics for five regularisation strengths."""
    return retraining.tune_regularisation(
        _read_loans(spark, data_dir), LATEST_RUN_DATE, TrainingConfig.load()
    )


def quarterly_rolling_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quarter's retrained candidate with the production model and report whether it was promoted."""
    loans_df = _read_loans(spark, data_dir)
    registry = _create_scratch_registry(spark)
    return retraining.rolling_retrain(
        loans_df, registry, QUARTERLY_RUN_DATES, TrainingConfig.load()
    )


def _train_monthly(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    versions = train_monthly(
        build_gold_lake(spark, data_dir),
        EXTRACT_DATE,
        TrainingConfig.load(),
        [model_id],
    )
    return versions[model_id].table(SPLIT_PREDICTIONS)


def monthly_train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the monthly logistic model, and return its predictions for every window."""
    return _train_monthly(spark, data_dir, "model_1")


def monthly_train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the monthly gradient-boosted model, and return its predictions for every window."""
    return _train_monthly(spark, data_dir, "model_2")


def monthly_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both monthly models, reload them, and score every application in the feature store."""
    lake = build_gold_lake(spark, data_dir)
    train_monthly(lake, EXTRACT_DATE, TrainingConfig.load())
    inference.run_monthly_inference(lake)
    return (
        inference.get_prediction_store(lake)
        .read()
        .select(*KEY, "model_type", "prediction_proba", "prediction_label")
    )


def version_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both monthly models and read back their saved validation classification reports and confusion matrices."""
    lake = build_gold_lake(spark, data_dir)
    versions = train_monthly(lake, EXTRACT_DATE, TrainingConfig.load())
    return union_by_name(
        read_validation_report(get_model_registry(lake), model_id)
        for model_id in versions
    )


def daily_batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every loan with the latest linear model and return the published predictions."""
    report = inference.run_daily_inference(
        spark,
        data_dir,
        data_dir,
        make_scratch_folder(spark, "predictions"),
        EXTRACT_DATE,
    )
    return report.predictions.select(
        "loan_id",
        "customer_id",
        "model_id",
        "version_id",
        "prediction_proba",
        "prediction_label",
        "actual_label",
    )


def inference_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each linear model's missing recent months in the prediction log and return the added predictions."""
    store = PredictionStore(
        spark, make_scratch_folder(spark, "predictions"), monthly=True
    )
    store.publish(read_table_with_schema(spark, data_dir, "model_predictions"))
    scorers = {
        model.model_id: partial(score_linear, models=[model])
        for model in load_latest_linear_models(spark, data_dir)
    }
    loans_df = _read_loans(spark, data_dir).withColumnRenamed(
        "prediction_date", "inference_date"
    )
    return backfill(store, loans_df, scorers, LATEST_RUN_DATE).select(
        "model_id",
        "loan_id",
        "customer_id",
        "version_id",
        "inference_date",
        "prediction_proba",
        "prediction_label",
    )


def adverse_action_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each loan declined by the latest linear model."""
    return load_latest_linear_models(spark, data_dir)[-1].reasons(
        _read_loans(spark, data_dir)
    )
