"""Closed-loop pipeline: refresh the lake, score, monitor, report, and retrain when the gate triggers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.lake.feature_table import FEATURE_TABLE
from riskloom.lake.ledger import LOAN_KEY
from riskloom.models.fitting import score
from riskloom.models.predictions import COLUMNS
from riskloom.models.registry import ModelVersion
from riskloom.models.selection import BEST_MODEL, TEST_PREDICTIONS, train_and_register
from riskloom.monitoring.dashboard import publish_dashboard
from riskloom.monitoring.gate import GateThresholds, monitor
from riskloom.monitoring.outcomes import with_inference_month
from riskloom.operators.frames import pin, union_by_name
from riskloom.plans.weekly import WeeklyRun
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table, replace_table


def run_closed_loop(
    weekly_run: WeeklyRun,
    first_training_date: date,
    review_dates: Sequence[date],
    thresholds: GateThresholds = GateThresholds(),
) -> DataFrame:
    """Evaluate the production model on each review date and replace it when the retraining gate triggers.

    Each review uses only the outcomes observed by its date. If there is no production model, one is
    first trained as of ``first_training_date``. A retrained model is scored and monitored immediately,
    so the published tables always reflect production. If it also fails the gate, the failure is
    reported without retraining again, since the same loans would produce the same model.

    Returns one row per review of a model version.
    """
    weekly_run.run(through="gold")
    loans_df = read_table(weekly_run.spark, weekly_run.folder("gold"), FEATURE_TABLE)
    version = weekly_run.registry.production(BEST_MODEL) or _train(
        weekly_run, loans_df, first_training_date
    )
    review_dfs = []
    for review_date in sorted(review_dates):
        review_df = _review(weekly_run, loans_df, version, review_date, thresholds)
        trained_before_review = (
            date.fromisoformat(version.metadata["trained_as_of"]) < review_date
        )
        should_retrain = (
            trained_before_review and not review_df.filter("retrain").isEmpty()
        )
        review_dfs.append(review_df.withColumn("replaced", F.lit(should_retrain)))
        if should_retrain:
            version = _train(weekly_run, loans_df, review_date)
            review_dfs.append(
                _review(
                    weekly_run, loans_df, version, review_date, thresholds
                ).withColumn("replaced", F.lit(False))
            )
    return union_by_name(review_dfs)


def _filter_observed_by(loans_df: DataFrame, as_of: date) -> DataFrame:
    return loans_df.filter(F.col("observation_date") <= as_of)


def _train(weekly_run: WeeklyRun, loans_df: DataFrame, as_of: date) -> ModelVersion:
    observed_df = _filter_observed_by(loans_df, as_of)
    (live_since,) = observed_df.select(F.date_add(F.max("prediction_date"), 1)).first()
    metadata = {"trained_as_of": as_of, "live_since": live_since}
    best_version = train_and_register(
        observed_df,
        weekly_run.registry,
        weekly_run.candidates,
        metadata,
        weekly_run.effort,
    ).winner
    weekly_run.registry.promote(BEST_MODEL, best_version.version_id)
    return best_version


def _review(
    weekly_run: WeeklyRun,
    loans_df: DataFrame,
    version: ModelVersion,
    review_date: date,
    thresholds: GateThresholds,
) -> DataFrame:
    """Publish the version's predictions, monitoring record and dashboard, and return the gate's decision.

    All loans assessed by ``review_date`` are scored, but including training loans would inflate the metrics.
    Evaluation uses the holdout loans and those that matured after training; drift compares these two sets.
    """
    assessed_df = loans_df.withColumnRenamed(
        "prediction_date", "inference_date"
    ).filter(F.col("inference_date") <= review_date)
    scored_df = score(assessed_df, [(version.identity, version.load())]).withColumn(
        "inference_timestamp", F.now()
    )
    columns = (*COLUMNS, "loan_start_date", "observation_date", "label")
    predictions_df = replace_table(
        scored_df.select(*columns), weekly_run.folder("gold"), "model_predictions"
    )

    live_since = date.fromisoformat(version.metadata["live_since"])
    holdout_df = predictions_df.join(
        version.table(TEST_PREDICTIONS), list(LOAN_KEY), "left_semi"
    )
    newly_matured_df = _filter_observed_by(predictions_df, review_date).filter(
        F.col("inference_date") >= live_since
    )
    labelled_df = materialize(
        with_inference_month(holdout_df.unionByName(newly_matured_df).drop(*LOAN_KEY))
    )
    decision_df, _ = run_concurrently(
        weekly_run.spark,
        [
            lambda: pin(
                monitor(
                    labelled_df, weekly_run.folder("monitoring"), live_since, thresholds
                )
            ),
            lambda: publish_dashboard(labelled_df, weekly_run.folder("report")),
        ],
    )
    metadata_cols = version.facts(
        "version_id bigint, trained_as_of date, model_name string, train_samples bigint, test_auc double"
    )
    return decision_df.drop("model_id").select(
        F.lit(review_date).alias("review_date"), *metadata_cols, "*"
    )
