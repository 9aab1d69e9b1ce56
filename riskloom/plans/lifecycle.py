"""Monthly pipeline: data processing, training, scoring, backfill, monitoring and actions."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import Thresholds, TrainingConfig
from riskloom.dates import add_months, get_run_window_dates, month_starts
from riskloom.functions.periods import next_run_date
from riskloom.lake.layout import Lake
from riskloom.models.inference import (
    get_prediction_store,
    run_monthly_backfill,
    run_monthly_inference,
)
from riskloom.models.monthly_training import get_model_registry, train_monthly
from riskloom.monitoring.actions import record_actions
from riskloom.monitoring.history import (
    MetricsHistory,
    compare_latest,
    compute_metric_trends,
)
from riskloom.monitoring.monthly import run_monthly_monitoring
from riskloom.monitoring.outcomes import MATURITY_MONTHS
from riskloom.operators.frames import create_local_df, union_by_name
from riskloom.operators.latest import get_max_row_per_key
from riskloom.plans.catch_up import catch_up
from riskloom.sources.csv_feeds import Source
from riskloom.sources.tables import replace_tables

# The default windows need labels for applications up to May 2024, and labels take six months to mature.
FIRST_TRAINING_DATE = date(2024, 12, 1)

_MODEL_SUMMARY_SCHEMA = """
    run_date date, model_id string, trained_version bigint, oot_roc_auc double, prediction_rows bigint,
    monitored_samples bigint, roc_auc double, accuracy double, action string"""


@dataclass(frozen=True)
class Lifecycle:
    """The monthly pipeline for one lake. Reruns execute only the pending steps."""

    lake: Lake
    source: Source
    config: TrainingConfig = field(default_factory=TrainingConfig.load)
    thresholds: Thresholds = field(default_factory=Thresholds.load)
    first_training_date: date = FIRST_TRAINING_DATE
    backfill_months: int = 8

    def run(self, first: date, last: date) -> dict[str, list[date]]:
        """Run every month from ``first`` to ``last`` and return the dates processed per step.

        Each run loads all rows dated since the previous run, and the first loads all earlier history. The
        model steps run one month at a time, since each month scores with the models it has just trained.
        """
        lake = self.lake
        model_ids = list(self.config.models)
        steps = {
            "train": partial(train_monthly, lake, config=self.config),
            "backfill": partial(
                run_monthly_backfill,
                lake,
                months=self.backfill_months,
                model_ids=model_ids,
            ),
            "score": lambda run_date: run_monthly_inference(
                lake, *get_run_window_dates(run_date), model_ids=model_ids
            ),
            "monitor": self._monitor,
            "act": self._act,
        }
        processed_dates = catch_up(lake, self.source, first, last, every_day=True) | {
            name: [] for name in steps
        }
        for run_date in month_starts(max(first, self.first_training_date), last):
            for name, job in steps.items():
                step_dates = (
                    self._matured(run_date) if name == "monitor" else [run_date]
                )
                processed_dates[name] += lake.progress.run_pending(
                    name, step_dates, job
                )
        return processed_dates

    def report(self, first: date, last: date) -> DataFrame:
        """Summarize the stored results per run date and model, with 0 or null where a step did not run."""
        report_keys = [
            (run_date, model_id)
            for run_date in month_starts(first, last)
            for model_id in self.config.models
        ]
        results_df = union_by_name(
            [
                create_local_df(self.lake.spark, report_keys, _MODEL_SUMMARY_SCHEMA),
                *self._model_facts(),
            ]
        )
        key_cols = results_df.columns[:2]
        metric_cols = results_df.columns[2:]
        report_df = results_df.groupBy(*key_cols).agg(
            *(F.max(name).alias(name) for name in metric_cols)
        )
        stores = {
            "feature_rows": self.lake.feature_store,
            "label_rows": self.lake.label_store,
        }
        for name, store in stores.items():
            counts_df = (
                store.read()
                .groupBy(self._run_of("snapshot_date"))
                .count()
                .toDF("run_date", name)
            )
            report_df = report_df.join(counts_df, "run_date", "left")
        report_df = report_df.fillna(
            0, [*stores, "prediction_rows", "monitored_samples"]
        )
        return report_df.filter(F.col("run_date").between(first, last)).select(
            *key_cols, *stores, *metric_cols
        )

    def _matured(self, run_date: date) -> list[date]:
        """Return the months up to ``run_date`` whose labels belong to scored or backfilled loans."""
        first_scored_month = add_months(
            self.first_training_date, 1 - self.backfill_months
        )
        return month_starts(add_months(first_scored_month, MATURITY_MONTHS), run_date)

    def _monitor(self, *months: date) -> None:
        """Monitor ``months`` and recompute the previous month, which had only its first day's labels when it ran."""
        recompute_months = self._matured(min(months))[-2:-1]
        run_monthly_monitoring(self.lake, *recompute_months, *months)

    def _run_of(self, date_col: str) -> Column:
        initial_run_date = min(
            self.lake.progress.finished("gold/feature_store"), default=None
        )
        return F.greatest(next_run_date(date_col), F.lit(initial_run_date).cast("date"))

    def _act(self, run_date: date) -> None:
        history = MetricsHistory.of_lake(self.lake)
        if history.json.has_records():
            record_actions(
                history, get_model_registry(self.lake).versions(), self.thresholds
            )
            metrics_df = history.read()
            reports = {
                "trends": compute_metric_trends(metrics_df),
                "comparison": compare_latest(metrics_df, self.thresholds),
            }
            replace_tables(reports, self.lake.path("reports", str(run_date)))

    def _model_facts(self) -> Iterator[DataFrame]:
        history = MetricsHistory.of_lake(self.lake)
        prediction_store = get_prediction_store(self.lake)
        latest_versions_df = get_max_row_per_key(
            get_model_registry(self.lake).versions(),
            ["model_id", "snapshot_date"],
            ["version_id"],
        )
        yield latest_versions_df.selectExpr(
            "model_id",
            "snapshot_date run_date",
            "version_id trained_version",
            "oot_roc_auc",
        )
        if prediction_store.table.exists():
            prediction_counts_df = (
                prediction_store.read()
                .groupBy("model_id", self._run_of("inference_date"))
                .count()
            )
            yield prediction_counts_df.toDF("model_id", "run_date", "prediction_rows")
        key_exprs = ("model_id", "snapshot_month AS run_date")
        if history.json.has_records():
            yield history.read().selectExpr(
                *key_exprs, "total_samples AS monitored_samples", "roc_auc", "accuracy"
            )
        if history.decisions.has_records():
            yield history.decisions.read().selectExpr(*key_exprs, "action")
