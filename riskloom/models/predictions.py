"""Prediction storage, partitioned by model and by inference day or month."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.dates import add_months, month_starts
from riskloom.functions.periods import truncate_to_month
from riskloom.operators.frames import collect_bounded, union_by_name
from riskloom.operators.joins import splittable_join
from riskloom.operators.latest import get_max_row_per_key
from riskloom.sources import files
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import read_table, replace_table

KEY = ("model_id", "loan_id", "customer_id", "inference_date")
COLUMNS = (
    *KEY,
    "model_type",
    "version_id",
    "prediction_proba",
    "prediction_label",
    "inference_timestamp",
)

_LATEST_ORDER_COLUMNS = ("inference_timestamp", "prediction_proba")
_WAS_STORED = "was_stored"

Scorer = Callable[[DataFrame], DataFrame]


def get_latest_scores(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest prediction for each key, breaking timestamp ties by highest score."""
    return get_max_row_per_key(predictions_df, keys, _LATEST_ORDER_COLUMNS)


class PredictionStore:
    """A predictions table partitioned by model and day, or by model and month if ``monthly`` is set."""

    def __init__(self, spark: SparkSession, path: str, monthly: bool = False):
        self.table = SnapshotTable(
            spark, path, "inference_date", monthly, split_by="model_id"
        )
        self._merge_dir = files.join(path, "_merge")
        self._merge_journal = files.join(self._merge_dir, "journal")

    def read(
        self, dates: Sequence[date] | None = None, since: date | None = None
    ) -> DataFrame:
        # Partition paths do not distinguish an empty string from null, and a model id is never null.
        return self.table.read(dates, since).fillna({"model_id": ""})

    def publish(
        self,
        predictions_df: DataFrame,
        superseded: Sequence[date] = (),
        model_ids: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions covered by ``predictions_df``.

        Partitions for ``model_ids`` on the ``superseded`` dates are cleared if they receive no new predictions.
        """
        output_df = predictions_df.select(
            *(name for name in COLUMNS if name in predictions_df.columns)
        )
        self.table.replace(output_df, superseded=superseded, splits=model_ids)

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch of predictions, keeping the latest score per model, loan and day.

        Upserts are idempotent and independent of batch order. Only affected partitions are read, and only
        changed partitions are rewritten. The merged rows are staged before any partition is overwritten,
        so if the run fails after staging, the next upsert completes the pending merge.
        """
        self._finish_merge()
        candidates_df = batch_df.dropna(subset="loan_id").withColumn(
            _WAS_STORED, F.lit(False)
        )
        if self.table.exists():
            batch_dates = [
                day
                for (day,) in collect_bounded(
                    candidates_df.select("inference_date").distinct(), "days"
                )
            ]
            existing_df = self._in_folders_of(self.read(batch_dates), candidates_df)
            candidates_df = union_by_name(
                [existing_df.withColumn(_WAS_STORED, F.lit(True)), candidates_df]
            )
        replace_table(
            get_max_row_per_key(
                candidates_df, KEY, [*_LATEST_ORDER_COLUMNS, _WAS_STORED]
            ),
            self._merge_dir,
            "merged",
        )
        files.append_journal(self.table.spark, self._merge_journal, "merged")
        self._finish_merge()

    def missing_months(
        self, model_ids: Iterable[str], run_date: date, months: int
    ) -> dict[str, list[date]]:
        """Return each model's months without predictions in the last ``months`` months, omitting models with no gaps."""
        if months < 1:
            raise ValueError("months must be at least 1")
        expected_months = month_starts(
            add_months(run_date.replace(day=1), 1 - months), run_date
        )
        scored_model_months = set()
        if self.table.exists():
            model_months_df = (
                self.read(since=expected_months[0])
                .select("model_id", truncate_to_month("inference_date"))
                .distinct()
            )
            scored_model_months = set(
                map(tuple, collect_bounded(model_months_df, "model months"))
            )
        missing_by_model = {
            model_id: [
                month
                for month in expected_months
                if (model_id, month) not in scored_model_months
            ]
            for model_id in model_ids
        }
        return {
            model_id: missing
            for model_id, missing in missing_by_model.items()
            if missing
        }

    def _finish_merge(self) -> None:
        spark = self.table.spark
        if files.read_last_journal_entry(spark, self._merge_journal) == "merged":
            merged_df = read_table(spark, self._merge_dir, "merged")
            self.publish(
                self._in_folders_of(merged_df, merged_df.filter(~F.col(_WAS_STORED)))
            )
            files.append_journal(spark, self._merge_journal, "published")

    def _in_folders_of(
        self, predictions_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        """Filter ``predictions_df`` to the table partitions present in ``updates_df``."""
        partition_key = F.struct(
            "model_id",
            (
                truncate_to_month("inference_date")
                if self.table.monthly
                else "inference_date"
            ),
        )
        affected_partitions_df = updates_df.select(
            partition_key.alias("_folder")
        ).distinct()
        return splittable_join(
            predictions_df.withColumn("_folder", partition_key),
            affected_partitions_df,
            ["_folder"],
        ).drop("_folder")


def backfill(
    store: PredictionStore,
    loans_df: DataFrame,
    models: Mapping[str, Scorer],
    run_date: date,
    months: int = 8,
) -> DataFrame:
    """Score only the months, of the last ``months``, in which a model has no predictions; return the new rows.

    ``loans`` are dated by ``inference_date``. What is missing is read from the store itself, so a
    restart picks up exactly what an earlier run left undone.
    """
    missing_by_model = store.missing_months(models, run_date, months)

    def needs_backfill(model_id: str) -> Column:
        inference_date = F.col("inference_date")
        month_filters = (
            (inference_date >= month) & (inference_date < add_months(month, 1))
            for month in missing_by_model.get(model_id, ())
        )
        return reduce(or_, month_filters, F.lit(False))

    scored_df = union_by_name(
        scorer(loans_df.filter(needs_backfill(model_id)))
        for model_id, scorer in models.items()
    )
    new_predictions_df = scored_df.withColumn(
        "inference_timestamp", F.current_timestamp()
    ).select(*COLUMNS)
    if not missing_by_model:
        return new_predictions_df
    store.publish(new_predictions_df)
    is_backfilled = reduce(
        or_,
        (
            (F.col("model_id") == model_id) & needs_backfill(model_id)
            for model_id in missing_by_model
        ),
    )
    return store.read(since=min(map(min, missing_by_model.values()))).filter(
        is_backfilled
    )
