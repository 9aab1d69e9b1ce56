"""Maintain a running confusion matrix from predictions and outcomes that arrive months apart, in either order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.monitoring.outcomes import with_inference_month
from riskloom.monitoring.performance import MODEL_MONTH
from riskloom.operators.classification import (
    CONFUSION_CELLS,
    confusion_counts,
    confusion_rates,
)
from riskloom.operators.frames import union_by_name
from riskloom.operators.joins import splittable_join
from riskloom.sources import files
from riskloom.streaming.arrivals import (
    BATCH_ID_COLUMN,
    BatchLog,
    TriggerConfig,
    RunningTotals,
    read_file_stream,
    start_streaming_query,
)

_JOIN_KEYS = ["loan_id", "customer_id"]
_COUNTS_SCHEMA = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)
_EVENT_LOG_SCHEMA = """
    loan_id string, customer_id string, is_outcome boolean,
    model_id string, inference_month date, prediction_label int, label int"""


class OutcomeStream:
    """Logs predictions and outcomes to Parquet, and counts each pair in the batch where its later row arrives.

    Lateness is unbounded, so the log is never pruned. Executors hold no state between batches: each batch scans
    the log for matching rows, and the log is shuffled only if the batch is too large to broadcast.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir
        self._arrivals = BatchLog(
            spark, files.join(output_dir, "arrivals"), _EVENT_LOG_SCHEMA
        )
        self._counts = RunningTotals(
            spark,
            files.join(output_dir, "counts"),
            "model_id string, inference_month date",
            _COUNTS_SCHEMA,
        )

    def start(
        self,
        predictions_dir: str,
        outcomes_dir: str,
        trigger_config: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        predictions_df = with_inference_month(
            read_file_stream(
                self.spark, predictions_dir, "model_predictions", trigger_config
            )
        )
        outcomes_df = read_file_stream(
            self.spark, outcomes_dir, "labelled_loans", trigger_config
        )
        event_streams = [
            predictions_df.selectExpr(
                *_JOIN_KEYS, "false AS is_outcome", *MODEL_MONTH, "prediction_label"
            ),
            outcomes_df.selectExpr(*_JOIN_KEYS, "true AS is_outcome", "label"),
        ]
        return start_streaming_query(
            union_by_name(event_streams),
            self.apply_batch,
            self.output_dir,
            trigger_config,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrivals.write(batch_df, batch_id)
        current_df = self._arrivals.read_batch(batch_id)
        event_log_df = self._arrivals.read()
        prior_df = event_log_df.filter(F.col(BATCH_ID_COLUMN) < batch_id)
        cumulative_df = event_log_df.filter(F.col(BATCH_ID_COLUMN) <= batch_id)
        matched_df = _join_predictions_to_outcomes(
            current_df, cumulative_df
        ).unionByName(_join_predictions_to_outcomes(prior_df, current_df))
        self._counts.add(
            matched_df.groupBy(*MODEL_MONTH).agg(*confusion_counts()), batch_id
        )

    def confusion(self) -> DataFrame:
        """Return cumulative confusion matrix counts and accuracy per model and inference month."""
        return self._counts.read().withColumn("accuracy", confusion_rates()["accuracy"])


def _join_predictions_to_outcomes(
    left_events_df: DataFrame, right_events_df: DataFrame
) -> DataFrame:
    """Join predictions in ``left_events_df`` to outcomes in ``right_events_df`` on loan and customer ID."""
    predictions_df = left_events_df.filter("is_outcome = false").select(
        *_JOIN_KEYS, *MODEL_MONTH, "prediction_label"
    )
    return splittable_join(
        predictions_df,
        right_events_df.filter("is_outcome").select(*_JOIN_KEYS, "label"),
        _JOIN_KEYS,
    )
