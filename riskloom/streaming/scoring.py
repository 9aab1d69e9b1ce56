"""Score loans as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.periods import format_period
from riskloom.models.linear import LinearModel, score_linear
from riskloom.sources import files
from riskloom.streaming.arrivals import (
    BatchLog,
    TriggerConfig,
    RunningTotals,
    read_file_stream,
    start_streaming_query,
)

_SCORES_SCHEMA = """
    model_id string, version_id bigint, loan_id string, customer_id string, prediction_date date,
    prediction_proba double, prediction_label int"""
_TOTALS_SCHEMA = "loan_count bigint, predicted_defaults bigint, summed_proba double"


class ScoringStream:
    """Appends every model's score for each loan to ``predictions`` and maintains running monthly totals."""

    def __init__(
        self, spark: SparkSession, output_dir: str, models: Sequence[LinearModel]
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.models = models
        self.predictions = BatchLog(
            spark, files.join(output_dir, "predictions"), _SCORES_SCHEMA
        )
        self._totals = RunningTotals(
            spark,
            files.join(output_dir, "totals"),
            "model_id string, period string",
            _TOTALS_SCHEMA,
        )

    def start(
        self, loans_dir: str, trigger_config: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        loans_df = read_file_stream(
            self.spark, loans_dir, "labelled_loans", trigger_config
        )
        return start_streaming_query(
            score_linear(loans_df, self.models),
            self.apply_batch,
            self.output_dir,
            trigger_config,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.write(batch_df, batch_id)
        increments_df = self.predictions.read_batch(batch_id).select(
            "model_id",
            format_period(F.col("prediction_date")).alias("period"),
            F.lit(1).alias("loan_count"),
            F.col("prediction_label").alias("predicted_defaults"),
            F.col("prediction_proba").alias("summed_proba"),
        )
        self._totals.add(increments_df, batch_id)

    def monthly_figures(self) -> DataFrame:
        """Return the running loan count, predicted defaults and mean score per model and month, without rereading scores."""
        return (
            self._totals.read()
            .withColumn("mean_proba", F.expr("summed_proba / loan_count"))
            .drop("summed_proba")
        )
