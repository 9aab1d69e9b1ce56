"""Daily pipeline: score loans, then run monitoring, reporting and the retraining gate on the published predictions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.dates import LIVE_SINCE
from riskloom.functions.periods import format_period
from riskloom.models.inference import PREDICTIONS_TABLE, run_daily_inference
from riskloom.monitoring import gate
from riskloom.monitoring.dashboard import publish_dashboard
from riskloom.monitoring.performance import METRICS, MONTHLY_TABLE
from riskloom.operators.frames import union_by_name
from riskloom.session import run_concurrently
from riskloom.sources.tables import read_table


@dataclass(frozen=True)
class DailyRun:
    """A daily run that overwrites predictions and monitoring tables in ``output_dir`` and charts in ``report_dir``."""

    spark: SparkSession
    feature_dir: str
    model_dir: str
    output_dir: str
    report_dir: str
    run_date: date
    live_since: date = LIVE_SINCE
    limits: gate.GateThresholds = gate.GateThresholds()

    def run(self) -> DataFrame:
        """Write all outputs and return the gate's decision for the stored monitoring record."""
        run_daily_inference(
            self.spark, self.feature_dir, self.model_dir, self.output_dir, self.run_date
        )
        gate.require_predictions(self.spark, self.output_dir)
        labelled_df = gate.read_labelled_predictions(
            self.spark, self.output_dir, self.feature_dir
        )
        decision_df, _ = run_concurrently(
            self.spark,
            [
                lambda: gate.monitor(
                    labelled_df, self.output_dir, self.live_since, self.limits
                ),
                lambda: publish_dashboard(labelled_df, self.report_dir),
            ],
        )
        return decision_df

    def figures(self) -> DataFrame:
        """Return the stored metrics by ``period``: each month, plus ``all`` with drift and the gate's decision."""
        record_df, monthly_df, predictions_df = (
            read_table(self.spark, self.output_dir, name)
            for name in (gate.RECORD_TABLE, MONTHLY_TABLE, PREDICTIONS_TABLE)
        )
        overall_df = gate.decide_retraining(record_df, self.limits).withColumn(
            "period", F.lit("all")
        )
        monthly_periods_df = monthly_df.withColumn(
            "period", format_period(F.col("inference_month"))
        )
        metrics_df = union_by_name(
            [
                overall_df,
                monthly_periods_df.selectExpr(
                    "period", "model_id", "sample_count total_samples", *METRICS
                ),
            ]
        )
        versions_df = predictions_df.groupBy("model_id").agg(
            F.max("version_id").alias("version_id")
        )
        key_cols = ["period", "model_id", "version_id"]
        return metrics_df.join(versions_df, "model_id").select(
            *key_cols, *(name for name in metrics_df.columns if name not in key_cols)
        )
