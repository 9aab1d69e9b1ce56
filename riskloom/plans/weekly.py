"""Weekly pipeline: process CSV feeds through bronze, silver and gold, then train and register the best model."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.lake.bronze import ingest_feeds
from riskloom.lake.feature_table import FEATURE_TABLE, refresh_gold
from riskloom.lake.refresh import refresh_silver
from riskloom.models.estimators import ModelSpec
from riskloom.models.fitting import Effort
from riskloom.models.registry import ModelRegistry
from riskloom.models.selection import BEST_MODEL, CANDIDATES, run_training
from riskloom.operators.frames import union_by_name
from riskloom.sources import files
from riskloom.sources.csv_feeds import Source
from riskloom.sources.progress import ProgressTracker
from riskloom.sources.tables import read_feeds, read_table

STAGES = ("bronze", "silver", "gold", "models")


@dataclass(frozen=True)
class WeeklyRun:
    """A weekly run. Each stage reads the previous stage's output and writes to ``<root>/<stage>``.

    ``run_date`` is the extract date: it identifies the run, and later dates are invalid.
    """

    spark: SparkSession
    source: Source
    root: str
    run_date: date
    candidates: Sequence[ModelSpec] = CANDIDATES
    effort: Effort = Effort()

    def folder(self, stage: str) -> str:
        return files.join(self.root, stage)

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.folder("models"))

    def run(self, through: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including ``through``, and return their names."""
        bronze_dir, silver_dir, gold_dir, model_dir = map(self.folder, STAGES)
        jobs = {
            "bronze": lambda _: ingest_feeds(self.spark, self.source, bronze_dir),
            "silver": lambda _: refresh_silver(self.spark, bronze_dir, silver_dir),
            "gold": lambda run_date: refresh_gold(
                self.spark, silver_dir, gold_dir, as_of=run_date
            ),
            "models": lambda _: run_training(
                self.spark, gold_dir, model_dir, self.candidates, self.effort
            ),
        }
        progress = ProgressTracker(self.spark, self.folder("progress"))
        stages = STAGES[: STAGES.index(through) + 1]
        return [
            stage
            for stage in stages
            if progress.run_pending(stage, [self.run_date], jobs[stage])
        ]

    def summary(self) -> DataFrame:
        """Return one row with the silver and gold row counts and the latest best model's metrics."""
        best_version = self.registry.newest(BEST_MODEL)
        if best_version is None:
            raise MissingInputError(f"no model has been trained in {self.root} yet")
        silver_df = union_by_name(
            df.select() for df in read_feeds(self.spark, self.folder("silver")).values()
        )
        return (
            read_table(self.spark, self.folder("gold"), FEATURE_TABLE)
            .agg(
                F.count("*").alias("gold_rows"),
                F.count_if(F.col("label") == 1).alias("defaulters"),
            )
            .select(
                silver_df.select(F.count("*")).scalar().alias("silver_rows"),
                "*",
                *best_version.facts(
                    "train_samples bigint, test_samples bigint, model_name string, test_auc double"
                ),
            )
        )
