"""Storage layout of the tables used by the monthly jobs."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from riskloom.dates import EXTRACT_DATE
from riskloom.errors import FutureRunError
from riskloom.schemas import FEEDS, Feed
from riskloom.sources import files
from riskloom.sources.progress import ProgressTracker
from riskloom.sources.scratch import make_scratch_folder
from riskloom.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class Lake:
    """The snapshot tables under one root folder. Dates after ``as_of`` are treated as invalid."""

    spark: SparkSession
    root: str
    as_of: date

    @classmethod
    def temporary(cls, spark: SparkSession, as_of: date = EXTRACT_DATE) -> "Lake":
        """Create an empty lake in the shared scratch folder."""
        return cls(spark, make_scratch_folder(spark, "lake"), as_of)

    def refuse_future(self, dates: Iterable[date]) -> None:
        if future_dates := [run_date for run_date in dates if run_date > self.as_of]:
            raise FutureRunError(
                f"{min(future_dates)} lies after the extract of {self.as_of}"
            )

    def tables(self, layer: str) -> dict[str, SnapshotTable]:
        """Return all tables defined for a layer, keyed by name, whether or not they exist in storage."""
        table_factories = {
            "bronze": self.bronze,
            "silver": self.silver,
            "quarantine": self.quarantine,
        }
        if layer in table_factories:
            return {feed.name: table_factories[layer](feed) for feed in FEEDS}
        return (
            {"feature_store": self.feature_store, "label_store": self.label_store}
            if layer == "gold"
            else {}
        )

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    @property
    def progress(self) -> ProgressTracker:
        return ProgressTracker(self.spark, self.path("progress"))

    def bronze(self, feed: Feed) -> SnapshotTable:
        return SnapshotTable(
            self.spark, self.path("bronze", feed.name), "run_date", file_format="csv"
        )

    def silver(self, feed: Feed) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path("silver", feed.name))

    def quarantine(self, feed: Feed) -> SnapshotTable:
        return SnapshotTable(
            self.spark, self.path("quarantine", feed.name), split_by="rule"
        )

    @property
    def label_store(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path("gold", "label_store"))

    @property
    def feature_store(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path("gold", "feature_store"))
