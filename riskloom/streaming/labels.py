"""Update the lake's label store as new, duplicate and corrected ledger rows arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.lake.labels import PastDueDefinition
from riskloom.lake.layout import Lake
from riskloom.lake.ledger import SNAPSHOT_KEY
from riskloom.lake.silver import to_silver
from riskloom.operators.frames import collect_bounded, create_local_df
from riskloom.operators.latest import get_max_row_per_key
from riskloom.schemas import LOANS
from riskloom.sources import files
from riskloom.sources.tables import read_table, replace_table
from riskloom.streaming.arrivals import (
    BatchLog,
    TriggerConfig,
    read_file_stream,
    start_streaming_query,
)

_LABEL_SCHEMA = "loan_id string, customer_id string, snapshot_date date, label int"


class LabelStream:
    """Upserts each batch into the affected label snapshots, without rereading reports from earlier batches.

    A loan is labelled as in default if any of its reports indicates a default, regardless of arrival order.
    """

    def __init__(self, lake: Lake, definition: PastDueDefinition = PastDueDefinition()):
        self.lake, self.definition = lake, definition
        self.folder = lake.path("streams", "labels")
        self._reports = BatchLog(
            lake.spark,
            files.join(self.folder, "reports"),
            f"{_LABEL_SCHEMA}, report_count bigint",
        )

    def start(
        self, ledger_dir: str, trigger_config: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        ledger_df = to_silver(
            read_file_stream(self.lake.spark, ledger_dir, LOANS.name, trigger_config),
            LOANS,
            self.lake.as_of,
        )
        reports_df = ledger_df.filter(
            self.definition.observed & F.col("loan_id").isNotNull()
        )
        labelled_df = reports_df.select(
            *SNAPSHOT_KEY, self.definition.breached.cast("int").alias("label")
        )
        return start_streaming_query(
            labelled_df, self.apply_batch, self.folder, trigger_config
        )

    def labels(self) -> DataFrame:
        """Return the stored labels, each with the number of streamed ledger rows that reported it."""
        counts_df = (
            self._reports.read()
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.sum("report_count").alias("report_count"))
        )
        return (
            self._stored()
            .drop("label_def")
            .join(counts_df, list(SNAPSHOT_KEY), "left")
            .fillna(0, "report_count")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, staging the merged snapshots first so a replay can complete an interrupted overwrite."""
        spark = self.lake.spark
        journal_dir = files.join(self.folder, "merges")
        if files.read_last_journal_entry(spark, journal_dir) != batch_id:
            aggregations = F.max("label").alias("label"), F.count("*").alias(
                "report_count"
            )
            self._reports.write(
                batch_df.groupBy(*SNAPSHOT_KEY).agg(*aggregations), batch_id
            )
            replace_table(
                self._merged(self._reports.read_batch(batch_id)), self.folder, "merged"
            )
            files.append_journal(spark, journal_dir, batch_id)
        self.lake.label_store.replace(read_table(spark, self.folder, "merged"))

    def _merged(self, reports_df: DataFrame) -> DataFrame:
        """Merge the reports with the stored labels for the affected dates, keeping the highest label per key."""
        updates_df = reports_df.drop("report_count").withColumn(
            "label_def", F.lit(self.definition.name)
        )
        affected_dates = [
            day
            for (day,) in collect_bounded(
                updates_df.select("snapshot_date").distinct(), "days"
            )
        ]
        return get_max_row_per_key(
            updates_df.unionByName(self._stored(affected_dates)),
            SNAPSHOT_KEY,
            ["label"],
        )

    def _stored(self, dates: list[date] | None = None) -> DataFrame:
        store = self.lake.label_store
        return (
            store.read(dates)
            if store.exists()
            else create_local_df(
                self.lake.spark, [], f"{_LABEL_SCHEMA}, label_def string"
            )
        )
