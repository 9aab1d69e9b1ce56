"""Shared streaming utilities: a file source, and output tables partitioned by micro-batch.

Rows may arrive months late and must not be dropped, so there are no watermarks. After a failure Spark
replays the last micro-batch with the same ID and files; each job overwrites or completes that batch's
output, which gives exactly-once semantics.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.operators.frames import create_local_df
from riskloom.schemas import TABLE_SCHEMAS
from riskloom.session import tuned
from riskloom.sources import files

BATCH_ID_COLUMN = "batch_id"

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: poll for new files every ``interval``, or process available files and stop if it is unset."""

    interval: str | None = None
    max_files_per_batch: int | None = None


def read_file_stream(
    spark: SparkSession, input_dir: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if trigger_config.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files_per_batch)
    return reader.parquet(input_dir)


def start_streaming_query(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under ``output_dir``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(batch_handler).trigger(**trigger)
    return writer.option(
        "checkpointLocation", files.join(output_dir, "checkpoint")
    ).start()


class BatchLog:
    """A table partitioned by micro-batch. Replaying a batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        with tuned(df.sparkSession):
            df.select(StructType.fromDDL(self.schema).names).write.parquet(
                self._folder(batch_id), mode="overwrite"
            )

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        return self._read(self.path, f"{self.schema}, {BATCH_ID_COLUMN} bigint")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read(self._folder(batch_id), self.schema)

    def read_latest(self) -> DataFrame:
        """Read the latest batch that has been written."""
        batch_ids = sorted(
            (
                int(name.partition("=")[2])
                for name in files.list_children(self.spark, self.path)
            ),
            reverse=True,
        )
        return self.read_batch(
            next(
                (
                    batch_id
                    for batch_id in batch_ids
                    if files.list_children(self.spark, self._folder(batch_id))
                ),
                -1,
            )
        )

    def _folder(self, batch_id: int) -> str:
        return files.join(self.path, f"{BATCH_ID_COLUMN}={batch_id}")

    def _read(self, path: str, schema: str) -> DataFrame:
        if not files.exists(self.spark, path):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)


class RunningTotals:
    """Running sums by key. Each batch stores the previous batch's totals plus its own, so replays are idempotent."""

    def __init__(self, spark: SparkSession, path: str, keys: str, sums: str):
        self._log = BatchLog(spark, path, f"{keys}, {sums}")
        self._keys = StructType.fromDDL(keys).names
        self._sums = StructType.fromDDL(sums).names

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        combined_df = self._log.read_batch(batch_id - 1).unionByName(increments_df)
        self._log.write(
            combined_df.groupBy(*self._keys).agg(
                *(F.sum(name).alias(name) for name in self._sums)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._log.read_latest()
