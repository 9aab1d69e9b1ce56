"""Date-partitioned tables whose snapshots can be read and overwritten independently."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.functions.metrics import null_to_false
from riskloom.functions.periods import truncate_to_month
from riskloom.functions.sql import quoted
from riskloom.operators.frames import collect_bounded, create_local_df
from riskloom.session import tuned
from riskloom.sources import files
from riskloom.sources.csv_feeds import CSV_OPTIONS, FAST_GZIP_OPTIONS

# Maximum snapshots a task writes concurrently. Beyond this it falls back to sorting its rows, which may spill.
MAX_OPEN_FILES = 64

# Inputs below this size are cheap to shuffle, and shuffling them produces fewer files.
LARGE_INPUT_BYTES = 8 << 20

# Every open Parquet file buffers a row group in memory.
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd", "parquet.block.size": str(8 << 20)},
    "csv": FAST_GZIP_OPTIONS,
}

_MONTH_COLUMN = "stored_month"
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class SnapshotTable:
    """A dataset partitioned by the day in ``date_column``, or by its month if ``monthly``.

    ``split_by`` names an additional partition column, such as the model. Without a
    ``declared_schema``, the schema evolves to include every column ever written to the table.
    """

    spark: SparkSession
    path: str
    date_column: str = "snapshot_date"
    monthly: bool = False
    split_by: str | None = None
    file_format: str = "parquet"
    declared_schema: str | None = None

    def exists(self) -> bool:
        return bool(files.list_children(self.spark, self._schema_journal))

    def dates(self) -> list[date]:
        """Return the stored snapshot dates in order, including those of truncated snapshots."""
        return sorted(
            {
                date.fromisoformat(_parse_partition_value(folder))
                for folder in self._folders(None)
            }
        )

    def covers(self, dates: Iterable[date], date_column: str) -> Column:
        """Return a predicate that is true when ``date_column`` falls in the snapshot of any of ``dates``."""
        return self._among(self._snapshot_of(date_column), dates)

    def read(
        self,
        dates: Sequence[date] | None = None,
        since: date | None = None,
        until: date | None = None,
    ) -> DataFrame:
        """Read the snapshots for ``dates`` or an inclusive date range, without listing files in other partitions."""
        schema = self._stored_schema()
        if schema is None:
            raise MissingInputError(f"nothing is stored in {self.path}")
        paths = [self.path]
        if dates is not None or since or until:
            paths = self._folders(dates, since or date.min, until or date.max)
        if paths:
            with tuned(
                self.spark,
                {
                    _LISTING_PARALLELISM_SETTING: str(
                        self.spark.sparkContext.defaultParallelism
                    )
                },
            ):
                rows = self.spark.read.load(
                    paths, self.file_format, schema, basePath=self.path, **self._options
                )
        else:
            rows = create_local_df(self.spark, [], schema.toNullable().toDDL())
        if self.monthly and (since or until):
            rows = rows.filter(
                f"{self.date_column} BETWEEN DATE '{since or date.min}' AND DATE '{until or date.max}'"
            )
        return rows.selectExpr(
            *(quoted(name) for name in schema.names if name != _MONTH_COLUMN)
        )

    def cluster(
        self, rows: DataFrame, date_expr: str, dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Cluster rows by snapshot using the SQL expression ``date_expr``, optionally only for ``dates``.

        :meth:`replace` clusters automatically. Call this earlier if the rows are about to get much wider.
        For large inputs, the few snapshots big enough to justify a file per task skip the shuffle.
        """
        rows = rows.withColumn("_snapshot", F.expr(self._snapshot_of(date_expr)))
        filtered_df = (
            rows if dates is None else rows.filter(self._among("_snapshot", dates))
        )
        large_snapshots = (
            _find_large_snapshots(filtered_df) if is_large_scan(rows) else []
        )
        skip_shuffle = (
            self._among("_snapshot", large_snapshots) if large_snapshots else None
        )
        return rebalance(filtered_df, "_snapshot", skip_shuffle).drop("_snapshot")

    def replace(
        self,
        rows: DataFrame,
        dates: Sequence[date] | None = None,
        clustered: bool = False,
        superseded: Sequence[date] = (),
        splits: Collection[str] | None = None,
    ) -> None:
        """Overwrite the snapshots present in ``rows`` and leave all others untouched.

        If ``dates`` is given, rows outside those snapshots are ignored. A snapshot in ``dates`` or ``superseded``
        that receives no rows is truncated, for every ``split_by`` value or only those in ``splits``. Unless the
        rows are already ``clustered`` by snapshot, they are rebalanced, which splits a skewed snapshot across
        many tasks and writes a small one as a single file.
        """
        rows = self._conform(
            rows if dates is None else rows.filter(self.covers(dates, self.date_column))
        )
        target_dates = [*(dates or ()), *superseded]
        existing_files = {
            folder: files.find_any_child(self.spark, folder)
            for folder in (self._folders(target_dates) if target_dates else ())
            if splits is None
            or _parse_partition_value(folder.rpartition("/")[0]) in splits
        }
        self._write(rows, self.path, clustered, "dynamic")
        # Dynamic overwrite skips partitions with no new rows. Detect them by a leftover file and truncate them.
        for folder, file_name in existing_files.items():
            if file_name and files.exists(self.spark, files.join(folder, file_name)):
                empty_df = rows.drop(*self._partitions).limit(0)
                empty_df.write.save(
                    folder, self.file_format, mode="overwrite", **self._options
                )

    def append_once(self, rows: DataFrame, staging_dir: str) -> None:
        """Append rows to their snapshots. Calls with the same ``staging_dir`` are idempotent.

        Rows are fully staged before being moved into the table, so a retry only moves the remaining files.
        """
        staged_path = files.join(staging_dir, "rows")
        marker_path = files.join(staging_dir, "complete.json")
        if not files.exists(self.spark, marker_path):
            self._write(self._conform(rows), staged_path, False, "static")
            files.write_json(self.spark, marker_path, True)
        files.move_files(self.spark, staged_path, self.path, len(self._partitions))

    def _write(
        self, rows: DataFrame, path: str, clustered: bool, overwrite_mode: str
    ) -> None:
        writer = (
            rows if clustered else rows.hint("rebalance", *self._partitions)
        ).write.partitionBy(*self._partitions)
        writer = writer.options(**_WRITE_OPTIONS.get(self.file_format, {}))
        # Opening a file has a fixed cost regardless of its size, so avoid coalescing small partitions.
        with tuned(
            rows.sparkSession,
            {
                _MIN_PARTITION_SIZE_SETTING: "1k",
                _MAX_WRITERS_SETTING: str(MAX_OPEN_FILES),
            },
        ):
            writer.save(
                path,
                self.file_format,
                "overwrite",
                partitionOverwriteMode=overwrite_mode,
                **self._options,
            )

    @property
    def _partitions(self) -> list[str]:
        return [name for name in (self.split_by, self._folder_column) if name]

    @property
    def _folder_column(self) -> str:
        return _MONTH_COLUMN if self.monthly else self.date_column

    @property
    def _options(self) -> dict[str, str]:
        return {"csv": CSV_OPTIONS, "json": {"ignoreNullFields": "false"}}.get(
            self.file_format, {}
        )

    @property
    def _schema_journal(self) -> str:
        return files.join(self.path, "_schema")

    def _snapshots(self, dates: Iterable[date]) -> list[date]:
        return sorted({day.replace(day=1) if self.monthly else day for day in dates})

    def _snapshot_of(self, date_expr: str) -> str:
        return f"trunc({date_expr}, 'month')" if self.monthly else date_expr

    def _among(self, snapshot_expr: str, dates: Iterable[date]) -> Column:
        date_literals = ", ".join(
            f"DATE '{snapshot_date}'" for snapshot_date in self._snapshots(dates)
        )
        return F.expr(
            f"{snapshot_expr} IN ({date_literals})" if date_literals else "false"
        )

    def _stored_schema(self) -> StructType | None:
        schema_json = files.read_last_journal_entry(self.spark, self._schema_journal)
        return StructType.fromJson(schema_json) if schema_json else None

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the declared schema, or the stored schema plus any new columns, and save that schema.

        The saved schema makes an empty table readable and avoids inferring the schema from every file.
        """
        if self.monthly:
            rows = rows.withColumn(_MONTH_COLUMN, truncate_to_month(self.date_column))
        stored_schema = self._stored_schema() or StructType()
        new_fields = [
            field for field in rows.schema if field.name not in stored_schema.names
        ]
        schema = (
            StructType.fromDDL(self.declared_schema)
            if self.declared_schema
            else StructType([*stored_schema, *new_fields])
        )
        if schema.names != stored_schema.names:
            files.append_journal(self.spark, self._schema_journal, schema.jsonValue())
        return (
            rows
            if schema.simpleString() == rows.schema.simpleString()
            else rows.to(schema.toNullable())
        )

    def _folders(
        self,
        dates: Sequence[date] | None,
        since: date = date.min,
        until: date = date.max,
    ) -> list[str]:
        """List the partition folders that overlap the date range, restricted to ``dates`` if given."""
        requested_snapshots = (
            None if dates is None else set(map(str, self._snapshots(dates)))
        )
        start_date = str(self._snapshots([since])[0])
        end_date = str(until)

        def list_child_paths(parent: str) -> list[str]:
            return [
                files.join(parent, name)
                for name in files.list_children(self.spark, parent)
            ]

        def is_requested(snapshot: str) -> bool:
            return start_date <= snapshot <= end_date and (
                requested_snapshots is None or snapshot in requested_snapshots
            )

        parents = list_child_paths(self.path) if self.split_by else [self.path]
        return [
            folder
            for parent in parents
            for folder in list_child_paths(parent)
            if is_requested(_parse_partition_value(folder))
        ]


def is_large_scan(rows: DataFrame) -> bool:
    """Return whether the input files total at least ``LARGE_INPUT_BYTES`` with enough splits to keep the cores busy."""
    spark = rows.sparkSession
    cumulative_sizes = accumulate(
        files.size(spark, unquote(path)) for path in rows.inputFiles()
    )
    is_large = any(size >= LARGE_INPUT_BYTES for size in cumulative_sizes)
    return (
        is_large
        and 2 * rows.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    )


def rebalance(
    rows: DataFrame, partition_column: str, staying: Column | None = None
) -> DataFrame:
    """Rebalance rows by ``partition_column``. Rows matching the ``staying`` predicate skip the shuffle."""
    if staying is None:
        return rows.hint("rebalance", partition_column)
    return rows.filter(staying).unionByName(
        rebalance(rows.filter(~null_to_false(staying)), partition_column)
    )


def _find_large_snapshots(rows: DataFrame) -> list[date]:
    """Return snapshots with over ``1 / MAX_OPEN_FILES`` of the rows. Fewer than ``MAX_OPEN_FILES`` can qualify."""
    counts_df = rows.groupBy("_snapshot").count()
    large_snapshots_df = counts_df.filter(
        F.col("count") * MAX_OPEN_FILES > counts_df.select(F.sum("count")).scalar()
    )
    return [
        snapshot_date
        for snapshot_date, _ in collect_bounded(large_snapshots_df, "full snapshots")
        if snapshot_date
    ]


def _parse_partition_value(folder: str) -> str:
    """Parse the value from a partition path. Nulls and empty strings share a partition, parsed as an empty string."""
    return unquote(folder.rpartition("=")[2].replace("__HIVE_DEFAULT_PARTITION__", ""))


def union_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet snapshots, merging their schemas by column name. Missing columns are null."""
    return spark.read.parquet(path, mergeSchema=True)
