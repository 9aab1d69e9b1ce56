"""Bronze layer: raw CSV feeds, ingested as full tables or date-partitioned snapshots.

An additional ``_overlong_record`` column keeps the raw text of any record with more fields than the header.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.functions.parsing import feed_date
from riskloom.functions.periods import next_run_date
from riskloom.functions.sql import literal, quoted
from riskloom.lake.layout import Lake
from riskloom.operators.casting import with_pushdown_barrier
from riskloom.operators.frames import create_local_df, union_by_name
from riskloom.schemas import FEEDS, Feed
from riskloom.session import map_concurrently
from riskloom.sources.csv_feeds import EXTRA_FIELDS_COLUMN, Source, read_records
from riskloom.sources.snapshots import MAX_OPEN_FILES, rebalance, is_large_scan
from riskloom.sources.tables import replace_table

log = logging.getLogger(__name__)


def _warn_on_extra_fields(feed_name: str, bronze_df: DataFrame) -> DataFrame:
    """Log a warning if any stored records have extra fields, and return only the feed's columns."""
    if malformed_count := bronze_df.filter(
        F.col(EXTRA_FIELDS_COLUMN).isNotNull()
    ).count():
        log.warning(
            "%d records of %s have more fields than the header; see bronze column %s",
            malformed_count,
            feed_name,
            EXTRA_FIELDS_COLUMN,
        )
    return bronze_df.drop(EXTRA_FIELDS_COLUMN)


def ingest_feeds(
    spark: SparkSession, source: Source, bronze_dir: str, skip_missing: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the bronze tables with the feeds from ``source``, stored as string columns in gzip Parquet.

    A missing feed fails the job before anything is overwritten, unless ``skip_missing`` is set.
    """
    raw_dfs = {}
    for feed in FEEDS:
        try:
            raw_dfs[feed.name] = read_records(
                spark, source, feed.name, feed.text_schema
            )
        except MissingInputError as exc:
            if not skip_missing:
                raise
            log.warning("skipped: %s", exc)

    def ingest_feed(feed_name: str) -> DataFrame:
        return _warn_on_extra_fields(
            feed_name, replace_table(raw_dfs[feed_name], bronze_dir, feed_name, "gzip")
        )

    return map_concurrently(spark, raw_dfs, ingest_feed)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals for each raw table, to reconcile a load with its source."""

    def compute_control_totals(feed_name: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{literal(name)}, count(*), count({quoted(name)}), coalesce(sum(length({quoted(name)})), 0)"
            for name in df.columns
        )
        stack_expr = f"stack({len(df.columns)}, {stack_args}) AS (column_name, row_count, filled_count, total_chars)"
        return df.selectExpr(f"{literal(feed_name)} AS feed", stack_expr)

    return union_by_name(
        compute_control_totals(feed_name, df) for feed_name, df in tables.items()
    )


def ingest_snapshots(
    lake: Lake,
    source: Source,
    feed: Feed,
    *snapshot_dates: date,
    date_column: str = "snapshot_date",
    opening: date | None = None,
) -> None:
    """Write the feed as one gzipped CSV snapshot per date, in a single job.

    If ``opening`` (the initial monthly run date) is set, each snapshot also includes rows dated since the previous
    run, and the initial snapshot includes all earlier rows. Dates are normalised to ``yyyy-MM-dd``. A feed with no
    date column is copied in full to every snapshot. Large feeds are written by the scan tasks to avoid a shuffle.
    """
    df = read_records(lake.spark, source, feed.name)
    run_date = F.col("run_date")
    skip_shuffle = len(snapshot_dates) < MAX_OPEN_FILES and is_large_scan(df)
    if date_column in df.columns:
        df = with_pushdown_barrier(
            df.withColumn("run_date", F.expr(feed_date(date_column))), "run_date"
        )
        df = df.withColumn(date_column, run_date.cast("string"))
    else:
        df = df.withColumn("run_date", F.explode(F.lit(list(snapshot_dates))))
    if opening:
        df = df.withColumn(
            "run_date",
            F.when(run_date < opening, opening).otherwise(next_run_date("run_date")),
        )
    if skip_shuffle and opening and date_column in df.columns:
        # Rebalance the many dates between runs; otherwise every task would write a small silver file for each.
        df = rebalance(
            df, "run_date", staying=F.col(date_column) == run_date.cast("string")
        )
    lake.bronze(feed).replace(df, snapshot_dates, clustered=skip_shuffle)
    _warn_on_extra_fields(feed.name, lake.bronze(feed).read(snapshot_dates))


def describe_snapshots(lake: Lake, snapshot_dates: Sequence[date]) -> DataFrame:
    """Count rows and distinct customers per feed and snapshot date. Empty snapshots report zeros."""
    snapshot_dfs = [
        lake.bronze(feed)
        .read(snapshot_dates)
        .select(F.lit(feed.name).alias("feed"), "run_date", "customer_id")
        for feed in FEEDS
    ]
    counts_df = (
        union_by_name(snapshot_dfs)
        .groupBy("feed", F.col("run_date").alias("snapshot_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    expected_keys = [
        (feed.name, snapshot_date) for feed in FEEDS for snapshot_date in snapshot_dates
    ]
    spine_df = create_local_df(
        lake.spark, expected_keys, "feed string, snapshot_date date"
    )
    return spine_df.join(counts_df, ["feed", "snapshot_date"], "left").fillna(0)
