"""Build gold tables for all dates directly from raw Parquet feeds, without persisting the silver layer."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.dates import EXTRACT_DATE
from riskloom.lake.feature_store import write_feature_store
from riskloom.lake.labels import build_past_due_labels
from riskloom.lake.layout import Lake
from riskloom.lake.silver import to_silver
from riskloom.schemas import FEEDS, FINANCIALS, LOANS
from riskloom.session import run_concurrently
from riskloom.sources.tables import (
    has_table,
    read_table_with_schema,
    repartition_small_scan,
)


def build_current_labels(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build the label store rows from the raw loan ledger."""
    return build_past_due_labels(
        to_silver(
            read_table_with_schema(spark, data_dir, LOANS.name), LOANS, as_of=as_of
        )
    )


def fill_label_store(lake: Lake, data_dir: str) -> None:
    lake.label_store.replace(build_current_labels(lake.spark, data_dir, lake.as_of))


def fill_feature_store(lake: Lake, data_dir: str) -> None:
    """Populate the feature store from the available feeds. Only the loan ledger is required."""
    available_feeds = [
        feed for feed in FEEDS if has_table(lake.spark, data_dir, feed.name)
    ]
    raw_dfs = {
        feed: read_table_with_schema(lake.spark, data_dir, feed.name)
        for feed in available_feeds
    }
    if FINANCIALS in raw_dfs:
        raw_dfs[FINANCIALS] = repartition_small_scan(raw_dfs[FINANCIALS])
    write_feature_store(
        lake, {feed: to_silver(df, feed, lake.as_of) for feed, df in raw_dfs.items()}
    )


def build_gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with populated feature and label stores."""
    lake = Lake.temporary(spark)
    run_concurrently(
        spark,
        [
            partial(fill_store, lake, data_dir)
            for fill_store in (fill_feature_store, fill_label_store)
        ],
    )
    return lake
