"""Read and overwrite whole tables, each stored as the Parquet dataset ``<folder>/<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.schemas import FEEDS, TABLE_SCHEMAS, Feed
from riskloom.session import map_concurrently, tuned
from riskloom.sources import files
from riskloom.sources.csv_feeds import EXTRA_FIELDS_COLUMN


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return files.exists(spark, table_path(folder, name))


def _require_table_path(spark: SparkSession, folder: str, name: str) -> str:
    if not has_table(spark, folder, name):
        raise MissingInputError(f"there is no table {name} in {folder}")
    return table_path(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.parquet(_require_table_path(spark, folder, name))


def read_feeds(spark: SparkSession, folder: str) -> dict[Feed, DataFrame]:
    """Read the tables for all four feeds."""
    return map_concurrently(
        spark,
        FEEDS,
        lambda feed: read_table(spark, folder, feed.name).drop(EXTRA_FIELDS_COLUMN),
    )


def read_table_with_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw feed or model table with its declared schema, avoiding schema inference from Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        _require_table_path(spark, folder, name)
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan with few splits across all cores, ahead of expensive per-row work.

    A scan with enough partitions to keep the cores busy is returned unchanged.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if 2 * scan_df.rdd.getNumPartitions() > parallelism
        else scan_df.repartition(parallelism, "_metadata.row_index")
    )


def replace_table(
    rows: DataFrame, folder: str, name: str, compression: str | None = None
) -> DataFrame:
    """Overwrite a table and read it back."""
    path = table_path(folder, name)
    with tuned(rows.sparkSession):
        rows.write.parquet(path, mode="overwrite", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, tables, lambda name: replace_table(tables[name], folder, name)
    )
