"""Median imputation for numeric columns."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.frames import stack
from riskloom.schemas import Feed
from riskloom.session import run_concurrently
from riskloom.sources.tables import replace_table


def fill_nulls(rows: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill each column's nulls, preserving its type. Columns with a ``None`` fill value are left unchanged."""
    return rows.fillna(
        {name: value for name, value in fill_values.items() if value is not None}
    )


def _impute_table(
    rows: DataFrame,
    columns: Sequence[str],
    folder: str,
    name: str,
    relative_error: float,
) -> DataFrame:
    accuracy = round(1 / relative_error)
    stat_exprs = [
        F.struct(
            F.count(column).alias("filled"),
            F.percentile_approx(column, 0.5, accuracy).cast("double").alias("median"),
        )
        for column in columns
    ]
    column_stats = dict(zip(columns, rows.agg(*stat_exprs).first()))
    imputed_df = replace_table(
        fill_nulls(rows, {column: column_stats[column].median for column in columns}),
        folder,
        name,
    )
    return imputed_df.select(
        stack(
            {
                "column_name": column,
                "value_count": F.lit(stats.filled).cast("bigint"),
                "null_count": F.count("*") - stats.filled,
                "fill_value": F.lit(stats.median).cast("double"),
                "nulls_after": F.count("*") - F.count(column),
            }
            for column, stats in column_stats.items()
        )
    )


def impute_feeds(
    typed_feeds: Mapping[Feed, DataFrame],
    output_dir: str,
    relative_error: float = 0.001,
) -> DataFrame:
    """Write each feed with numeric nulls imputed by approximate medians and return a per-column report.

    Uses one mergeable quantile sketch per column to compute all of a feed's medians in a single scan.
    """
    spark = next(iter(typed_feeds.values())).sparkSession
    jobs = [
        partial(
            _impute_table,
            df,
            feed.columns_of("int", "double"),
            output_dir,
            feed.name,
            relative_error,
        )
        for feed, df in typed_feeds.items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, jobs))
