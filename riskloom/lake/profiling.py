"""Data profiling reports for deciding how to parse raw feeds."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.dates import EXTRACT_DATE
from riskloom.functions.parsing import detect_date_format, feed_date, infer_value_type
from riskloom.functions.sql import literal, quoted
from riskloom.functions.validity import is_valid_date
from riskloom.operators.frames import create_local_df, union_by_name
from riskloom.schemas import Feed

VALUE_TYPES = ("missing", "whole", "decimal", "date", "other")


def _count_values(
    df: DataFrame, feed_name: str, columns: list[str], value_expr: str
) -> DataFrame:
    """Return per-column value counts of ``value_expr``, a SQL expression over each cell's ``text``.

    Groups by column position rather than name to keep the key small in this expensive aggregation.
    """
    cells = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (position, text)"
    )
    names_expr = f"array({', '.join(map(literal, columns))})"
    counts = cells.groupBy("position", F.expr(value_expr).alias("value")).count()
    return counts.selectExpr(
        f"{literal(feed_name)} AS feed",
        f"{names_expr}[position] AS column_name",
        "value",
        "count",
    )


def infer_column_types(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Infer the narrowest type that fits all values in each string column, and report the counts per type."""
    spark = next(iter(feeds.values())).sparkSession
    feed_counts = [
        _count_values(df, name, df.columns, infer_value_type("text"))
        for name, df in feeds.items()
    ]
    # List every column explicitly so that empty feeds still appear in the report.
    feed_columns = [
        (name, column) for name, df in feeds.items() for column in df.columns
    ]
    counts = (
        union_by_name(
            [
                *feed_counts,
                create_local_df(spark, feed_columns, "feed string, column_name string"),
            ]
        )
        .groupBy("feed", "column_name")
        .agg(
            *(
                F.expr(
                    f"sum(if(value = '{value_type}', count, 0)) AS {value_type}_count"
                )
                for value_type in VALUE_TYPES
            )
        )
    )
    integer_count, decimal_count, date_count, other_count = (
        F.col(f"{value_type}_count") for value_type in VALUE_TYPES[1:]
    )
    non_missing_count = integer_count + decimal_count + date_count + other_count
    return counts.withColumn(
        "inferred_type",
        F.when(non_missing_count == 0, "text")
        .when(non_missing_count == integer_count, "whole")
        .when(non_missing_count == integer_count + decimal_count, "decimal")
        .when(non_missing_count == date_count, "date")
        .otherwise("text"),
    )


def audit_dates(
    feeds: Mapping[Feed, DataFrame], as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report the row count, valid count and date range for each date column and format.

    Date columns have low cardinality, so values are counted first and each distinct string is parsed only once.
    """
    parsed_date, count = F.col("day"), F.col("count")
    return (
        union_by_name(
            _count_values(df, feed.name, feed.columns_of("date"), "text")
            for feed, df in feeds.items()
        )
        .withColumn("day", F.expr(feed_date("value")))
        .groupBy(
            "feed",
            "column_name",
            F.expr(detect_date_format("value")).alias("date_format"),
        )
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(
                F.when(F.expr(is_valid_date("day", as_of)), count).otherwise(0)
            ).alias("valid_count"),
            F.min(parsed_date).alias("min_date"),
            F.max(parsed_date).alias("max_date"),
        )
    )
