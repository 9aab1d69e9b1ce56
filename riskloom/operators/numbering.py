"""Consecutive row numbering in sort order for DataFrames of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.frames import materialize_if_small
from riskloom.operators.joins import join_summary, build_lookup_table
from riskloom.sources.scratch import materialize


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each group, ordered by ``order_col``.

    Small inputs use a window function. Larger ones use a distributed sort and are numbered within
    each range partition. That result is materialized, because a retry could choose different range
    boundaries, and each partition is then offset by the number of preceding rows in the group.
    """
    local_df = materialize_if_small(df)
    if local_df is not None:
        return local_df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(order_col))
            .cast("bigint")
            - 1,
        )
    sorted_df = materialize(
        df.orderBy(*keys, order_col).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("_rows")
    offsets = (
        sorted_df.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(*keys, "_range", (preceding_count - F.col("_first")).alias("_offset"))
    )
    joined = join_summary(sorted_df, build_lookup_table(offsets), [*keys, "_range"])
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(output_col)
    )
