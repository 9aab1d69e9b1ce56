"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key. Nulls sort lowest; other columns break ties.

    Partial aggregation reduces hot keys before the shuffle, and the result never depends on row order.
    Spark uses a sort-based aggregate, which is much faster on a leading hash than on IDs with a common prefix.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_rows = df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("winner")
    )
    return max_rows.select(*keys, "winner.*").select(df.columns)
