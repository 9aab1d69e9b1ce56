"""Join helpers for skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.frames import pin, union_by_name

# Hot key threshold: a single task can comfortably sort this many rows for one key.
HOT_KEY_ROWS = 1_000_000

# Lets tables co-partitioned by one key join on that key plus other columns without another shuffle.
# Spark cannot split a hot key in such a join.
KEEP_PARTITIONING_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_KEY_HASH = "_key_hash"
_HOT_KEY_SAMPLE_ROWS = 1_000


def has_hot_key(
    dfs: Iterable[DataFrame], key: str, hot_rows: int = HOT_KEY_ROWS
) -> bool:
    """Estimate from a sample whether any key has more than ``hot_rows`` rows across all DataFrames."""
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / hot_rows)
    counts = (
        union_by_name(df.select(key) for df in dfs)
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
    )
    return not counts.filter(F.col("count") > fraction * hot_rows).isEmpty()


def splittable_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing downstream
    relies on the join's partitioning. That excludes the common case of joining to an aggregate on the same
    keys. Adding a hash of the keys to the join restores both conditions and gives a numeric leading sort key.
    """
    key_hash = F.xxhash64(*join_keys)
    hashed_left = left.withColumn(_KEY_HASH, key_hash)
    hashed_right = right.withColumn(_KEY_HASH, key_hash)
    return hashed_left.join(hashed_right, [_KEY_HASH, *join_keys], how).drop(_KEY_HASH)


def splittable_join_condition(left: str, right: str, salt: str = "") -> Column:
    """Build a key equality condition for a custom join, with the same skew handling as :func:`splittable_join`."""
    return (F.xxhash64(left, F.lit(salt)) == F.xxhash64(right, F.lit(salt))) & (
        F.col(left) == F.col(right)
    )


def build_lookup_table(summary: DataFrame) -> DataFrame:
    """Materialize a per-group summary for :func:`join_summary`: broadcast it if small, else write a scratch table."""
    return pin(summary, F.broadcast)


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary. Keys use null-safe equality to match ``groupBy`` semantics."""
    key_aliases = {key: f"_summary_{key}" for key in join_keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
