"""Stratified and time-based splits into training and holdout sets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.dates import add_months
from riskloom.operators.frames import stack
from riskloom.operators.joins import join_summary, build_lookup_table

_HASH_BUCKET_BITS = 16


def stratified_split(
    df: DataFrame, keys: Sequence[str], test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a train/test ``split`` column, with exactly ``round(test_fraction * n)`` of each label's n rows in test.

    Rows are ordered by a seeded hash of the unique ``keys``, so the result is independent of row order
    and partitioning. The lowest hashes go to test. To find the threshold without sorting a whole class,
    hashes are counted in 65,536 equal-width buckets and only the boundary bucket is ranked.
    """
    row_hash = F.xxhash64(F.lit(seed), *keys)
    sort_key = F.struct(row_hash.alias("draw"), *keys)
    hashed_df = df.select(
        "label",
        sort_key.alias("_ticket"),
        F.shiftright(row_hash, 64 - _HASH_BUCKET_BITS).alias("_bucket"),
    )
    label_window = Window.partitionBy("label")
    test_count = F.round(F.sum("count").over(label_window) * test_fraction)
    preceding_count = F.sum("count").over(label_window.orderBy("_bucket")) - F.col(
        "count"
    )
    boundary_buckets_df = (
        hashed_df.groupBy("label", "_bucket")
        .count()
        .withColumn("_places_left", test_count - preceding_count)
        .filter(F.col("_places_left").between(1, F.col("count")))
    )
    thresholds_df = (
        hashed_df.join(build_lookup_table(boundary_buckets_df), ["label", "_bucket"])
        .withColumn("_place", F.row_number().over(label_window.orderBy("_ticket")))
        .filter(F.col("_place") == F.col("_places_left"))
        .select("label", F.col("_ticket").alias("_last_ticket"))
    )
    split = F.when(sort_key <= F.col("_last_ticket"), "test").otherwise("train")
    return (
        join_summary(df, build_lookup_table(thresholds_df), ["label"], "left")
        .withColumn("split", split)
        .drop("_last_ticket")
    )


@dataclass(frozen=True)
class SplitWindow:
    """A named date range, inclusive at both ends."""

    name: str
    start: date
    end: date


def build_rolling_windows(
    run_date: date, months: Mapping[str, int]
) -> list[SplitWindow]:
    """Build consecutive windows of monthly snapshots, oldest first, with the last ending on ``run_date``."""
    windows, end = [], run_date
    for name, num_months in reversed(list(months.items())):
        start = add_months(end, 1 - num_months)
        windows.insert(0, SplitWindow(name, start, end))
        end = add_months(start, -1)
    return windows


def assign_window(date_col: Column, windows: Sequence[SplitWindow]) -> Column:
    """Return the name of the window containing the date, or null if the date is null or outside every window."""
    sorted_windows = sorted(windows, key=lambda window: window.start)
    for earlier, later in pairwise(sorted_windows):
        if earlier.end >= later.start:
            raise ValueError(f"windows {earlier.name} and {later.name} overlap")
    return F.coalesce(
        *(
            F.when(date_col.between(window.start, window.end), window.name)
            for window in windows
        )
    )


def temporal_split(
    df: DataFrame, date_col: str, windows: Sequence[SplitWindow]
) -> DataFrame:
    """Keep rows within a window and add its name as ``split``. The overall date range is pushed down to the scan."""
    row_date = F.col(date_col)
    in_range_df = df.filter(
        row_date.between(
            min(window.start for window in windows),
            max(window.end for window in windows),
        )
    )
    return in_range_df.withColumn("split", assign_window(row_date, windows)).filter(
        F.col("split").isNotNull()
    )


def summarize_windows(
    df: DataFrame, split_col: str, windows: Sequence[SplitWindow]
) -> DataFrame:
    """Return the size and default rate of every window, even if empty. ``split_col`` holds each row's window name."""

    def build_summary(window: SplitWindow) -> dict[str, object]:
        label = F.when(F.col(split_col) == window.name, F.col("label"))
        return {
            "split": window.name,
            "start_date": window.start,
            "end_date": window.end,
            "loan_count": F.count(label),
            "default_count": F.count_if(label == 1),
            "default_rate": F.avg(label),
        }

    return df.select(stack(map(build_summary, windows)))
