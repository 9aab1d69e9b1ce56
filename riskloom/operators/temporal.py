"""Point-in-time joins and aggregations that use only the data available as of a cutoff date.

Lookups first reduce both sides to one row per key and day, using partial aggregation before the
shuffle. This limits even a heavily skewed key to one row per calendar day.
Lookbacks deduplicate only the cutoffs and rely on adaptive query execution (AQE) to handle skew in the events.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.frames import alias_columns, union_by_name
from riskloom.operators.joins import splittable_join_condition, splittable_join
from riskloom.operators.latest import get_max_row_per_key

SNAPSHOT_DATE_COLUMN = "snapshot_date"


def _get_distinct_cutoffs(spine_df: DataFrame, key: str, cutoff_col: str) -> DataFrame:
    return spine_df.select(key, cutoff_col).distinct()


def _sums(value_exprs: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"sum({expr}) AS {name}") for name, expr in value_exprs.items()]


def _compute_daily_sums(
    events_df: DataFrame, key: str, value_exprs: Mapping[str, str]
) -> DataFrame:
    return events_df.groupBy(key, F.col(SNAPSHOT_DATE_COLUMN).alias("_day")).agg(
        *_sums(value_exprs)
    )


def _running_aggregates_at_cutoffs(
    spine_df: DataFrame,
    key: str,
    cutoff_col: str,
    daily_dfs: Sequence[DataFrame],
    aggregates: Mapping[str, Column],
    include_cutoff_day: bool,
) -> DataFrame:
    """Compute running aggregates per key in date order and return their values at each cutoff."""
    cutoffs_df = _get_distinct_cutoffs(spine_df, key, cutoff_col).withColumn(
        "_day", F.col(cutoff_col)
    )
    timeline_df = union_by_name([cutoffs_df, *daily_dfs])
    is_cutoff = F.col(cutoff_col).isNotNull()
    cumulative_window = (
        Window.partitionBy(F.xxhash64(key), key)
        .orderBy(
            F.asc_nulls_last("_day"), is_cutoff if include_cutoff_day else ~is_cutoff
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_aggregates = {
        name: aggregate.over(cumulative_window)
        for name, aggregate in aggregates.items()
    }
    return timeline_df.select(
        key, cutoff_col, *alias_columns(running_aggregates)
    ).filter(is_cutoff)


def as_of_join(
    spine_df: DataFrame,
    key: str,
    cutoff_col: str,
    histories: Mapping[str, DataFrame],
    cutoffs: DataFrame | None = None,
) -> DataFrame:
    """Add a struct column per named history, holding its latest row on or before the cutoff.

    Ties on the same date resolve to the greatest row, comparing columns in order with nulls lowest. The
    struct is null if no row matches. All histories share one pass over the spine, or over ``cutoffs``
    if given: a DataFrame with the same keys and cutoff dates that is cheaper to compute.
    """
    if not histories:
        return spine_df
    daily_dfs = [
        get_max_row_per_key(
            history_df.select(
                key,
                F.col(SNAPSHOT_DATE_COLUMN).alias("_day"),
                F.struct(*history_df.drop(key).columns).alias(name),
            ),
            [key, "_day"],
            [name],
        )
        for name, history_df in histories.items()
    ]
    aggregates = {name: F.last(name, ignorenulls=True) for name in histories}
    latest_df = _running_aggregates_at_cutoffs(
        cutoffs or spine_df,
        key,
        cutoff_col,
        daily_dfs,
        aggregates,
        include_cutoff_day=True,
    )
    return splittable_join(spine_df, latest_df, [key, cutoff_col], "left")


def sum_before_cutoff(
    spine_df: DataFrame,
    key: str,
    cutoff_col: str,
    events_df: DataFrame,
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """Add the sum of each SQL expression over the key's events strictly before the cutoff, or null if none exist."""
    daily_df = _compute_daily_sums(events_df, key, value_exprs)
    aggregates = {name: F.sum(name) for name in value_exprs}
    totals_df = _running_aggregates_at_cutoffs(
        spine_df, key, cutoff_col, [daily_df], aggregates, include_cutoff_day=False
    )
    return splittable_join(spine_df, totals_df, [key, cutoff_col], "left")


def _join_lookbacks(
    events_df: DataFrame,
    date_col: str,
    spine_df: DataFrame,
    key: str,
    cutoff_col: str,
    lookback_days: int,
    how: str,
) -> DataFrame:
    """Join events to the distinct cutoffs (as ``_cutoff``) that fall 0 to ``lookback_days`` days after them.

    Dates are grouped into bins the size of the lookback window. Each window overlaps at most two
    bins, so the range join becomes an equi-join regardless of the length of the history.
    """

    def to_date_bin(date_expr: Column) -> Column:
        return F.floor(F.unix_date(date_expr) / (lookback_days + 1))

    overlapping_bins = F.sequence(
        to_date_bin(F.date_sub(cutoff_col, lookback_days)),
        to_date_bin(F.col(cutoff_col)),
    )
    lookbacks_df = (
        _get_distinct_cutoffs(spine_df, key, cutoff_col)
        .select(key, cutoff_col, F.explode(overlapping_bins))
        .toDF("_key", "_cutoff", "_block")
    )
    # AQE won't split a skewed join whose partitioning the next join reuses, so salt the hash by join type.
    same_key_and_bin = splittable_join_condition(key, "_key", salt=how) & (
        to_date_bin(F.col(date_col)) == F.col("_block")
    )
    return events_df.join(
        lookbacks_df,
        same_key_and_bin & F.datediff("_cutoff", date_col).between(0, lookback_days),
        how,
    )


def filter_events_in_lookback(
    spine_df: DataFrame,
    key: str,
    cutoff_col: str,
    events_df: DataFrame,
    date_col: str,
    lookback_days: int,
) -> DataFrame:
    """Return the events whose ``date_col`` falls in the lookback window of any spine row with the same key."""
    return _join_lookbacks(
        events_df, date_col, spine_df, key, cutoff_col, lookback_days, "left_semi"
    )


def sum_in_lookback(
    spine_df: DataFrame,
    key: str,
    cutoff_col: str,
    events_df: DataFrame,
    value_exprs: Mapping[str, str],
    lookback_days: int,
) -> DataFrame:
    """Add the sum of each SQL expression over the key's events 0 to ``lookback_days`` days before the cutoff.

    The raw events are shuffled once, and the expressions are evaluated after the shuffle.
    """
    totals_df = (
        _join_lookbacks(
            events_df,
            SNAPSHOT_DATE_COLUMN,
            spine_df,
            key,
            cutoff_col,
            lookback_days,
            "inner",
        )
        .groupBy(key, F.col("_cutoff").alias(cutoff_col))
        .agg(*_sums(value_exprs))
    )
    return splittable_join(spine_df, totals_df, [key, cutoff_col], "left")


def history_join(
    spine_df: DataFrame,
    key: str,
    cutoff_col: str,
    history_df: DataFrame,
    date_alias: str,
) -> DataFrame:
    """Left join each spine row to all of its key's history rows dated on or before the cutoff.

    The history's date is renamed to ``date_alias``; spine columns take precedence in other name conflicts.
    A history without a date column is always effective. The outer join is implemented as an inner join
    unioned with the unmatched rows, because only then can AQE split keys that are skewed in the history.
    """
    effective_date = (
        F.col(SNAPSHOT_DATE_COLUMN)
        if SNAPSHOT_DATE_COLUMN in history_df.columns
        else F.lit("0001-01-01").cast("date")
    )
    history_cols = [
        name
        for name in history_df.columns
        if name not in (*spine_df.columns, SNAPSHOT_DATE_COLUMN)
    ]
    dated_history_df = history_df.select(
        key, effective_date.alias(date_alias), *history_cols
    )
    is_effective = F.col(date_alias) <= F.col(cutoff_col)
    matched_df = splittable_join(spine_df, dated_history_df, [key]).filter(is_effective)
    earliest_df = dated_history_df.groupBy(key).agg(F.min(date_alias).alias(date_alias))
    unmatched_df = splittable_join(spine_df, earliest_df, [key], "left").filter(
        ~is_effective | is_effective.isNull()
    )
    joined_df = matched_df.unionByName(
        unmatched_df.drop(date_alias), allowMissingColumns=True
    )
    return (
        joined_df
        if SNAPSHOT_DATE_COLUMN in history_df.columns
        else joined_df.drop(date_alias)
    )
