"""Exact medians for groups of any size.

Spark's exact percentile collects every distinct value of a group in one task. This module first uses
mergeable quantile sketches to find a range guaranteed to contain the middle values. Clamping all values
to that range preserves the median and bounds the number of distinct values in the exact aggregate.
The data is scanned a few times but never shuffled. One sketch pass handles up to about 30 million
values per group, and each additional pass raises that limit by a factor of about 100.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.frames import collect_bounded, unpivot_numeric
from riskloom.operators.joins import join_summary, build_lookup_table

MAX_VALUES_IN_RANGE = 250_000

_CLAMPED_COLUMN = "_near_median"
_CLAMP_DIRECTION_COLUMN = "_moved_by_clamping"
_QUANTILE_STEPS = 1000
_QUANTILE_FRACTIONS = ",".join(
    str(step / _QUANTILE_STEPS) for step in range(_QUANTILE_STEPS + 1)
)
# The sketch error is at most half a step; the range is widened by this many steps on each side.
_SAFETY_STEPS = 2


def median() -> Column:
    """Return the median aggregate for :func:`prepare_median` output. Even counts average the two middle values."""
    return _with_clamp_check(f"median({_CLAMPED_COLUMN})")


def lower_median() -> Column:
    """Return the median aggregate for :func:`prepare_median` output. Even counts use the lower middle value."""
    return _with_clamp_check(
        f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {_CLAMPED_COLUMN})"
    )


def _with_clamp_check(agg_expr: str) -> Column:
    """Guard ``agg_expr`` with a check that clamping preserved the median: under half the values clamped per side."""
    max_clamped = f"greatest(count_if({_CLAMP_DIRECTION_COLUMN} > 0), count_if({_CLAMP_DIRECTION_COLUMN} < 0))"
    error_expr = "raise_error('a quantile sketch exceeded its error bound')"
    return F.expr(
        f"if(2 * {max_clamped} < greatest(count({_CLAMPED_COLUMN}), 1), {agg_expr}, {error_expr})"
    )


def prepare_median(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    max_values: int = MAX_VALUES_IN_RANGE,
) -> DataFrame:
    """Add the helper columns for ``groupBy(*group_cols).agg(median(), ...)``. Other aggregates are unaffected."""
    if max_values < 10:
        raise ValueError("max_values must be at least 10")
    value = F.col(column)
    low = F.col("_low")
    high = F.col("_high")
    bounded_df = df.withColumns(
        {"_low": F.lit(float("-inf")), "_high": F.lit(float("inf"))}
    )
    while True:
        bounds = build_lookup_table(_narrow_bounds(bounded_df, group_cols, value))
        bounded_df = join_summary(df, bounds.drop("_values_left"), group_cols)
        if bounds.filter(F.col("_values_left") > max_values).isEmpty():
            break
    clamped = F.when(value < low, low).when(value > high, high).otherwise(value)
    direction = F.when(value < low, 1).when(value > high, -1)
    return bounded_df.withColumns(
        {_CLAMP_DIRECTION_COLUMN: direction, _CLAMPED_COLUMN: clamped}
    ).drop("_low", "_high")


def _narrow_bounds(
    bounded_df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Return tighter bounds for each group and an upper limit on the number of values strictly between them."""
    value_in_range = F.when((value > F.col("_low")) & (value < F.col("_high")), value)
    sketches = bounded_df.groupBy(*group_cols, "_low", "_high").agg(
        F.count(value).alias("_total"),
        F.count_if(value <= F.col("_low")).alias("_below"),
        F.count(value_in_range).alias("_inside"),
        F.percentile_approx(
            value_in_range,
            F.split(F.lit(_QUANTILE_FRACTIONS), ",").cast("array<double>"),
            2 * _QUANTILE_STEPS,
        ).alias("_marks"),
    )
    total_count = F.col("_total")
    below_count = F.col("_below")
    in_range_count = F.col("_inside")

    def get_quantile_index(rank: Column, margin: int) -> Column:
        index = F.floor(
            F.try_divide(_QUANTILE_STEPS * (rank - below_count), in_range_count)
        )
        return (
            F.least(F.greatest(index, F.lit(0)), F.lit(_QUANTILE_STEPS)) + margin
        ).cast("int")

    low_index = get_quantile_index(F.floor((total_count - 1) / 2), -_SAFETY_STEPS)
    high_index = get_quantile_index(F.floor(total_count / 2) + 1, _SAFETY_STEPS + 1)
    return sketches.select(
        *group_cols,
        F.coalesce(F.get("_marks", low_index), "_low").alias("_low"),
        F.coalesce(F.get("_marks", high_index), "_high").alias("_high"),
        (in_range_count * (high_index - low_index + 1) / _QUANTILE_STEPS).alias(
            "_values_left"
        ),
    )


def compute_lower_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact lower median of each column, or ``None`` for a column with no non-null values."""
    prepared = prepare_median(unpivot_numeric(df, columns), ["name"], "value")
    medians = dict(
        collect_bounded(prepared.groupBy("name").agg(lower_median()), "columns")
    )
    return {column: medians.get(column) for column in columns}
