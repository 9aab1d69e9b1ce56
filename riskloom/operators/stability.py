"""Population stability index (PSI) for measuring distribution drift from a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.metrics import drift_status, equal_width_bin
from riskloom.operators.joins import join_summary, build_lookup_table

# Share assigned to empty bins to avoid log(0).
EMPTY_BIN_SHARE = 0.0001


def compute_psi(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    value_col: str,
    baseline: Column | None = None,
    num_bins: int = 10,
) -> DataFrame:
    """Compute the PSI of each group and period against the group's baseline period.

    ``baseline`` is a predicate on ``period_col`` that selects one period; the default is the earliest.
    ``psi`` bins both distributions over the baseline's range. ``psi_own_edges`` bins each over its own
    range, so it detects a change of shape but not a pure shift. Either is null if a range it needs has zero width.

    Scans the input twice, for the ranges and the histograms, and shuffles only aggregates.
    """
    value = F.col(value_col)
    cohort_cols = [*group_cols, period_col]
    group_window = Window.partitionBy(*group_cols)

    def get_baseline_value(name: str) -> Column:
        return F.max(F.when(F.col("_is_baseline"), F.col(name))).over(group_window)

    ranges_df = (
        df.groupBy(*cohort_cols)
        .agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
        .withColumn(
            "_is_baseline",
            (
                F.col(period_col) == F.min(period_col).over(group_window)
                if baseline is None
                else baseline
            ),
        )
        .withColumns(
            {
                "_base_low": get_baseline_value("_low"),
                "_base_high": get_baseline_value("_high"),
            }
        )
    )
    counts_df = (
        join_summary(
            df.select(*cohort_cols, value_col),
            build_lookup_table(ranges_df),
            cohort_cols,
        )
        .groupBy(
            *cohort_cols,
            "_is_baseline",
            equal_width_bin(
                value, F.col("_base_low"), F.col("_base_high"), num_bins
            ).alias("_bin"),
            equal_width_bin(value, F.col("_low"), F.col("_high"), num_bins).alias(
                "_own_bin"
            ),
        )
        .agg(F.count(value).alias("_values"))
    )
    histograms_df = counts_df.groupBy(*cohort_cols, "_is_baseline").agg(
        F.sum("_values").alias("value_count"),
        _bin_shares("_bin", num_bins).alias("_shares"),
        _bin_shares("_own_bin", num_bins).alias("_own_shares"),
    )
    with_baseline_df = histograms_df.withColumns(
        {
            "_expected": get_baseline_value("_shares"),
            "_own_expected": get_baseline_value("_own_shares"),
        }
    )
    return with_baseline_df.select(
        *cohort_cols,
        "value_count",
        _psi("_shares", "_expected").alias("psi"),
        _psi("_own_shares", "_own_expected").alias("psi_own_edges"),
    ).withColumn("drift_status", drift_status(F.col("psi")))


def _bin_shares(bin_col: str, num_bins: int) -> Column:
    """Return an aggregate expression for each bin's share of the binned values, or null if none were binned."""
    total_sql = f"sum(_values) FILTER (WHERE {bin_col} IS NOT NULL)"
    share_exprs = (
        f"coalesce(sum(_values) FILTER (WHERE {bin_col} = {bin_index}) / {total_sql}, {EMPTY_BIN_SHARE}D)"
        for bin_index in range(num_bins)
    )
    return F.expr(f"if({total_sql} > 0, array({', '.join(share_exprs)}), NULL)")


def _psi(actual_col: str, expected_col: str) -> Column:
    terms = F.zip_with(
        actual_col,
        expected_col,
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
