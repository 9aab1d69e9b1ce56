"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskloom.lake import queries as lake_queries
from riskloom.lake.ledger import LOAN_KEY
from riskloom.models import queries as model_queries
from riskloom.monitoring import queries as monitoring_queries
from riskloom.operators import classification
from riskloom.operators.joins import splittable_join
from riskloom.operators.temporal import (
    as_of_join,
    filter_events_in_lookback,
    history_join,
    sum_in_lookback,
)
from riskloom.sources.snapshots import SnapshotTable


def get_executed_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and lower the AQE thresholds so a partition of a few megabytes counts as skewed."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and snapshot date."""
    return spark.range(90_000, numPartitions=12).selectExpr(
        "id", "if(id < 30000, 0, id) AS key", "DATE '2023-01-01' AS snapshot_date"
    )


@pytest.mark.usefixtures("as_if_large")
class TestHotKeysAreSplit:
    def test_join_to_aggregate_followed_by_aggregation(self, skewed):
        joined_df = splittable_join(
            skewed, skewed.groupBy("key").count(), ["key"], "left"
        )
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
        )

    def test_as_of_join_with_skewed_spine(self, skewed):
        spine_df = skewed.withColumnRenamed("snapshot_date", "cutoff")
        assert "skew=true" in get_executed_plan(
            as_of_join(spine_df, "key", "cutoff", {"found": skewed})
        )

    def test_history_and_lookback_joins_with_skewed_events(self, skewed):
        spine_df = (
            skewed.select("key")
            .distinct()
            .withColumn("cutoff", F.lit(date(2023, 2, 1)))
        )
        assert "skew=true" in get_executed_plan(
            history_join(spine_df, "key", "cutoff", skewed, "seen_on")
        )
        lookback_events_df = filter_events_in_lookback(
            spine_df, "key", "cutoff", skewed, "snapshot_date", 180
        )
        assert "skew=true" in get_executed_plan(
            sum_in_lookback(
                spine_df, "key", "cutoff", lookback_events_df, {"total": "id"}, 180
            )
        )

    def test_snapshot_write(self, spark, skewed, tmp_path):
        table = SnapshotTable(spark, str(tmp_path))
        table.replace(skewed)
        assert len(table.read().inputFiles()) > 4 and table.read().count() == 90_000


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_each_feed_is_scanned_once_with_column_pruning(spark, odd_tables):
    clickstream_scans = get_scanned_columns(
        get_executed_plan(lake_queries.clickstream_before_loan(spark, odd_tables))
    )
    assert sorted(map(sorted, clickstream_scans)) == [
        ["customer_id", "fe_10", "snapshot_date"],
        sorted(LOAN_KEY),
    ]
    ledger_scans = get_scanned_columns(
        get_executed_plan(lake_queries.default_rate_by_origination(spark, odd_tables))
    )
    assert (
        len(ledger_scans) == 1
        and not {"tenure", "loan_amt", "paid_amt", "balance"} & ledger_scans[0]
    )


def test_roc_curve_scans_scores_once(spark, odd_tables):
    assert (
        len(
            get_scanned_columns(
                get_executed_plan(monitoring_queries.roc_curve(spark, odd_tables))
            )
        )
        == 2
    )


def test_auc_shuffles_all_scores_only_twice_with_balanced_ranges(spark):
    """All scores fall within an interval of width 1e-9."""
    scored_df = spark.range(200_000).selectExpr(
        "string(id % 3) AS model_id",
        "0.5 + id * 5e-15 AS prediction_proba",
        "int(id % 2) AS label",
        "1 AS prediction_label",
    )
    plan = get_executed_plan(
        classification.compute_classification_metrics(scored_df, ["model_id"])
    )
    shuffle_keys = {
        re.sub(r"#\d+", "", key)
        for key in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    }
    assert (
        shuffle_keys <= {"model_id", "_range, model_id", "model_id, prediction_proba"}
        and "_range, model_id" in shuffle_keys
    )
    range_stats = (
        classification._assign_ranges(scored_df)
        .groupBy("_range")
        .count()
        .agg(F.count("*"), F.max("count"))
        .first()
    )
    assert range_stats[0] == 32 and range_stats[1] < 1.3 * 200_000 / 32


def test_linear_scoring_never_shuffles(spark, odd_tables):
    assert "Exchange" not in get_executed_plan(
        model_queries.adverse_action_reasons(spark, odd_tables)
    )
