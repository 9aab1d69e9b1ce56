"""Tests for the shuffle and storage volume of the monthly jobs."""

from datetime import date
from itertools import product

import pytest

from riskloom.functions.packing import pack_ints, unpack_ints
from riskloom.lake import feature_store, refresh
from riskloom.lake.bronze import ingest_snapshots
from riskloom.lake.direct import build_gold_lake
from riskloom.lake.layout import Lake
from riskloom.lake.silver import write_silver, to_silver
from riskloom.operators.frames import create_local_df
from riskloom.operators.joins import has_hot_key
from riskloom.plans.restatement import restate_financials
from riskloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS
from riskloom.sources.csv_feeds import write_csv
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import read_table, replace_tables
from tests.builders import make_feed_df, make_row
from tests.compare import collect_sorted_rows

JAN, JULY = date(2023, 1, 1), date(2023, 7, 1)


@pytest.fixture
def raw(spark):
    """Return raw feeds for two synthetic applicants. Only the first has historical records."""
    base_row = {"customer_id": "CUS_0x1", "snapshot_date": str(JAN)}
    visits = [
        ("2022-07-04", "900"),
        ("2022-07-05", "4"),
        (JAN, "1"),
        (JAN, "1"),
        ("2023-01-02", "900"),
    ]
    rows_by_feed = {
        LOANS: [
            base_row | {"loan_id": "a", "installment_num": "0"},
            base_row
            | {"loan_id": "a", "installment_num": "6", "snapshot_date": str(JULY)},
            base_row
            | {"loan_id": "b", "installment_num": "0", "customer_id": "CUS_0x2"},
        ],
        ATTRIBUTES: [base_row, base_row | {"customer_id": None}],
        FINANCIALS: [
            base_row | {"annual_income": income} for income in ("20000", "30000")
        ],
        CLICKSTREAM: [
            base_row | {"snapshot_date": str(day), "fe_1": value}
            for day, value in visits
        ],
    }
    return {
        feed: make_feed_df(
            spark,
            feed,
            [make_row(feed, **overrides) for overrides in rows_by_feed[feed]],
        )
        for feed in rows_by_feed
    }


@pytest.fixture
def silver(raw):
    return {feed: to_silver(df, feed) for feed, df in raw.items()}


@pytest.fixture
def feature_shuffles(monkeypatch, settings):
    """Record the shuffle count of each feature store write, with automatic broadcast joins disabled."""
    # Dynamic partition pruning subqueries never run without a broadcast, but the plan would still list their shuffles.
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false",
        }
    )
    shuffle_counts = []
    original_replace = SnapshotTable.replace

    def count_shuffles_and_replace(table, df, *args, **kwargs):
        if table.path.endswith("feature_store"):
            shuffle_counts.append(
                df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .count("Exchange hashpartitioning")
            )
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(SnapshotTable, "replace", count_shuffles_and_replace)
    return shuffle_counts


# One shuffle per history table, one for the clickstream, and one for each of the four uses of the narrow applications.
SHARED_SHUFFLES = 7
SUMMARY_COLUMNS = (
    "loan_id",
    "annual_income",
    "avg_fe_1_last_6m",
    "clickstream_snapshot_count",
)


def test_feature_lookups_share_partitioning(lake, silver, feature_shuffles):
    feature_store.write_feature_store(lake, silver)
    assert collect_sorted_rows(lake.feature_store.read(), *SUMMARY_COLUMNS) == [
        ("a", 30000.0, 2.0, 3),
        ("b", None, None, 0),
    ]
    assert feature_shuffles == [SHARED_SHUFFLES]


def test_hot_key_uses_separate_shuffles_with_same_features(
    lake, silver, feature_shuffles, monkeypatch
):
    feature_store.write_feature_store(lake, silver)
    monkeypatch.setattr(feature_store, "HOT_KEY_ROWS", 3)
    hot_key_lake = Lake.temporary(lake.spark)
    feature_store.write_feature_store(hot_key_lake, silver)
    assert collect_sorted_rows(
        hot_key_lake.feature_store.read()
    ) == collect_sorted_rows(lake.feature_store.read())
    assert feature_shuffles[1] > SHARED_SHUFFLES


def test_sampling_distinguishes_hot_key_from_uniform_keys(spark):
    uniform_df = spark.range(200_000).selectExpr("id % 50 AS key")
    assert not has_hot_key([uniform_df, uniform_df], "key", hot_rows=20_000)
    assert has_hot_key(
        [uniform_df, spark.range(40_000).selectExpr("bigint(NULL) AS key")],
        "key",
        hot_rows=20_000,
    )


def test_restatement_shares_partitioning(lake, raw, feature_shuffles):
    for feed, df in raw.items():
        write_silver(lake, feed, df)
    feature_store.run_feature_store(lake, JAN)
    assert restate_financials(
        lake, raw[FINANCIALS].filter("annual_income = '20000'")
    ) == [JAN]
    assert collect_sorted_rows(lake.feature_store.read(), *SUMMARY_COLUMNS) == [
        ("a", 20000.0, 2.0, 3),
        ("b", None, None, 0),
    ]
    assert feature_shuffles == [SHARED_SHUFFLES] * 2


@pytest.mark.parametrize(("opening", "days_kept"), [(None, 1), (JAN, 2)])
def test_large_feed_is_written_compressed_without_repartitioning(
    lake, tmp_path, monkeypatch, opening, days_kept
):
    monkeypatch.setattr("riskloom.sources.snapshots.LARGE_INPUT_BYTES", 0)
    num_tasks = lake.spark.sparkContext.defaultParallelism
    visits_df = lake.spark.range(30 * num_tasks, numPartitions=num_tasks).selectExpr(
        "string(id) AS fe_1",
        "array('1/1/2023', '15/12/2022', 'never')[id % 3] AS snapshot_date",
    )
    write_csv(visits_df, str(tmp_path), CLICKSTREAM.name)
    ingest_snapshots(lake, str(tmp_path), CLICKSTREAM, JAN, opening=opening)
    bronze_df = lake.bronze(CLICKSTREAM).read([JAN])
    assert sorted(int(row.fe_1) for row in bronze_df.collect()) == [
        n for n in range(30 * num_tasks) if n % 3 < days_kept
    ]
    assert 2 * len(bronze_df.inputFiles()) > num_tasks and all(
        path.endswith(".csv.gz") for path in bronze_df.inputFiles()
    )


def test_packed_ints_are_compact_and_round_trip(spark):
    values = list(product([None, 0, 7, -1, 120, 2**31 - 1, -(2**31)], repeat=3))
    columns = ["a", "b", "c"]
    packed_df = create_local_df(spark, values, "a int, b int, c int").selectExpr(
        f"{pack_ints(columns)} AS packed"
    )
    assert (
        list(
            map(
                tuple,
                packed_df.selectExpr(
                    *unpack_ints("packed", columns).values()
                ).collect(),
            )
        )
        == values
    )
    assert len(packed_df.collect()[values.index((120, 7, 0))].packed) == 4


def test_training_set_from_raw_feeds_shares_partitioning(
    spark, raw, tmp_path, feature_shuffles
):
    replace_tables(
        {feed.name: df.coalesce(1) for feed, df in raw.items()}, str(tmp_path)
    )
    training_df = feature_store.build_training_set(
        build_gold_lake(spark, str(tmp_path)), JULY
    )
    assert collect_sorted_rows(training_df, *SUMMARY_COLUMNS, "label_date") == [
        ("a", 30000.0, 2.0, 3, JULY)
    ]
    # One extra shuffle repartitions the single financials file across the cores.
    assert max(feature_shuffles) <= SHARED_SHUFFLES + 1


def test_raw_clickstream_strings_are_not_copied_by_explode(spark, raw, tmp_path):
    tables = replace_tables({feed.name: df for feed, df in raw.items()}, str(tmp_path))
    features_df = feature_store.build_application_features(
        {feed: to_silver(tables[feed.name], feed) for feed in raw}
    )
    plan_lines = (
        features_df._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    explode_lines = [line for line in plan_lines if "Generate explode" in line]
    assert explode_lines and not [line for line in explode_lines if "fe_1#" in line]
    assert collect_sorted_rows(features_df, *SUMMARY_COLUMNS) == [
        ("a", 30000.0, 2.0, 3),
        ("b", None, None, 0),
    ]


def test_customer_flagging_parses_only_amounts_with_minus_sign(
    spark, raw, tmp_path, monkeypatch
):
    # The corrupted amounts are synthetic.
    amounts = ["-5", "$-1,200", "_-.5_", "-0", "1-2", "5", "$7", None]
    loans = [
        make_row(LOANS, customer_id=f"CUS_0xa{i}", paid_amt=amount)
        for i, amount in enumerate(amounts)
    ]
    bronze_dir = str(tmp_path / "bronze")
    silver_dir = str(tmp_path / "silver")
    replace_tables(
        {
            feed.name: df
            for feed, df in (raw | {LOANS: make_feed_df(spark, LOANS, loans)}).items()
        },
        bronze_dir,
    )
    parsed_feeds = {}
    original_flag_customers = refresh.flag_customers
    monkeypatch.setattr(
        refresh,
        "flag_customers",
        lambda feeds, *args: parsed_feeds.update(feeds)
        or original_flag_customers(feeds, *args),
    )
    refresh.refresh_silver(spark, bronze_dir, silver_dir)
    flagged_df = read_table(spark, silver_dir, refresh.FLAGGED_TABLE).filter(
        "loan_flag = 1"
    )
    assert collect_sorted_rows(flagged_df, "customer_id") == [
        ("CUS_0xa0",),
        ("CUS_0xa1",),
        ("CUS_0xa2",),
    ]
    assert parsed_feeds[LOANS].count() == 5
