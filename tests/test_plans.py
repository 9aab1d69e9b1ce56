"""End-to-end pipeline tests with small models: resuming, skipping completed steps, and retraining."""

import json
from datetime import date
from pathlib import Path

import pytest

from riskloom import cli, config
from riskloom.dates import EXTRACT_DATE
from riskloom.errors import FutureRunError, MissingInputError
from riskloom.lake.direct import build_gold_lake
from riskloom.lake.layout import Lake
from riskloom.lake.queries import gold_feature_table
from riskloom.models.estimators import Boosting, LogisticSpec
from riskloom.models.selection import BEST_MODEL
from riskloom.monitoring.gate import GateThresholds
from riskloom.plans import catch_up as monthly
from riskloom.plans.closed_loop import run_closed_loop
from riskloom.plans.lifecycle import Lifecycle
from riskloom.plans.weekly import WeeklyRun
from riskloom.schemas import FEEDS
from riskloom.sources.tables import read_table
from tests.builders import nullify_empty_strings, make_row, write_feeds, write_tables
from tests.compare import assert_same_table, collect_sorted_rows

FIRST, LAST = date(2023, 1, 1), date(2024, 12, 1)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


class TestWeekly:
    def test_resumed_run_skips_completed_steps_without_data_loss(
        self, spark, book, book_feeds, tmp_path
    ):
        weekly = WeeklyRun(
            spark,
            book_feeds,
            str(tmp_path),
            EXTRACT_DATE,
            candidates=[LogisticSpec(), Boosting(trees=2, max_depth=2)],
        )
        assert weekly.run(through="silver") == ["bronze", "silver"]
        silver_mtimes = get_file_mtimes(weekly.folder("silver"))
        assert weekly.run() == ["gold", "models"] and weekly.run() == []
        assert get_file_mtimes(weekly.folder("silver")) == silver_mtimes

        gold_df = read_table(spark, weekly.folder("gold"), "labelled_loans")
        expected_df = gold_feature_table(
            spark, write_tables(nullify_empty_strings(book), tmp_path / "raw")
        )
        assert_same_table(gold_df.toArrow(), expected_df.toArrow())
        summary = weekly.summary().first()
        assert (
            summary.train_samples + summary.test_samples
            == summary.gold_rows
            == gold_df.count()
            < summary.silver_rows
        )
        assert summary.test_auc > 0.8

    def test_missing_feed_fails_run(self, spark, tmp_path):
        with pytest.raises(MissingInputError, match="feed"):
            WeeklyRun(spark, str(tmp_path), str(tmp_path), EXTRACT_DATE).run()


def test_closed_loop_retrains_only_when_gate_fails_and_newer_loans_exist(
    spark, book_feeds, tmp_path
):
    weekly = WeeklyRun(
        spark, book_feeds, str(tmp_path), EXTRACT_DATE, candidates=[LogisticSpec()]
    )
    passing_thresholds = GateThresholds(0, 0, 0, float("inf"))
    failing_thresholds = GateThresholds(min_roc_auc=1.1)

    def run_reviews(thresholds):
        return collect_sorted_rows(
            run_closed_loop(weekly, date(2024, 3, 31), [LAST], thresholds),
            "version_id",
            "retrain",
            "replaced",
        )

    assert run_reviews(passing_thresholds) == [(1, False, False)]
    assert run_reviews(failing_thresholds) == [(1, True, True), (2, True, False)]
    assert run_reviews(failing_thresholds) == [(2, True, False)]
    v1_metadata, v2_metadata = (
        weekly.registry.version(BEST_MODEL, version_id).metadata
        for version_id in (1, 2)
    )
    assert v1_metadata["train_samples"] < v2_metadata["train_samples"]
    predictions_df = read_table(spark, weekly.folder("gold"), "model_predictions")
    monitoring_row = read_table(
        spark, weekly.folder("monitoring"), "model_monitoring"
    ).first()
    assert collect_sorted_rows(predictions_df.select("version_id").distinct()) == [(2,)]
    assert monitoring_row.total_samples == v2_metadata["test_samples"]
    assert read_table(spark, weekly.folder("report"), "roc_grid").count() == 101


class TestMonthly:
    def test_catch_up_resumed_after_failure_matches_uninterrupted_run(
        self, spark, lake, book_feeds, monkeypatch
    ):
        january = FIRST
        february = date(2023, 2, 1)
        march = date(2023, 3, 1)
        monthly.catch_up(lake, book_feeds, january, january)
        mtimes_before = get_file_mtimes(lake.root)

        def write_then_fail(*args):
            original_run_feature_store(*args)
            raise ConnectionError("stopped before the step was recorded")

        original_run_feature_store = monthly.run_feature_store
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(monthly, "run_feature_store", write_then_fail)
            monthly.catch_up(lake, book_feeds, january, february)
        processed_dates_by_step = monthly.catch_up(lake, book_feeds, january, march)
        assert processed_dates_by_step.pop("gold/feature_store") == [
            february,
            march,
        ] and all(dates == [march] for dates in processed_dates_by_step.values())
        assert mtimes_before.items() <= get_file_mtimes(lake.root).items()

        uninterrupted_lake = Lake.temporary(spark)
        monthly.catch_up(uninterrupted_lake, book_feeds, january, march)
        assert_same_table(
            lake.feature_store.read().toArrow(),
            uninterrupted_lake.feature_store.read().toArrow(),
        )
        resumed_counts, expected_counts = (
            collect_sorted_rows(
                monthly.count_stored_rows(data_lake, january, date(2023, 4, 1))
            )
            for data_lake in (lake, uninterrupted_lake)
        )
        assert resumed_counts == expected_counts and expected_counts[-1] == (
            date(2023, 4, 1),
            *[0] * 8,
        )

    def test_lifecycle_trains_scores_monitors_and_acts_idempotently(
        self, spark, lake, book, book_feeds, tmp_path
    ):
        settings = json.loads(
            Path(config.__file__).with_name("training.json").read_text()
        )
        settings["models"]["model_2"]["trees"] = 3
        (tmp_path / "training.json").write_text(json.dumps(settings))
        lifecycle = Lifecycle(
            lake,
            book_feeds,
            config.TrainingConfig.load(str(tmp_path / "training.json")),
        )

        november = date(2024, 11, 1)
        assert lifecycle.run(FIRST, november)["train"] == []
        assert (
            collect_sorted_rows(
                lifecycle.report(november, november), "prediction_rows", "action"
            )
            == [(0, None)] * 2
        )

        options = {
            "--feeds": book_feeds,
            "--lake": lake.root,
            "--first": FIRST,
            "--last": LAST,
            "--as-of": lake.as_of,
        }
        options |= {
            "--training-config": tmp_path / "training.json",
            "--save": tmp_path / "report",
        }
        cli.main(
            ["monthly", *(f"{flag}={value}" for flag, value in options.items())], spark
        )
        report_df = spark.read.parquet(str(tmp_path / "report")).filter(
            "model_id = 'model_1'"
        )
        assert [
            run_date.month
            for run_date, in collect_sorted_rows(
                report_df.filter("prediction_rows = feature_rows"), "run_date"
            )
        ] == list(range(5, 13))
        assert collect_sorted_rows(
            report_df.filter("roc_auc > 0.7"), "run_date", "monitored_samples"
        ) == [(november, 30), (LAST, 30)]
        assert collect_sorted_rows(
            report_df.filter("action IS NOT NULL"), "run_date", "trained_version"
        ) == [(LAST, 1)]

        mtimes_before = get_file_mtimes(lake.root)
        assert (
            not any(lifecycle.run(FIRST, LAST).values())
            and get_file_mtimes(lake.root) == mtimes_before
        )

        # Rows dated before the first run or between two runs must not be dropped.
        expected_lake = build_gold_lake(
            spark, write_tables(nullify_empty_strings(book), tmp_path / "raw")
        )
        for name, table in lake.tables("gold").items():
            assert_same_table(
                table.read().toArrow(),
                expected_lake.tables("gold")[name].read(until=LAST).toArrow(),
            )

    def test_future_run_date_is_rejected_until_as_of_date_advances(
        self, spark, lake, tmp_path
    ):
        january = date(2025, 1, 1)
        feeds = write_feeds(
            {feed.name: [make_row(feed, snapshot_date=str(january))] for feed in FEEDS},
            tmp_path / "feeds",
        )
        with pytest.raises(FutureRunError, match="2025-01-01"):
            monthly.catch_up(lake, feeds, LAST, january)
        assert not get_file_mtimes(lake.root)
        monthly.catch_up(Lake(spark, lake.root, january), feeds, january, january)
        assert collect_sorted_rows(lake.feature_store.read(), "snapshot_date") == [
            (january,)
        ]


class TestCommandLine:
    def test_named_query_prints_results(self, spark, book_tables, capsys):
        cli.main(
            ["query", "default_rate_by_origination", "--tables", book_tables], spark
        )
        assert "origination_month" in capsys.readouterr().out

    def test_missing_input_exits_with_error_message(self, spark, tmp_path):
        with pytest.raises(SystemExit, match="there is no table model_predictions"):
            cli.main(
                ["monitor", "--tables", str(tmp_path), "--output", str(tmp_path)], spark
            )
