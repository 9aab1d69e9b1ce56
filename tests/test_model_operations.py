"""Test training, scoring, monitoring and rollback, with each job reading the previous job's stored output."""

from dataclasses import replace
from datetime import date

import pytest

from riskloom import cli
from riskloom.config import TrainingConfig
from riskloom.dates import EXTRACT_DATE
from riskloom.errors import MissingInputError
from riskloom.lake.direct import build_gold_lake
from riskloom.models.deployment import DeploymentManager
from riskloom.models.estimators import Boosting, Forest, LogisticSpec
from riskloom.models.fitting import Effort
from riskloom.models.inference import (
    get_prediction_store,
    run_daily_inference,
    run_monthly_inference,
)
from riskloom.models.linear import LinearModel
from riskloom.models.monthly_training import (
    SPLIT_PREDICTIONS,
    get_model_registry,
    train_monthly,
    read_validation_report,
)
from riskloom.models.selection import TEST_PREDICTIONS, run_training
from riskloom.monitoring.history import MetricsHistory
from riskloom.monitoring.monthly import monitor_months
from riskloom.operators.frames import create_local_df
from riskloom.schemas import FEEDS, FINANCIALS
from riskloom.sources.tables import read_table, replace_table
from tests.builders import make_prediction, make_row, make_table_df, write_tables
from tests.compare import assert_same_table, pairwise_auc, collect_sorted_rows

JAN, JULY = date(2023, 1, 1), date(2023, 7, 1)
SMALL_TRAINING_CONFIG = replace(
    TrainingConfig.load(),
    models={"model_1": LogisticSpec(), "model_2": Boosting(trees=3, max_depth=2)},
)


class TestDaily:
    def test_selected_tree_model_scores_unlabelled_loans_and_feeds_quality_gate(
        self, spark, book_tables, tmp_path
    ):
        models_dir, unlabelled_dir, output_dir, report_dir, metrics_dir = (
            str(tmp_path / name) for name in "abcde"
        )
        best_model = run_training(
            spark,
            book_tables,
            models_dir,
            [Forest(trees=5, max_depth=4)],
            Effort(tasks=2),
        ).winner
        loans_df = read_table(spark, book_tables, "labelled_loans")
        replace_table(loans_df.drop("label"), unlabelled_dir, "labelled_loans")

        predictions_df = run_daily_inference(
            spark, unlabelled_dir, models_dir, output_dir, EXTRACT_DATE
        ).predictions
        scores = collect_sorted_rows(predictions_df, "loan_id", "prediction_proba")
        assert len(scores) == loans_df.count()
        assert set(
            collect_sorted_rows(
                best_model.table(TEST_PREDICTIONS), "loan_id", "prediction_proba"
            )
        ) < set(scores)
        assert (
            predictions_df.filter("loan_id = 'odd0'").first().inference_date
            == EXTRACT_DATE
        )

        options = {
            "tables": book_tables,
            "models": models_dir,
            "output": output_dir,
            "report": report_dir,
            "as-of": EXTRACT_DATE,
        }
        cli.main(
            [
                "daily",
                f"--save={metrics_dir}",
                *(f"--{flag}={value}" for flag, value in options.items()),
            ],
            spark,
        )
        metrics_by_period = {
            row.period: row for row in spark.read.parquet(metrics_dir).collect()
        }
        overall = metrics_by_period.pop("all")
        labels = [
            label for _, label in collect_sorted_rows(loans_df, "loan_id", "label")
        ]
        assert (
            overall.total_samples
            == len(scores)
            == sum(row.total_samples for row in metrics_by_period.values())
        )
        assert overall.roc_auc == pytest.approx(
            pairwise_auc(labels, [score for _, score in scores])
        )
        assert read_table(spark, report_dir, "roc_grid").count() == 101

    def test_scoring_requires_stored_model(self, spark, book_tables, tmp_path):
        with pytest.raises(MissingInputError, match="no model is stored"):
            run_daily_inference(
                spark, book_tables, str(tmp_path), str(tmp_path), EXTRACT_DATE
            )

    def test_training_sample_is_deterministic_and_close_to_max_rows(self, spark):
        first_df, second_df = (
            Effort(max_rows=1000).sample(spark.range(20_000, numPartitions=n), ["id"])
            for n in (1, 5)
        )
        assert collect_sorted_rows(first_df) == collect_sorted_rows(
            second_df
        ) and first_df.count() == pytest.approx(1000, rel=0.1)


@pytest.fixture(scope="module")
def trained(spark, book_tables):
    lake = build_gold_lake(spark, book_tables)
    return lake, train_monthly(lake, EXTRACT_DATE, SMALL_TRAINING_CONFIG)


class TestMonthly:
    def test_loan_types_first_seen_after_training_window_do_not_affect_models(
        self, spark, book, trained, tmp_path
    ):
        tables = {feed.name: book[feed.name] for feed in FEEDS}
        late_row = make_row(
            FINANCIALS,
            customer_id="CUS_0xabc",
            snapshot_date="2024-12-30",
            type_of_loan="Loan",
        )
        # Add an unseen loan type alongside an existing one for applicants in the validation window.
        updated_rows = [
            (
                row | {"type_of_loan": "Auto Loan, Boat Loan"}
                if (row["snapshot_date"], row["type_of_loan"])
                == ("2024-01-01", "Auto Loan")
                else row
            )
            for row in tables[FINANCIALS.name]
        ]
        lake = build_gold_lake(
            spark,
            write_tables(
                tables | {FINANCIALS.name: [*updated_rows, late_row]}, tmp_path
            ),
        )
        for model_id, version in train_monthly(
            lake, EXTRACT_DATE, SMALL_TRAINING_CONFIG
        ).items():
            baseline = trained[1][model_id]
            assert (
                version.metadata["features"] == baseline.metadata["features"]
                and "has_auto_loan" in baseline.metadata["features"]
            )
            assert_same_table(
                version.table(SPLIT_PREDICTIONS).toArrow(),
                baseline.table(SPLIT_PREDICTIONS).toArrow(),
            )

    def test_stores_validation_report_for_each_version(self, trained):
        lake, versions = trained
        for model_id, version in versions.items():
            pairs = collect_sorted_rows(
                version.table(SPLIT_PREDICTIONS).filter("split = 'validation'"),
                "label",
                "prediction_label",
            )
            report = {
                row.report_row: row
                for row in read_validation_report(
                    get_model_registry(lake), model_id
                ).collect()
            }
            confusion_matrix = [report[name][-2:] for name in ("No Default", "Default")]
            assert confusion_matrix == [
                (pairs.count((label, 0)), pairs.count((label, 1))) for label in (0, 1)
            ]
            assert report["weighted avg"].recall == pytest.approx(
                version.metadata["val_accuracy"]
            )

    def test_rescoring_empty_snapshot_clears_predictions_for_selected_models(
        self, trained
    ):
        lake = trained[0]
        snapshot_date = date(2024, 11, 1)
        run_monthly_inference(lake, snapshot_date)
        lake.feature_store.replace(lake.feature_store.read([]), [snapshot_date])
        run_monthly_inference(lake, snapshot_date, model_ids=["model_1"])
        assert collect_sorted_rows(
            get_prediction_store(lake).read().groupBy("model_id").count()
        ) == [("model_2", 30)]


def test_monthly_metrics_are_cleared_when_labels_are_removed(spark, tmp_path):
    history = MetricsHistory(spark, str(tmp_path))
    labels_df = create_local_df(
        spark,
        [("a", "CUS_0x1", JULY, 1)],
        "loan_id string, customer_id string, snapshot_date date, label int",
    )
    predictions_df = make_table_df(
        spark, "model_predictions", [make_prediction("m", "a", 0.9, JAN)]
    )
    for available_labels_df, expected_count in (
        (labels_df, 1),
        (labels_df.limit(0), 0),
    ):
        monitor_months(available_labels_df, predictions_df, history, [JULY])
        assert (
            history.json.read().count()
            == history.parquet.read().count()
            == expected_count
        )


class TestRollback:
    @pytest.fixture
    def loans(self, spark):
        prediction_dates = {
            "undated": None,
            "old": JAN,
            "early": date(2023, 7, 14),
            "late": date(2023, 7, 15),
        }
        rows = [
            {"loan_id": loan_id, "customer_id": "CUS_0x1", "prediction_date": day}
            for loan_id, day in prediction_dates.items()
        ]
        return make_table_df(spark, "labelled_loans", rows)

    def test_restores_previous_version_and_rescores_recent_loans_idempotently(
        self, spark, loans, tmp_path
    ):
        versions = [
            LinearModel(model_id, version_id, intercept, ())
            for version_id, (model_id, intercept) in enumerate(
                [("m", -999.0), ("m", 0.0), ("m", 999.0), ("n", 999.0)]
            )
        ]
        manager = DeploymentManager(spark, str(tmp_path), versions)
        for _ in range(2):
            manager.deploy_newest(loans)
            manager.roll_back(loans, "m", date(2023, 7, 15), "too many declines")
        rescored_df = manager.published().filter(
            "prediction_proba < 1 OR replaced_proba IS NOT NULL"
        )
        assert collect_sorted_rows(
            rescored_df, "loan_id", "version_id", "prediction_proba", "replaced_proba"
        ) == [("late", 1, 0.5, 1.0)]
        assert collect_sorted_rows(
            manager.published().groupBy("model_id", "active_version_id").count()
        ) == [("m", 1, 4), ("n", 3, 4)]
        events = collect_sorted_rows(
            manager.audit_log(), "event", "from_version", "to_version"
        )
        assert events == [
            ("deployment", None, 2),
            ("deployment", None, 3),
            ("rollback", 2, 1),
        ]
        with pytest.raises(MissingInputError, match="older one"):
            manager.roll_back(loans, "n", JAN, "there is none")

    def test_rejects_rollback_to_version_with_invalid_scores(
        self, spark, loans, tmp_path
    ):
        manager = DeploymentManager(
            spark,
            str(tmp_path),
            [LinearModel("m", 1, float("nan"), ()), LinearModel("m", 2, 0.0, ())],
        )
        manager.deploy_newest(loans)
        with pytest.raises(ValueError, match="usable scores"):
            manager.roll_back(loans, "m", JAN, "it is broken")
        assert collect_sorted_rows(
            manager.published().select("version_id", "active_version_id").distinct()
        ) == [(2, 2)]
