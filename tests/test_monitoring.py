"""Tests for governance rules at their threshold boundaries and for monitoring job outputs."""

import json
from datetime import date

import pytest

from riskloom.config import Thresholds
from riskloom.errors import MissingInputError
from riskloom.monitoring import actions, dashboard, gate, history, policy
from riskloom.monitoring.monthly import monitor_months
from riskloom.operators.frames import create_local_df
from riskloom.sources.tables import read_table
from tests.builders import make_prediction, make_table_df, version, write_tables
from tests.compare import collect_sorted_rows


def month(number):
    return date(2023, number, 1)


def monthly(spark, auc_by_month):
    rows = [
        ("m", month(number), auc, 0.9, 0.9, 0.9, 0.1, 0.35, 0.3)
        for number, auc in auc_by_month.items()
    ]
    metric_names = "roc_auc accuracy precision recall f1_score predicted_default_rate actual_default_rate".split()
    return create_local_df(
        spark,
        rows,
        "model_id string, inference_month date, "
        + ", ".join(f"{name} double" for name in metric_names),
    )


def baseline(spark, auc):
    return make_table_df(
        spark,
        "model_versions",
        [version(1, "m", oot_roc_auc=0.1), version(2, "m", oot_roc_auc=auc)],
    )


def test_actions_depend_only_on_high_priority_metrics(spark):
    metrics_df = monthly(spark, {1: 0.74, 2: 0.75, 3: 0.80, 4: 0.85 * 0.95, 5: None})
    actions_df = actions.decide_actions(
        metrics_df, baseline(spark, 0.85), Thresholds.load()
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            actions_df,
            "inference_month",
            "metric_summary.roc_auc.status",
            "action",
            "alerts",
        )
    ] == [
        ("CRITICAL", "retrain", ["roc_auc"]),
        ("WARNING", "active_monitoring", ["roc_auc"]),
        ("WARNING", "active_monitoring", ["roc_auc"]),
        ("OK", "monitor", []),
        ("UNKNOWN", "monitor", []),
    ]


def test_thresholds_and_priorities_are_loaded_from_config(spark, tmp_path):
    config = {
        "deciding_priorities": ["P9"],
        "metrics": {"f1_score": {"priority": "P9", "warning": 0.5, "critical": 0.2}},
    }
    (tmp_path / "limits.json").write_text(json.dumps(config))
    actions_df = actions.decide_actions(
        monthly(spark, {1: 0.9}),
        baseline(spark, None),
        Thresholds.load(str(tmp_path / "limits.json")),
    )
    assert collect_sorted_rows(actions_df, "action", "alerts") == [
        ("retrain", ["f1_score"])
    ]


def test_rollback_severity_at_threshold_boundaries(spark):
    recommendations_df = policy.recommend_rollback(
        monthly(spark, {1: 0.951, 2: 0.95, 3: 0.9, 4: 0.85, 5: 0.849, 6: None}),
        baseline(spark, 1.0),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            recommendations_df, "inference_month", "severity", "roll_back"
        )
    ] == [
        ("low", False),
        ("medium", False),
        ("high", True),
        ("high", True),
        ("critical", True),
        (None, False),
    ]


def test_missing_month_resets_consecutive_breaches(spark):
    breaches_df = policy.detect_sustained_breaches(
        monthly(spark, {1: 0.6, 2: 0.6, 4: 0.6, 5: 0.7, 6: 0.6, 7: None})
    )
    assert collect_sorted_rows(
        breaches_df.filter("refresh_due"), "inference_month", "rate_breach"
    ) == [(month(2), False)]


def test_health_status_at_threshold_boundaries(spark):
    health_df = policy.grade_health(
        monthly(spark, {1: 0.649, 2: 0.65, 3: 0.7, 4: 0.701, 5: None})
    )
    assert [
        status
        for _, status in collect_sorted_rows(health_df, "inference_month", "health")
    ] == [
        "red",
        "yellow",
        "yellow",
        "green",
        "yellow",
    ]


class TestDailyJobs:
    @pytest.fixture
    def folder(self, tmp_path):
        cases = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (1, 0.3)]
        loans = [
            {"loan_id": str(index), "customer_id": "c", "label": label}
            for index, (label, _) in enumerate(cases)
        ]
        predictions = [
            make_prediction("m", str(index), proba, month(1))
            for index, (_, proba) in enumerate(cases)
        ]
        return write_tables(
            {"labelled_loans": loans, "model_predictions": predictions}, tmp_path
        )

    def test_retrain_decision_uses_stored_metrics(self, spark, folder):
        decision_df = gate.run_daily_monitoring(spark, folder, folder)
        assert collect_sorted_rows(decision_df, "psi", "reasons", "retrain") == [
            (None, "recall", True)
        ]
        record = read_table(spark, folder, gate.RECORD_TABLE).first()
        assert (record.confusion_matrix, record.overall_metrics.roc_auc) == (
            [[2, 0], [2, 1]],
            0.75,
        )
        assert read_table(spark, folder, "monthly_performance").count() == 1

    def test_raises_on_empty_predictions(self, spark, folder, tmp_path):
        write_tables({"model_predictions": []}, tmp_path)
        with pytest.raises(MissingInputError, match="no predictions"):
            gate.run_daily_monitoring(spark, folder, folder)

    def test_dashboard_tables_have_expected_row_counts(self, spark, folder):
        tables = dashboard.run_dashboard(spark, folder, folder)
        row_counts = {name: read_table(spark, folder, name).count() for name in tables}
        assert row_counts == {
            "roc_grid": 101,
            "precision_recall_grid": 101,
            "confusion_matrix": 4,
            "score_histogram": 110,
            "monthly_performance": 1,
        }
        precision_by_recall = dict(
            collect_sorted_rows(
                tables["precision_recall_grid"], "recall_percent", "precision"
            )
        )
        assert [precision_by_recall[percent] for percent in (0, 33, 34, 100)] == [
            1.0,
            1.0,
            0.75,
            0.75,
        ]


def test_monthly_monitoring_stores_one_record_per_model_and_month(spark, tmp_path):
    metrics_history = history.MetricsHistory(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="no monitoring history"):
        metrics_history.read()
    label_rows = [
        ("a", "CUS_0x1", month(7), 1),
        ("b", "CUS_0x1", month(8), 0),
        ("c", "CUS_0x1", month(9), 0),
    ]
    labels_df = create_local_df(
        spark,
        label_rows,
        "loan_id string, customer_id string, snapshot_date date, label int",
    )
    predictions = [
        make_prediction("m", "a", 0.9, date(2023, 1, 31)),
        make_prediction("m", "b", 0.9, month(2)),
        make_prediction("lost", "z", 0.9, month(2)),
    ]

    run = monitor_months(
        labels_df,
        make_table_df(spark, "model_predictions", predictions),
        metrics_history,
    )
    assert collect_sorted_rows(run.unmatched) == [("lost", month(8))]

    reruns = [
        make_prediction("m", "a", 0.1, date(2023, 1, 31), 5),
        make_prediction("m", "b", 0.1, month(2), 5),
    ]
    monitor_months(
        labels_df,
        make_table_df(spark, "model_predictions", predictions + reruns),
        metrics_history,
        [month(8)],
    )
    expected = [
        (month(7), 0.9, None, [date(2023, 1, 31)]),
        (month(8), 0.1, None, [month(2)]),
    ]
    for records_df in (metrics_history.read(), metrics_history.parquet.read()):
        assert (
            collect_sorted_rows(
                records_df,
                "snapshot_month",
                "mean_proba",
                "roc_auc",
                "prediction_snapshots",
            )
            == expected
        )

    actions.record_actions(
        metrics_history, baseline(spark, 0.8), Thresholds.load(), "m"
    )
    (decision,) = (
        json.loads(file.read_text())
        for file in tmp_path.glob("decisions/model=*/*/*.json")
    )
    assert (decision["model_id"], decision["snapshot_month"], decision["action"]) == (
        "m",
        "2023-08-01",
        "monitor",
    )
    assert decision["metric_summary"]["roc_auc"] == {
        "value": None,
        "status": "UNKNOWN",
        "priority": "P0",
    }
    assert "month=2023-08-01" in decision["metrics_file"]
    with pytest.raises(MissingInputError, match="lost"):
        actions.record_actions(
            metrics_history, baseline(spark, 0.8), Thresholds.load(), "lost"
        )
