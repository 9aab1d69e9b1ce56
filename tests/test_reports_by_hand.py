"""Test reports on small datasets against manually calculated expected values."""

import math
from datetime import date

import pytest
from pytest import approx

from riskloom.lake import queries as lake
from riskloom.models import queries as models
from riskloom.monitoring import queries as monitoring
from riskloom.schemas import LOANS
from tests.builders import make_prediction, make_row, version, write_tables
from tests.compare import collect_sorted_rows

JAN, FEB, MARCH, JULY = (date(2023, month, 1) for month in (1, 2, 3, 7))


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tables, tmp_path))


def make_loan(loan_id, label, **features):
    return {
        "loan_id": loan_id,
        "customer_id": "CUS_0x1",
        "label": label,
        "prediction_date": JAN,
        **features,
    }


def make_instalment(loan_id, number, overdue_amt="0", day=JULY, **overrides):
    return make_row(
        LOANS,
        loan_id=loan_id,
        installment_num=str(number),
        overdue_amt=overdue_amt,
        snapshot_date=str(day),
        **overrides
    )


# Model m detects one of two defaults, with one false positive among three non-defaults; model n ranks four loans perfectly.
SCORED_TABLES = {
    "labelled_loans": [
        make_loan("a", 1, age=25),
        make_loan("b", 1, age=29),
        make_loan("c", 0, age=30),
        make_loan("d", 0, age=39),
        make_loan("e", 0),
    ],
    "model_predictions": [
        *(
            make_prediction("m", loan_id, score, JAN)
            for loan_id, score in zip("abcde", (0.9, 0.4, 0.6, 0.4, 0.1))
        ),
        *(
            make_prediction("n", loan_id, score, JAN)
            for loan_id, score in zip("abcd", (0.8, 0.7, 0.2, 0.3))
        ),
    ],
}


class TestPortfolio:
    def test_default_rate_by_origination(self, run):
        ledger = [
            make_instalment("a", 6, "100"),
            make_instalment("a", 6),
            make_instalment("b", 6),
            make_instalment("c", 5, "900"),
        ]
        ledger.append(make_instalment("d", 0, loan_start_date="28/2/23"))
        assert collect_sorted_rows(
            run(lake.default_rate_by_origination, loan_daily=ledger)
        ) == [(JAN, 3, 2, 1, 0.5), (FEB, 1, 0, 0, None)]

    def test_repayment_history(self, run):
        ledger = [
            make_instalment("a", 1, "0", paid_amt="100"),
            make_instalment("a", 2, "50", paid_amt="$50"),
            make_instalment("a", 3, "150"),
        ]
        ledger.append(make_instalment("b", 0, due_amt="0", paid_amt="0"))
        result_df = run(lake.repayment_history, loan_daily=ledger).drop("customer_id")
        assert collect_sorted_rows(result_df) == [
            ("a", 2, 150, 200, 50, 0.75),
            ("b", 1, 0, 0, 0, 1),
        ]

    def test_label_definition_impact(self, run):
        """At month 6, loan a is 30 days past due and b is 61; c was delinquent at month 4 and has since cured."""
        ledger = [
            make_instalment("a", 6, "100"),
            make_instalment("b", 6, "200"),
            make_instalment("c", 6),
            make_instalment("c", 4, "1"),
            make_instalment("d", 6),
        ]
        result_df = run(lake.label_definition_impact, loan_daily=ledger)
        assert collect_sorted_rows(result_df) == [
            ("60dpd_6mob", JULY, 4, 2, 1, 0, 1),
            ("overdue_3_to_6", JULY, 4, 2, 3, 1, 0),
        ]

    def test_training_data_availability(self, run):
        may, june, july, september = (date(2024, month, 1) for month in (5, 6, 7, 9))
        ledger = [
            make_instalment("a", 0, day=may),
            make_instalment("lost", 0, day=date(2024, 6, 30)),
            make_instalment("young", 0, day=july),
        ]
        ledger += [
            make_instalment("a", 6, "900", september),
            make_instalment("a", 6, day=date(2024, 9, 2)),
            make_instalment("orphan", 6, day=september),
        ]
        assert collect_sorted_rows(
            run(lake.training_data_availability, loan_daily=ledger * 2)
        ) == [
            (may, 1, 0, 1, 0, 0, 1, 0, 0, 0),
            (june, 1, 0, 1, 0, 0, 0, 0, 1, 0),
            (july, 1, 0, 1, 0, 0, 0, 1, 0, 0),
            (date(2024, 8, 1), *[0] * 9),
            (september, 0, 2, 0, 3, 1, 0, 0, 0, 1),
        ]


class TestMaturedPredictions:
    """A loan originated on 1 February is labelled on 1 July. Each successive model has fewer matching inference dates."""

    LOAN = "CUS_0x1_2023_02_01"
    DAYS = {
        "all": (JAN, FEB, JULY),
        "later": (FEB, JULY),
        "last": (MARCH, JULY),
        "never": (MARCH,),
    }

    @pytest.fixture
    def tables(self):
        predictions = [
            make_prediction(model_id, self.LOAN, 0.7, day)
            for model_id, days in self.DAYS.items()
            for day in days
        ]
        predictions += [
            make_prediction("others", "another loan", 0.7, JAN),
            make_prediction("others", self.LOAN, 0.7, FEB),
        ]
        return {
            "loan_daily": [make_instalment(self.LOAN, 6, "100")],
            "model_predictions": predictions,
        }

    def test_match_rules_apply_in_priority_order(self, run, tables):
        rows = collect_sorted_rows(
            run(monitoring.match_matured_predictions, **tables),
            "model_id",
            "inference_date",
            "match_rule",
            "label",
        )
        assert rows == [
            ("all", JAN, "offset", 1),
            ("last", JULY, "same_day", 1),
            ("later", FEB, "loan_id", 1),
        ]

    def test_reports_unmatched_label_snapshots(self, run, tables):
        rows = collect_sorted_rows(
            run(monitoring.unmatched_label_snapshots, **tables), "model_id", "problem"
        )
        assert rows == [("never", "no_batch"), ("others", "no_match")]


class TestPerformance:
    def test_classification_report(self, run):
        result_df = (
            run(monitoring.classification_report, **SCORED_TABLES)
            .filter("model_id = 'm'")
            .drop("model_id")
        )
        assert collect_sorted_rows(result_df) == [
            ("Default", 0.5, 0.5, 0.5, 2),
            ("No Default", *[approx(2 / 3)] * 3, 3),
            ("macro avg", *[approx(7 / 12)] * 3, 5),
            ("weighted avg", *[approx(0.6)] * 3, 5),
        ]

    def test_confusion_matrix(self, run):
        result_df = (
            run(monitoring.confusion_matrix, **SCORED_TABLES)
            .filter("model_id = 'm'")
            .drop("model_id")
        )
        assert collect_sorted_rows(result_df) == [
            (0, 0, 2, 40),
            (0, 1, 1, 20),
            (1, 0, 1, 20),
            (1, 1, 1, 20),
        ]

    def test_champion_challenger(self, run):
        """On the four shared loans, model m has two concordant pairs and one tie out of four positive-negative pairs."""
        assert collect_sorted_rows(
            run(monitoring.champion_challenger, **SCORED_TABLES)
        ) == [
            ("m", "n", 4, 0.625, 1, 0.375, "proceed"),
            ("n", "m", 4, 1, 0.625, -0.375, "investigate"),
        ]

    def test_shadow_model_agreement(self, run):
        rows = collect_sorted_rows(
            run(monitoring.shadow_model_agreement, **SCORED_TABLES)
        )
        assert rows == [("m", "n", JAN, 4, 1, 1, 0.5, approx(0.225), approx(0.4))]

    def test_group_disparity(self, run):
        result_df = (
            run(monitoring.group_disparity, **SCORED_TABLES)
            .filter("model_id = 'm'")
            .drop("model_id")
        )
        assert collect_sorted_rows(result_df) == [
            ("age", "20", 2, 0.5, 1, 1.25),
            ("age", "30", 2, 0.5, 0, 1.25),
            ("age", "Unknown", 1, 0, 0, 0),
            ("occupation", "Unknown", 5, 0.4, 0.4, 1),
        ]


class TestFeatures:
    def test_feature_drift(self, run):
        """The baseline is split evenly between the lowest and highest bins; a quarter of live rows are in the lowest."""
        live_date = date(2024, 1, 1)
        loans = [make_loan("a", 0, dti=0.0), make_loan("b", 0, dti=1.0)]
        loans += [
            make_loan(str(dti), 0, dti=dti, prediction_date=live_date)
            for dti in (0.05, 0.95, 1.0, 7.0)
        ]
        rows = collect_sorted_rows(
            run(monitoring.feature_drift, labelled_loans=loans).filter(
                "feature_name = 'dti'"
            )
        )
        assert rows == [
            ("dti", live_date, 4, approx(math.log(3) / 4), "Critical Drift")
        ]

    def test_feature_null_rates(self, run):
        result_df = (
            run(monitoring.feature_null_rates, **SCORED_TABLES)
            .filter("feature_name = 'age'")
            .drop("feature_name")
        )
        assert collect_sorted_rows(result_df) == [
            ("2023-01", 5, 1, 0.2, True),
            ("all", 5, 1, 0.2, True),
        ]

    def test_adverse_action_reasons(self, run):
        scaling_params = {
            "version_id": 1,
            "fill_value": 5.0,
            "mean_value": 1.0,
            "std_value": 2.0,
        }
        weights = {
            "dti": 3.0,
            "age": 1.0,
            "tenure": 0.5,
            "loan_amt": 0.25,
            "interest_rate": -1.0,
        }
        result_df = run(
            models.adverse_action_reasons,
            labelled_loans=[
                make_loan("declined", 1, dti=3.0, tenure=5, interest_rate=2.0),
                make_loan("accepted", 0, interest_rate=99.0),
            ],
            model_versions=[version(1, "m")],
            model_weights=[
                {**scaling_params, "feature_name": name, "weight": weight}
                for name, weight in weights.items()
            ],
        )
        assert collect_sorted_rows(result_df) == [
            ("declined", 1, "dti", 3, False),
            ("declined", 2, "age", 2, True),
            ("declined", 3, "tenure", 1, False),
        ]


class TestVersions:
    def test_select_best_model(self, run):
        versions = [
            version(1, "a", test_roc_auc=0.7),
            version(2, "b", test_roc_auc=0.7, val_accuracy=0.9),
            version(3, "c", val_roc_auc=0.99, val_samples=99),
        ]
        result_df = run(monitoring.select_best_model, model_versions=versions).drop(
            "snapshot_date"
        )
        assert collect_sorted_rows(result_df) == [
            ("test", 1, "a", 0.7, 2),
            ("validation", 2, "b", 0.8, 2),
        ]

    def test_oot_trend(self, run):
        result_df = run(
            monitoring.oot_trend,
            model_versions=[version(1, "m", oot_period_aucs=[0.78, None, 0.77, 0.72])],
        )
        assert collect_sorted_rows(result_df.drop("version_id", "model_id")) == [
            (1, 0.78, 0.02, "stable", None, None, "degrading"),
            (3, 0.77, 0.03, "moderate", -0.01, "flat", "degrading"),
            (4, 0.72, 0.08, "significant", -0.05, "down", "degrading"),
        ]
