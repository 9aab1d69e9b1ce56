"""Test each stream one input file at a time, injecting a failure after a batch is written but before it is committed."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.lake.feature_store import run_feature_store, build_training_set
from riskloom.lake.labels import run_label_store
from riskloom.lake.layout import Lake
from riskloom.lake.silver import write_silver
from riskloom.models.linear import LinearModel, Term
from riskloom.models.preprocessing import Scale
from riskloom.schemas import FINANCIALS, LOANS
from riskloom.streaming.arrivals import TriggerConfig
from riskloom.streaming.financials import FinancialsStream
from riskloom.streaming.labels import LabelStream
from riskloom.streaming.outcomes import OutcomeStream
from riskloom.streaming.scoring import ScoringStream
from tests.builders import make_feed_df, make_prediction, make_row, write_tables
from tests.compare import collect_sorted_rows

JAN, JULY = date(2023, 1, 1), date(2023, 7, 1)


def write_to_inbox(inbox, table_name, rows):
    """Write an input file with an mtime a year older than the previous one, as can happen when a backup is restored."""
    inbox.mkdir(exist_ok=True)
    file_index = len(list(inbox.iterdir()))
    write_tables({table_name: rows}, inbox / str(file_index))
    os.utime(
        inbox / str(file_index) / f"{table_name}.parquet",
        (0, 1_700_000_000 - file_index * 31_536_000),
    )


def drain(job, *inboxes):
    job.start(
        *map(str, inboxes), TriggerConfig(max_files_per_batch=1)
    ).awaitTermination()


def crash_then_drain(job, *inboxes):
    def write_then_fail(batch_df, batch_id):
        type(job).apply_batch(job, batch_df, batch_id)
        raise ConnectionError("stopped before the batch was committed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(job, "apply_batch", write_then_fail)
        drain(job, *inboxes)
    drain(job, *inboxes)


def make_loan(loan_id, label, prediction_date=JAN, **features):
    return {
        "loan_id": loan_id,
        "customer_id": "CUS_0x1",
        "label": label,
        "prediction_date": prediction_date,
        **features,
    }


def test_results_are_empty_before_first_batch(spark, lake, tmp_path):
    folder = str(tmp_path)
    assert LabelStream(lake).labels().isEmpty()
    assert FinancialsStream(lake).outcome_counts().isEmpty()
    assert ScoringStream(spark, folder, []).monthly_figures().isEmpty()
    assert OutcomeStream(spark, folder).confusion().isEmpty()


def test_label_stream_merges_duplicates_and_corrections(spark, lake, tmp_path):
    inbox, job = tmp_path / "inbox", LabelStream(lake)
    paid_row, overdue_row = (
        make_row(LOANS, installment_num="6", overdue_amt=overdue_amt)
        for overdue_amt in ("0", "200")
    )
    write_to_inbox(
        inbox,
        LOANS.name,
        [
            make_row(LOANS),
            paid_row | {"loan_id": None},
            paid_row | {"snapshot_date": "soon"},
        ],
    )
    drain(job, inbox)
    assert job.labels().isEmpty()
    write_to_inbox(
        inbox,
        LOANS.name,
        [paid_row, paid_row | {"loan_id": "L2", "snapshot_date": "1/3/23"}],
    )
    drain(job, inbox)
    assert collect_sorted_rows(job.labels(), "loan_id", "label", "report_count") == [
        ("L1", 0, 1),
        ("L2", 0, 1),
    ]
    write_to_inbox(inbox, LOANS.name, [overdue_row, paid_row])
    crash_then_drain(job, inbox)
    assert collect_sorted_rows(job.labels(), "loan_id", "label", "report_count") == [
        ("L1", 1, 3),
        ("L2", 0, 1),
    ]


def test_streamed_labels_merge_with_batch_labels_without_rereading_old_reports(
    spark, lake, tmp_path
):
    matured_fields = {"installment_num": "6", "snapshot_date": "2023-07-01"}
    ledger = [
        *(make_row(LOANS, loan_id=loan_id) for loan_id in "abc"),
        make_row(LOANS, loan_id="a", **matured_fields),
    ]
    write_silver(lake, LOANS, make_feed_df(spark, LOANS, ledger))
    run_feature_store(lake, JAN)
    run_label_store(lake, JULY)
    inbox, job = tmp_path / "inbox", LabelStream(lake)
    for loan_id, overdue_amt in (("b", "200"), ("c", "0")):
        write_to_inbox(
            inbox,
            LOANS.name,
            [
                make_row(
                    LOANS, loan_id=loan_id, overdue_amt=overdue_amt, **matured_fields
                )
            ],
        )
        drain(job, inbox)
        for file in Path(job.folder, "reports").rglob("*.parquet"):
            file.write_text(
                "made-up damage, which only a read of old reports would notice"
            )
    labelled_rows = collect_sorted_rows(
        build_training_set(lake, JULY), "loan_id", "label", "label_def"
    )
    assert labelled_rows == [
        ("a", 0, "30dpd_6mob"),
        ("b", 1, "30dpd_6mob"),
        ("c", 0, "30dpd_6mob"),
    ]


def test_each_financial_row_is_routed_exactly_once(spark, lake, tmp_path):
    inbox = tmp_path / "inbox"
    job = FinancialsStream(lake)
    row_overrides = [
        {},
        {"annual_income": None},
        {"annual_income": "1", "monthly_inhand_salary": "1"},
        {"monthly_inhand_salary": "1"},
    ]
    row_overrides += [
        {"customer_id": None, "snapshot_date": None},
        {"snapshot_date": "1/1/25", "annual_income": "1"},
    ]
    for run_stream in (drain, crash_then_drain):
        write_to_inbox(
            inbox,
            FINANCIALS.name,
            [make_row(FINANCIALS, **overrides) for overrides in row_overrides],
        )
        run_stream(job, inbox)
    assert collect_sorted_rows(job.outcome_counts()) == [
        ("2023-01", "kept", 4),
        ("2023-01", "quarantine_income", 2),
        ("2023-01", "quarantine_salary", 2),
        ("undated", "bad_customer_id", 2),
        ("undated", "bad_snapshot_date", 2),
    ]
    batch_lake = Lake.temporary(spark)
    write_silver(
        batch_lake,
        FINANCIALS,
        make_feed_df(
            spark,
            FINANCIALS,
            [make_row(FINANCIALS, **overrides) for overrides in row_overrides] * 2,
        ),
    )
    for layer in ("silver", "quarantine"):
        streamed_df, expected_df = (
            data_lake.tables(layer)[FINANCIALS.name].read([JAN])
            for data_lake in (lake, batch_lake)
        )
        assert streamed_df.dtypes == expected_df.dtypes and collect_sorted_rows(
            streamed_df
        ) == collect_sorted_rows(expected_df)


def test_each_model_scores_each_loan_exactly_once(spark, tmp_path):
    models = [
        LinearModel("even", 1, 0.0, ()),
        LinearModel("steep", 2, 0.0, (Term("dti", 1e4, Scale(1.0, 0.0, 1.0)),)),
    ]
    inbox = tmp_path / "inbox"
    job = ScoringStream(spark, str(tmp_path / "out"), models)
    write_to_inbox(inbox, "labelled_loans", [make_loan("a", 0, dti=-1.0)])
    drain(job, inbox)
    write_to_inbox(
        inbox, "labelled_loans", [make_loan("b", 0), make_loan("c", 0, None, dti=1.0)]
    )
    crash_then_drain(job, inbox)
    assert job.predictions.read().count() == 6
    assert collect_sorted_rows(job.monthly_figures()) == [
        ("even", "2023-01", 2, 0, 0.5),
        ("even", "undated", 1, 0, 0.5),
        ("steep", "2023-01", 2, 1, 0.5),
        ("steep", "undated", 1, 1, 1.0),
    ]


def test_predictions_join_outcomes_regardless_of_arrival_order(spark, tmp_path):
    predictions_inbox = tmp_path / "scores"
    outcomes_inbox = tmp_path / "outcomes"
    job = OutcomeStream(spark, str(tmp_path / "out"))
    write_to_inbox(
        predictions_inbox,
        "model_predictions",
        [
            make_prediction("m", loan_id, 0.9, JAN)
            for loan_id in ("first", "first", "both", "never", None)
        ],
    )
    write_to_inbox(
        outcomes_inbox, "labelled_loans", [make_loan("both", 0), make_loan("last", 1)]
    )
    drain(job, predictions_inbox, outcomes_inbox)
    assert collect_sorted_rows(job.confusion()) == [("m", JAN, 0, 1, 0, 0, 0.0)]
    write_to_inbox(
        predictions_inbox,
        "model_predictions",
        [
            make_prediction("m", "last", 0.1, JAN),
            make_prediction("m", "last", 0.1, JAN, customer_id="other"),
        ],
    )
    write_to_inbox(outcomes_inbox, "labelled_loans", [make_loan("first", 1)])
    crash_then_drain(job, predictions_inbox, outcomes_inbox)
    assert collect_sorted_rows(job.confusion()) == [("m", JAN, 2, 1, 0, 1, 0.5)]

    # A later micro-batch reads only the new row and emits only that row's match.
    write_to_inbox(
        predictions_inbox, "model_predictions", [make_prediction("m", "both", 0.1, JAN)]
    )
    query = job.start(str(predictions_inbox), str(outcomes_inbox))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    assert collect_sorted_rows(job.confusion()) == [("m", JAN, 2, 1, 1, 1, 0.6)]


def test_unmatched_predictions_and_outcomes_do_not_use_state_store(spark, tmp_path):
    predictions_inbox = tmp_path / "scores"
    outcomes_inbox = tmp_path / "outcomes"
    job = OutcomeStream(spark, str(tmp_path / "out"))
    for run_count in (1, 2):
        write_to_inbox(
            predictions_inbox,
            "model_predictions",
            [
                make_prediction("m", loan_id, 0.9, JAN)
                for loan_id in ("a", "a", "waiting")
            ],
        )
        write_to_inbox(
            outcomes_inbox,
            "labelled_loans",
            [make_loan("a", 1), make_loan("unscored", 0)],
        )
        query = job.start(str(predictions_inbox), str(outcomes_inbox))
        query.awaitTermination()
        assert collect_sorted_rows(job.confusion()) == [
            ("m", JAN, 2 * run_count**2, 0, 0, 0, 1.0)
        ]
        assert (
            sum(
                state.numRowsTotal
                for progress in query.recentProgress
                for state in progress.stateOperators
            )
            == 0
        )
