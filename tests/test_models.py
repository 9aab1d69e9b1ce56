"""Model training and scoring tests on a small synthetic dataset with a known signal and edge-case rows."""

import re
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.config import TrainingConfig
from riskloom.errors import MissingInputError
from riskloom.lake.direct import build_gold_lake
from riskloom.lake.feature_store import get_feature_names, build_training_set
from riskloom.models import inference, queries, retraining, selection
from riskloom.models.estimators import Boosting, Forest, LogisticSpec, ModelSpec
from riskloom.models.fitting import IMPORTANCE_TABLE, FittedModel, fit_models, score
from riskloom.models.linear import LinearModel, Term, score_linear
from riskloom.models.monthly_training import (
    SPLIT_PREDICTIONS,
    get_model_registry,
    train_monthly,
)
from riskloom.models.predictions import PredictionStore, backfill
from riskloom.models.preprocessing import Scale
from riskloom.models.registry import ModelRegistry
from riskloom.monitoring.versions import run_deployment_checks
from riskloom.operators.frames import create_local_df
from riskloom.operators.splits import SplitWindow
from riskloom.schemas import CATEGORY_FEATURES, LOANS, NUMERIC_FEATURES
from riskloom.sources.tables import read_table
from tests.builders import (
    make_prediction,
    make_row,
    make_table_df,
    version,
    write_tables,
)
from tests.compare import pairwise_auc, collect_sorted_rows

RUN_DATE = date(2024, 12, 1)
FAST_MODELS = (
    LogisticSpec(),
    Forest(trees=5, max_depth=3),
    Boosting(trees=3, max_depth=2, row_share=0.8),
)


@pytest.fixture(scope="module")
def loans(spark, book_tables):
    return read_table(spark, book_tables, "labelled_loans")


def between(book, start_date, end_date):
    return pd.DataFrame(
        loan
        for loan in book["labelled_loans"]
        if loan["prediction_date"] and start_date <= loan["prediction_date"] <= end_date
    )


def fit_reference_logistic(train_pdf, c=1.0, features=NUMERIC_FEATURES):
    """Fit a reference logistic regression in NumPy; return its coefficients (intercept first) and an AUC function."""
    raw_pdf = train_pdf[list(features)].astype(float)
    medians = raw_pdf.apply(
        lambda column: column.dropna().median() if column.notna().any() else 0.0
    )
    mean = raw_pdf.fillna(medians).mean()
    std = raw_pdf.fillna(medians).std(ddof=0).replace(0, 1)

    def build_design_matrix(pdf):
        scaled = (pdf[list(features)].astype(float).fillna(medians) - mean) / std
        return np.column_stack([np.ones(len(pdf)), scaled])

    x = build_design_matrix(train_pdf)
    y = train_pdf.label.to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0] + [1 / c] * len(features))
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        proba = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (weights * proba * (1 - proba)) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (proba - y)) + penalty @ beta)
    return beta, lambda pdf: pairwise_auc(pdf.label, build_design_matrix(pdf) @ beta)


class TestPreparation:
    def test_class_weights_balance_training_split(self, spark, book, book_tables):
        split_pdf = queries.stratified_split(spark, book_tables).toPandas()
        train_pdf = split_pdf[split_pdf.split == "train"]
        assert sorted(split_pdf.loan_id) == sorted(
            loan["loan_id"] for loan in book["labelled_loans"]
        )
        for label, class_pdf in split_pdf.groupby("label"):
            assert (class_pdf.split == "test").sum() == round(0.2 * len(class_pdf))
            assert set(class_pdf.class_weight) == {
                len(train_pdf) / (2 * (train_pdf.label == label).sum())
            }

    def test_feature_profile_matches_training_window(self, spark, book, book_tables):
        train_pdf = between(book, date(2023, 1, 1), date(2023, 12, 1))
        profile = {
            name: stats
            for name, *stats in collect_sorted_rows(
                queries.training_feature_profile(spark, book_tables)
            )
        }
        assert set(profile) == set(NUMERIC_FEATURES) and profile.pop("fe_10_std") == [
            0,
            len(train_pdf),
            *[None] * 7,
        ]
        for name, (count, null_count, *summary_stats, p25, p50, p75) in profile.items():
            values = train_pdf[name].dropna().astype(float)
            assert (count, null_count) == (len(values), len(train_pdf) - len(values))
            assert summary_stats == pytest.approx(
                [values.min(), values.max(), values.mean(), values.std(ddof=0)]
            )
            for quantile, actual in ((0.25, p25), (0.5, p50), (0.75, p75)):
                assert (values < actual).sum() <= (quantile + 0.01) * count and (
                    values <= actual
                ).sum() >= (quantile - 0.01) * count


class TestLogistic:
    def test_coefficients_match_reference_fit(self, spark, book, book_tables):
        beta, _ = fit_reference_logistic(
            between(book, date(2023, 1, 1), date(2023, 12, 1))
        )
        actual = dict(
            collect_sorted_rows(queries.logistic_coefficients(spark, book_tables))
        )
        assert actual == pytest.approx(
            dict(zip(("intercept", *NUMERIC_FEATURES), beta)), abs=1e-4
        )

    def test_single_class_returns_no_coefficients(self, spark, book, tmp_path):
        data_dir = write_tables(
            {
                "labelled_loans": [
                    loan | {"label": 0} for loan in book["labelled_loans"]
                ]
            },
            tmp_path,
        )
        assert queries.logistic_coefficients(spark, data_dir).isEmpty()

    def test_out_of_time_metrics_match_reference_fit(self, spark, book, book_tables):
        _, reference_auc = fit_reference_logistic(
            between(book, date(2023, 1, 1), date(2023, 12, 1))
        )
        metrics_by_split = {
            row.split: row
            for row in queries.out_of_time_evaluation(spark, book_tables).collect()
        }
        assert len(metrics_by_split) == 11
        for actual in metrics_by_split.values():
            pdf = between(book, actual.start_date, actual.end_date)
            expected = (
                len(pdf),
                reference_auc(pdf),
                metrics_by_split["validation"].roc_auc - reference_auc(pdf),
            )
            assert (
                actual.loan_count,
                actual.roc_auc,
                actual.auc_drop,
            ) == pytest.approx(expected)

    def test_tuning_matches_reference_fits_and_requires_min_validation_samples(
        self, spark, book, book_tables, loans
    ):
        config = TrainingConfig.load()
        train_pdf, val_pdf, test_pdf, _ = (
            between(book, window.start, window.end)
            for window in config.windows(RUN_DATE)
        )
        for actual in queries.tune_on_validation(spark, book_tables).collect():
            _, reference_auc = fit_reference_logistic(train_pdf, actual.c_value)
            assert (
                actual[1:4] == (len(train_pdf), len(val_pdf), len(test_pdf))
                and not actual.is_best
            )
            assert (actual.val_auc, actual.test_auc) == pytest.approx(
                (reference_auc(val_pdf), reference_auc(test_pdf))
            )
        tuning_results = retraining.tune_regularisation(
            loans, RUN_DATE, replace(config, min_validation_samples=10), [10, 0.001]
        ).collect()
        assert [row for row in tuning_results if row.is_best] == [
            max(
                tuning_results,
                key=lambda row: (row.val_auc, row.val_accuracy, -row.c_value),
            )
        ]

    def test_quarterly_candidates_match_reference_fits(self, spark, book, book_tables):
        production_auc_fn = None
        for actual in sorted(
            queries.quarterly_rolling_retrain(spark, book_tables).collect()
        ):
            splits = [
                between(book, window.start, window.end)
                for window in TrainingConfig.load().windows(actual.run_date, "relative")
            ]
            _, candidate_auc_fn = fit_reference_logistic(splits[0])
            old_auc = production_auc_fn and production_auc_fn(splits[-1])
            new_auc = candidate_auc_fn(splits[-1])
            assert actual[1:] == pytest.approx(
                (
                    *map(len, splits),
                    new_auc,
                    old_auc,
                    old_auc is None or new_auc - old_auc >= 0.02,
                )
            )
            production_auc_fn = (
                candidate_auc_fn if actual.promoted else production_auc_fn
            )

    def test_better_candidate_is_promoted_and_can_be_rolled_back(
        self, spark, loans, tmp_path
    ):
        registry = ModelRegistry(spark, str(tmp_path))
        config = TrainingConfig.load()
        name = retraining.ROLLING_MODEL
        retraining.rolling_retrain(
            loans.withColumn("label", 1 - F.col("label")),
            registry,
            [date(2024, 6, 1)],
            config,
        )
        candidate = retraining.rolling_retrain(
            loans, registry, [RUN_DATE], config
        ).first()
        assert (
            candidate.promoted
            and candidate.production_auc < 0.5
            and registry.production(name).version_id == 2
        )
        registry.promote(name, 1)
        assert registry.production(name).load().weights()["interest_rate"] < 0
        assert collect_sorted_rows(
            run_deployment_checks(registry.versions()), "version_id", "model_id"
        ) == [(1, name), (2, name)]
        with pytest.raises(MissingInputError):
            registry.promote(name, 3)


class TestCandidates:
    def test_all_candidates_reach_high_holdout_auc(self, spark, book, book_tables):
        leaderboard = queries.train_select_register(spark, book_tables).collect()
        holdout_count = sum(
            round(0.2 * count)
            for count in np.bincount([loan["label"] for loan in book["labelled_loans"]])
        )
        assert [row.model_name for row in leaderboard] == [
            "logistic_regression",
            "random_forest",
            "gradient_boosting",
        ]
        assert all(
            row.test_auc > 0.8 and row.test_samples == holdout_count
            for row in leaderboard
        )
        assert [row for row in leaderboard if row.is_best] == [
            max(leaderboard, key=lambda row: row.test_auc)
        ]

    def test_random_forest_ranks_predictive_feature_first(self, spark, book_tables):
        importance_df = queries.forest_feature_importance(spark, book_tables)
        ranked = collect_sorted_rows(
            importance_df, "importance_rank", "feature_name", "importance"
        )
        assert ranked[0][:2] == (1, "interest_rate") and sum(
            importance for *_, importance in ranked
        ) == pytest.approx(1)
        assert [rank for rank, *_ in ranked] == list(range(1, 16)) and (
            "fe_10_std",
            0.0,
        ) in [row[1:] for row in ranked]

    @pytest.mark.parametrize("spec", FAST_MODELS, ids=lambda spec: spec.model_type)
    def test_reloaded_best_model_reproduces_test_predictions(
        self, spark, loans, book_tables, tmp_path, spec
    ):
        (tmp_path / selection.BEST_MODEL / "versions" / "1").mkdir(parents=True)
        registry = ModelRegistry(spark, str(tmp_path))
        assert registry.newest(selection.BEST_MODEL) is None
        leaderboard_df = selection.run_training(
            spark, book_tables, str(tmp_path), [spec, spec]
        ).leaderboard
        assert [row.is_best for row in leaderboard_df.collect()] == [True, False]
        best_model = registry.newest(selection.BEST_MODEL)
        stored_df = best_model.table(selection.TEST_PREDICTIONS)
        rescored_df = score(
            loans.join(stored_df, "loan_id", "left_semi"),
            [(best_model.identity, best_model.load())],
        )
        assert collect_sorted_rows(
            rescored_df, "loan_id", "prediction_proba"
        ) == collect_sorted_rows(stored_df, "loan_id", "prediction_proba")
        assert (
            best_model.version_id,
            best_model.load().spec,
            len(best_model.metadata["features"]),
        ) == (2, spec, 15)

    def test_fit_is_independent_of_row_order(self, loans):
        input_dfs = (loans, loans.repartition(5).sortWithinPartitions("age"))
        original_models, reordered_models = (
            fit_models(df, ["loan_id"], FAST_MODELS, NUMERIC_FEATURES)
            for df in input_dfs
        )
        for original, reordered in zip(original_models, reordered_models):
            assert original.weights() == pytest.approx(reordered.weights(), abs=1e-6)

    def test_scoring_handles_single_class_models_and_missing_features(self, loans):
        models = fit_models(
            loans.where("label = 0"),
            ["loan_id"],
            FAST_MODELS,
            NUMERIC_FEATURES,
            CATEGORY_FEATURES,
        )
        candidates = [({"model": index}, model) for index, model in enumerate(models)]
        malformed_df = loans.drop("dti", "occupation").withColumn("age", F.lit("text"))
        assert collect_sorted_rows(
            score(malformed_df, candidates).groupBy("prediction_label").count()
        ) == [(0, 3 * loans.count())]

    def test_rejects_unknown_model_type(self):
        with pytest.raises(ValueError, match="model type"):
            ModelSpec.from_settings({"model_type": "coin_toss"})


class TestMonthlyModels:
    @pytest.mark.parametrize(
        "query", [queries.monthly_train_logistic, queries.monthly_train_boosted]
    )
    def test_reaches_high_auc_on_holdout_windows(self, spark, book_tables, query):
        scored_pdf = query(spark, book_tables).toPandas()
        holdout_pdf = scored_pdf[scored_pdf.split != "train"]
        assert set(scored_pdf.split) == {"train", "validation", "test", "oot"}
        assert not scored_pdf.duplicated(
            ["loan_id", "customer_id", "snapshot_date"]
        ).any()
        assert pairwise_auc(holdout_pdf.label, holdout_pdf.prediction_proba) > 0.8

    def test_correction_on_last_extract_date_determines_label(
        self, spark, book, tmp_path
    ):
        snapshots = [
            ("0", "2024-05-01", "0"),
            ("6", "2024-11-01", "0"),
            ("6", "2024-12-31", "200"),
        ]
        corrected_rows = [
            make_row(LOANS, installment_num=mob, snapshot_date=day, overdue_amt=overdue)
            for mob, day, overdue in snapshots
        ]
        data_dir = write_tables(
            {LOANS.name: book[LOANS.name] + corrected_rows}, tmp_path
        )
        scored_df = queries.monthly_train_logistic(spark, data_dir)
        assert collect_sorted_rows(
            scored_df.where("loan_id = 'L1'"), "split", "label"
        ) == [("oot", 1)]

    def test_logistic_model_matches_reference_fit_on_training_window(
        self, spark, book_tables
    ):
        lake = build_gold_lake(spark, book_tables)
        labelled_df = build_training_set(lake, RUN_DATE, worst_label_only=True)
        train_pdf = labelled_df.where(
            "snapshot_date BETWEEN '2023-01-01' AND '2023-12-01'"
        ).toPandas()
        vocabulary = sorted(train_pdf.loan_types.explode().dropna().unique())
        for term in vocabulary:
            pattern = re.compile(rf"(?<!\w){re.escape(term)}(?!\w)", re.ASCII)
            train_pdf[term] = [
                np.nan if types is None else float(any(map(pattern.search, types)))
                for types in train_pdf.loan_types
            ]
        beta, _ = fit_reference_logistic(
            train_pdf, features=[*get_feature_names(labelled_df), *vocabulary]
        )
        model = train_monthly(lake, RUN_DATE, TrainingConfig.load(), ["model_1"])[
            "model_1"
        ].load()
        assert [model.intercept, *model.weights().values()] == pytest.approx(
            beta, abs=1e-3
        )

    def test_encodes_every_loan_type_in_training_window(self, spark, book_tables):
        lake = build_gold_lake(spark, book_tables)
        loan_types_sql = "transform(sequence(1, 3), seed -> concat('Kind ', pmod(hash(loan_id, seed), 130), ' Loan'))"
        loan_types_col = F.expr(
            f"if(pmod(hash(loan_id), 10) = 0, NULL, sort_array(array_distinct({loan_types_sql})))"
        )
        lake.feature_store.replace(
            lake.feature_store.read()
            .withColumn("loan_types", loan_types_col)
            .checkpoint()
        )
        labelled_df = build_training_set(lake, RUN_DATE, worst_label_only=True)
        train_pdf = labelled_df.where(
            "snapshot_date BETWEEN '2023-01-01' AND '2023-12-01'"
        ).toPandas()
        flags = {
            f"has_kind_{i}_loan": [
                np.nan if types is None else f"Kind {i} Loan" in types
                for types in train_pdf.loan_types
            ]
            for i in range(130)
        }
        features = [*get_feature_names(labelled_df), *flags]
        beta, _ = fit_reference_logistic(
            train_pdf.join(pd.DataFrame(flags, dtype=float)), features=features
        )
        model = train_monthly(lake, RUN_DATE, TrainingConfig.load(), ["model_1"])[
            "model_1"
        ].load()
        assert model.weights() == pytest.approx(dict(zip(features, beta[1:])), abs=1e-3)

    def test_sparse_and_dense_loan_type_encodings_give_same_scores(
        self, spark, monkeypatch, tmp_path
    ):
        loan_type_lists = [
            None,
            [],
            ["Auto Loan"],
            ["Auto Loan", "Boat Loan"],
            ["Loan"],
            ["Auto Loan"],
            ["Auto-Loan"],
        ]
        rows = [
            (i, i % 5, loan_type_lists[i % 7], int(i % 11 < i % 7 + 2))
            for i in range(210)
        ]
        train_df = create_local_df(
            spark, rows, "id int, size int, loan_types array<string>, label int"
        )
        vocabulary = ["Auto Loan", "Auto-Loan", "Boat Loan", "Loan", "Unused Loan"]
        scores = []
        for dense_limit in (len(vocabulary), 0):
            monkeypatch.setattr(
                "riskloom.models.preprocessing.DENSE_LOAN_TYPES", dense_limit
            )
            model_dir = str(tmp_path / str(dense_limit))
            logistic, boosted = fit_models(
                train_df,
                ["id"],
                [LogisticSpec(), Boosting(trees=2, max_depth=2)],
                ["size"],
                [],
                vocabulary,
            )
            logistic.save(spark, model_dir)
            scored_df = score(
                train_df,
                [
                    ({"model": 1}, FittedModel.load(spark, model_dir)),
                    ({"model": 2}, boosted),
                ],
            )
            scores.append(
                [
                    proba
                    for *_, proba in collect_sorted_rows(
                        scored_df, "id", "model", "prediction_proba"
                    )
                ]
            )
            assert len(logistic.weights()) == 1 + len(vocabulary)
        assert len(scores[0]) == 420 and scores[1] == pytest.approx(scores[0], abs=1e-4)

    def test_both_models_score_every_application(self, spark, book, book_tables):
        scored_pdf = queries.monthly_inference(spark, book_tables).toPandas()
        application_count = (
            build_gold_lake(spark, book_tables).feature_store.read().count()
        )
        assert scored_pdf.groupby("model_id").size().to_dict() == {
            "model_1": application_count,
            "model_2": application_count,
        }
        assert scored_pdf.prediction_proba.between(0, 1).all()
        for _, model_pdf in scored_pdf.merge(
            between(book, date(2024, 1, 1), RUN_DATE), on="loan_id"
        ).groupby("model_id"):
            assert pairwise_auc(model_pdf.label, model_pdf.prediction_proba) > 0.8

    def test_training_and_inference_end_to_end(self, spark, book_tables):
        lake = build_gold_lake(spark, book_tables)
        config = replace(
            TrainingConfig.load(),
            models={"model_1": LogisticSpec(), "model_2": FAST_MODELS[2]},
        )
        initial_models = train_monthly(lake, RUN_DATE, config, ["model_1"])
        assert not inference.run_monthly_inference(lake)

        may = date(2024, 5, 1)
        store = inference.get_prediction_store(lake)
        holdout_df = lake.feature_store.read(
            since=date(2024, 1, 1), until=date(2024, 4, 1)
        ).checkpoint()
        lake.feature_store.replace(holdout_df.withColumn("interest_rate", F.lit(999.0)))
        retrained = train_monthly(lake, RUN_DATE, config)["model_1"]
        assert retrained.load().weights() == pytest.approx(
            initial_models["model_1"].load().weights(), abs=1e-9
        )
        assert (
            retrained.metadata["label_definition"] == "30dpd_6mob"
            and len(retrained.metadata["windows"]) == 4
        )
        ranked = collect_sorted_rows(
            retrained.table(IMPORTANCE_TABLE),
            "importance_rank",
            "feature_name",
            "weight",
        )
        weights_by_magnitude = sorted(
            retrained.load().weights().items(),
            key=lambda entry: (-abs(entry[1]), entry[0]),
        )
        assert [entry[1:] for entry in ranked] == weights_by_magnitude
        assert (
            get_model_registry(lake).versions().where("oot_roc_auc > 0.7").count() == 3
        )

        for run_date in (RUN_DATE, may, may):
            assert inference.run_monthly_inference(lake, run_date)
        assert collect_sorted_rows(store.read().groupBy("inference_date").count()) == [
            (may, 60),
            (RUN_DATE, 60),
        ]
        split_predictions_df = initial_models["model_1"].table(SPLIT_PREDICTIONS)
        inference_df = store.read([may]).where("model_id = 'model_1'")
        expected = dict(
            collect_sorted_rows(
                split_predictions_df.where("split = 'oot'"),
                "loan_id",
                "prediction_proba",
            )
        )
        assert dict(
            collect_sorted_rows(inference_df, "loan_id", "prediction_proba")
        ) == pytest.approx(expected)

        empty_window = SplitWindow("validation", date(2021, 1, 1), date(2021, 1, 1))
        with pytest.raises(MissingInputError, match="validation"):
            train_monthly(
                lake,
                RUN_DATE,
                replace(
                    config, absolute_windows=(config.absolute_windows[0], empty_window)
                ),
            )


class TestPredictions:
    def test_daily_inference_reports_missing_features_and_requires_logistic_model(
        self, spark, tmp_path
    ):
        weight_row = {
            "version_id": 1,
            "fill_value": 1.0,
            "mean_value": 0.0,
            "std_value": 1.0,
            "weight": 1.0,
        }
        tables = {
            "labelled_loans": [
                {"loan_id": loan_id, "customer_id": "c", "label": 0, "dti": dti}
                for loan_id, dti in (("a", -1.0), ("b", None))
            ],
            "model_versions": [
                version(1, "m"),
                version(2, "m", model_type="random_forest"),
            ],
            "model_weights": [
                {**weight_row, "feature_name": name} for name in ("dti", "label")
            ],
        }
        data_dir = write_tables(tables, tmp_path)
        report = inference.run_daily_inference(
            spark, data_dir, data_dir, data_dir, RUN_DATE
        )
        assert (
            report.absent_features,
            report.loan_count,
            report.predicted_defaults,
        ) == (["label"], 2, 1)
        assert report.mean_score == pytest.approx((0.5 + 1 / (1 + np.exp(-2))) / 2)
        write_tables({"model_versions": tables["model_versions"][1:]}, tmp_path)
        with pytest.raises(MissingInputError, match="no logistic model"):
            inference.run_daily_inference(spark, data_dir, data_dir, data_dir, RUN_DATE)

    def test_upsert_is_independent_of_batch_order(self, spark, tmp_path):
        batches = [
            [
                make_prediction("m", "a", 0.9, RUN_DATE, 1),
                make_prediction("m", "b", 0.1, date(2024, 12, 9)),
                make_prediction("m", None, 0.5, RUN_DATE),
            ],
            [
                make_prediction("m", "a", 0.2, RUN_DATE, 2),
                make_prediction("m", "a", 0.3, RUN_DATE, 2),
                make_prediction("n", "a", 0.6, RUN_DATE),
            ],
        ]
        for index, ordered_batches in enumerate(permutations(batches)):
            store = PredictionStore(spark, str(tmp_path / str(index)), monthly=True)
            for batch in (*ordered_batches, [], ordered_batches[0]):
                store.upsert(make_table_df(spark, "model_predictions", batch))
            assert collect_sorted_rows(
                store.read(), "model_id", "loan_id", "prediction_proba"
            ) == [
                ("m", "a", 0.3),
                ("m", "b", 0.1),
                ("n", "a", 0.6),
            ]

    def test_upsert_skips_duplicate_batch_and_recovers_from_interrupted_write(
        self, spark, tmp_path, monkeypatch
    ):
        store = PredictionStore(spark, str(tmp_path))
        first_batch_df, second_batch_df = (
            make_table_df(
                spark,
                "model_predictions",
                [make_prediction("m", loan_id, 0.5, RUN_DATE)],
            )
            for loan_id in "ab"
        )
        store.upsert(first_batch_df)
        stored_files = store.read().inputFiles()
        store.upsert(first_batch_df)
        assert store.read().inputFiles() == stored_files

        def clear_partition_and_fail(merged_df):
            store.table.replace(store.read().limit(0), [RUN_DATE])
            raise ConnectionError("stopped between emptying a folder and filling it")

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(store, "publish", clear_partition_and_fail)
            store.upsert(second_batch_df)
        assert store.read().isEmpty()
        store.upsert(second_batch_df)
        assert collect_sorted_rows(store.read(), "loan_id") == [("a",), ("b",)]

    def test_backfill_adds_only_missing_predictions(self, spark, tmp_path):
        store = PredictionStore(spark, str(tmp_path), monthly=True)
        store.publish(
            make_table_df(
                spark,
                "model_predictions",
                [make_prediction("m", "old", 0.1, date(2024, 11, 30))],
            )
        )
        inference_dates = [
            date(2024, 9, 30),
            date(2024, 10, 1),
            date(2024, 11, 1),
            date(2024, 12, 31),
            None,
        ]
        loans_df = create_local_df(
            spark,
            [(str(day), "c", day, 1.0) for day in inference_dates],
            "loan_id string, customer_id string, inference_date date, dti double",
        )
        scorers = {
            "m": partial(
                score_linear,
                models=[
                    LinearModel("m", 1, 0.0, (Term("dti", 1.0, Scale(0.0, 0.0, 1.0)),))
                ],
            )
        }
        added = [
            collect_sorted_rows(
                backfill(store, loans_df, scorers, RUN_DATE, months), "loan_id"
            )
            for months in (1, 3, 3)
        ]
        assert added == [[("2024-12-31",)], [("2024-10-01",)], []]
        assert collect_sorted_rows(store.read(), "loan_id", "version_id") == [
            ("2024-10-01", 1),
            ("2024-12-31", 1),
            ("old", None),
        ]
        with pytest.raises(ValueError, match="at least 1"):
            backfill(store, loans_df, scorers, RUN_DATE, 0)
