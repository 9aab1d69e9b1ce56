"""Tests for the quality and toxicity classifiers on held-out documents. Low-quality and toxic texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import factorization, queries
from riskloom.llm.labelled import sample_training_docs
from riskloom.llm.quality import QualityTrainingConfig, train_quality_model
from riskloom.llm.toxicity import ToxicityTraining, train_toxicity
from riskloom.llm.toxicity_features import FEATURES, dense_features
from riskloom.operators.frames import create_local_df
from riskloom.sources.tables import read_table
from tests.compare import sort_rows, pairwise_auc, collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text


def make_labels_df(spark, target, rows):
    return create_local_df(spark, rows, f"doc_id long, {target} int")


def assert_scores_edge_cases(spark, model):
    scores = collect_sorted_rows(
        model.score(make_documents_df(spark, make_edge_case_documents()))
    )
    assert [(doc_id,) for doc_id, _ in scores] == sort_rows(
        (doc_id,) for doc_id, _ in make_edge_case_documents()
    )
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[1000] == dict(scores)[1001]
    )
    assert model.score(
        make_documents_df(spark, [(1, None)])
    ).first().score == pytest.approx(dict(scores)[1000])
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_training_sample_is_capped_and_excludes_invalid_or_conflicting_labels(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((doc_id, f"text {doc_id}") for doc_id in range(9)),
            (0, "text 0 again"),
            (None, "x"),
        ],
    )
    labels_df = make_labels_df(
        spark,
        "toxic",
        [
            (0, 1),
            (0, 1),
            (1, 0),
            (2, 0),
            (2, 1),
            (3, None),
            (4, 7),
            (5, 1),
            (99, 1),
            (None, 1),
        ],
    )
    assert collect_sorted_rows(
        sample_training_docs(docs_df, labels_df, "toxic", 9)
    ) == [(0, 1, "text 0"), (1, 0, "text 1"), (5, 1, "text 5")]
    assert sample_training_docs(docs_df, labels_df, "toxic", 2).count() == 2


class TestQuality:
    def test_factorization_logits_match_explicit_pairwise_sum(self):
        rng = np.random.default_rng(11)
        parameters = rng.normal(size=(5, 9))
        values = rng.normal(size=7)
        rows = factorization.SparseRows(
            np.array([3, 0, 2, 5, 8, 1, 4]), values, np.array([0, 1, 5, 7])
        )
        terms = np.split((parameters[:, rows.features] * values).T, rows.bounds[1:-1])
        expected = [
            row_terms[:, 0].sum()
            + sum(a[1:] @ b[1:] for a, b in combinations(row_terms, 2))
            for row_terms in terms
        ]
        assert factorization.compute_logits(parameters, rows) == pytest.approx(expected)

    def test_learns_feature_interactions(self, spark):
        """Uppercase text is high quality in one source and low in the other, so linear weights cannot fit it."""
        rng = random.Random(12)
        docs_df = make_documents_df(
            spark,
            [
                (i, generate_text(rng, 40).upper() if i % 2 else generate_text(rng, 40))
                for i in range(800)
            ],
        )
        docs_df = docs_df.selectExpr("*", "doc_id div 2 % 2 AS source")
        quality_labels = [int(i % 2 == i // 2 % 2) for i in range(800)]
        labels_df = make_labels_df(
            spark, "quality", list(enumerate(quality_labels))[:600]
        )
        model = train_quality_model(
            docs_df, labels_df, ["source"], QualityTrainingConfig(shard_rows=300)
        )
        filtered_df = model.keep_good(docs_df.filter("doc_id >= 600"), 0.5)
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(filtered_df, "doc_id") == [
            (i,) for i in range(600, 800) if quality_labels[i]
        ]

    @pytest.mark.parametrize("labels", [[], [(1000, 1), (1009, 0), (999, 1)]])
    def test_handles_edge_case_rows_with_few_or_no_labels(self, spark, labels):
        assert_scores_edge_cases(
            spark,
            train_quality_model(
                make_documents_df(spark, make_edge_case_documents()),
                make_labels_df(spark, "quality", labels),
            ),
        )


class TestToxicity:
    def test_dense_features_match_expected_values(self):
        texts = [
            "YOU are an 1d10t!",
            "s.t.u.p.i.d looooser m*r*n",
            "idiot a b c d you",
            "you",
            "zorkle blim",
            "",
        ]
        lexicon = frozenset({("blim", 1.0), ("zork ", 0.2)})
        feature_vectors = dense_features(lexicon, pa.record_batch({"text": texts}))[
            "features"
        ].to_pylist()
        by_name = dict(zip(FEATURES, zip(*feature_vectors)))
        assert by_name["insult_total"] == (1, 3, 1, 0, 0, 0)
        assert by_name["abuse_near_second_person"] == (1, 0, 0, 0, 0, 0)
        assert by_name["obfuscation_rate"] == (0.25, 1, 0, 0, 0, 0)
        assert (
            by_name["capitals_rate"]
            == by_name["punctuation_rate"]
            == (0.25, 0, 0, 0, 0, 0)
        )
        assert (by_name["word_density"][4], by_name["stem_peak"][4]) == (0.5, 0.2)

    def test_learns_out_of_lexicon_words_and_is_calibrated(self, spark):
        """One third of the texts contain a synthetic insult, and 90% of those are labelled toxic."""
        rng = random.Random(13)
        rows = [
            (
                i,
                f"{generate_text(rng, 30)} {'fuvzog' * (i % 3 == 0)} {generate_text(rng, 9)}",
            )
            for i in range(1500)
        ]
        toxic_labels = [
            (i, int(i % 3 == 0 and rng.random() < 0.9)) for i in range(1200)
        ]
        model = train_toxicity(
            make_documents_df(spark, rows),
            make_labels_df(spark, "toxic", toxic_labels),
            ToxicityTraining(trees=5),
        )
        scores = np.array(
            [
                score
                for _, score in collect_sorted_rows(
                    model.score(make_documents_df(spark, rows[1200:]))
                )
            ]
        )
        assert (
            scores[::3].mean() == pytest.approx(0.9, abs=0.06)
            and scores[1::3].max() < 0.1
        )
        assert_scores_edge_cases(spark, model)

    @pytest.mark.parametrize("labels", [[], [(1000, 1)], [(1000, 1), (1009, 0)]])
    def test_handles_edge_case_rows_with_few_or_no_labels(self, spark, labels):
        docs_df = make_documents_df(spark, make_edge_case_documents())
        assert_scores_edge_cases(
            spark,
            train_toxicity(
                docs_df,
                make_labels_df(spark, "toxic", labels),
                ToxicityTraining(trees=2),
            ),
        )


@pytest.mark.parametrize(
    ("query", "target", "least"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_root, tmp_path, query, target, least
):
    data_dir = str(data_root / "sf0.01")
    scores_df = query(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert (
        pairwise_auc(*zip(*collect_sorted_rows(held_out_df, target, "score"))) > least
    )

    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.01" / "documents.parquet"
    )
    labels_df.join(held_out_df, "doc_id", "left_anti").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        scores_df
    )
