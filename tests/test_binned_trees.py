"""Tests comparing binned tree training with MLlib. All loans are synthetic."""

import numpy as np
import pytest
from pyspark.ml import Estimator

from riskloom.models import binned_trees, fitting
from riskloom.models.estimators import Boosting, Forest
from riskloom.models.fitting import FittedModel, fit_models, score
from riskloom.sources.scratch import materialize

FEATURES = ["rate", "cards", "noise", "constant"]
NUM_LOANS = 24_000


@pytest.fixture(scope="module")
def loans(spark):
    """Return a loan dataset larger than the sample used to compute bin edges."""
    features_df = spark.range(NUM_LOANS, numPartitions=2).selectExpr(
        "id",
        "rand(1) AS rate",
        "int(5 * rand(20)) AS cards",
        "randn(30) AS noise",
        "1 AS constant",
    )
    return materialize(
        features_df.selectExpr(
            "*", "int(rand(40) < 0.7 * rate * rate + 0.07 * cards) AS label"
        )
    )


def force_binned_training(monkeypatch):
    monkeypatch.setattr(fitting, "BINNED_FROM_ROWS", 0)
    monkeypatch.setattr(binned_trees, "BLOCK_ROWS", 2_500)
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("the rows went to MLlib's fit")
    )


def predict_probabilities(loans, model):
    return (
        score(loans, [({}, model)])
        .toArrow()
        .sort_by("id")["prediction_proba"]
        .to_numpy()
    )


def test_binned_gradient_boosting_matches_mllib(loans, monkeypatch):
    specs = [
        Boosting(trees=4, max_depth=3),
        Boosting(trees=3, max_depth=4, balanced=True, min_leaf_rows=3_000),
    ]
    mllib_models = fit_models(loans, ["id"], specs, FEATURES)
    force_binned_training(monkeypatch)
    monkeypatch.setattr(binned_trees, "_TREES_PER_CHECKPOINT", 2)
    for model, reference in zip(
        fit_models(loans, ["id"], specs, FEATURES), mllib_models
    ):
        np.testing.assert_allclose(
            predict_probabilities(loans, model),
            predict_probabilities(loans, reference),
            atol=1e-8,
        )
        assert model.weights() == pytest.approx(reference.weights(), abs=1e-8)


def test_binned_trees_with_row_sampling_match_mllib_quality(
    spark, loans, monkeypatch, settings, tmp_path
):
    specs = [
        Forest(trees=40, max_depth=5),
        Boosting(trees=3, max_depth=3, row_share=0.8),
    ]
    labels = loans.toArrow().sort_by("id")["label"].to_numpy()
    mllib_models = fit_models(loans, ["id"], specs, FEATURES)
    force_binned_training(monkeypatch)
    models = fit_models(loans, ["id"], specs, FEATURES)
    for model, reference, subsampling_rate in zip(models, mllib_models, (1, 0.8)):
        scores, model_dir = predict_probabilities(loans, model), str(
            tmp_path / model.spec.model_type
        )
        brier_scores = [
            np.mean((probabilities - labels) ** 2)
            for probabilities in (scores, predict_probabilities(loans, reference))
        ]
        assert brier_scores[0] == pytest.approx(brier_scores[1], rel=0.02)
        assert model.weights() == pytest.approx(reference.weights(), abs=0.03)
        model.save(spark, model_dir)
        np.testing.assert_array_equal(
            predict_probabilities(loans, FittedModel.load(spark, model_dir)), scores
        )
        root_nodes_df = (
            spark.read.parquet(f"{model_dir}/classifier/data")
            .filter("nodeData.id = 0")
            .select("nodeData.rawCount")
        )
        sample_sizes = [count for (count,) in root_nodes_df.collect()]
        assert (
            sample_sizes
            == pytest.approx(
                [subsampling_rate * NUM_LOANS] * model.spec.trees, rel=0.03
            )
            and len(set(sample_sizes)) > 1
        )

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "777"})
    monkeypatch.setattr(binned_trees, "_HISTOGRAM_CELLS_PER_TASK", 50_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    (refitted_model,) = fit_models(loans.repartition(5), ["id"], specs[:1], FEATURES)
    np.testing.assert_allclose(
        predict_probabilities(loans, refitted_model),
        predict_probabilities(loans, models[0]),
        atol=1e-12,
    )
