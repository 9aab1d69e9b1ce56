"""Tests for random forest scoring. All loans are synthetic."""

import math

from riskloom.models.estimators import Forest
from riskloom.models.fitting import fit_models, score


def test_forest_scoring_groups_similar_loans_without_changing_scores(spark):
    loans_df = spark.range(200, numPartitions=1).selectExpr(
        "id", "double(id % 2) AS rate", "int(id % 2) AS label"
    )
    (forest,) = fit_models(loans_df, ["id"], [Forest(trees=3, max_depth=2)], ["rate"])
    assert [loan.rate for loan in score(loans_df, [({}, forest)]).collect()] == [
        0
    ] * 100 + [1] * 100

    edge_case_rows = [
        (200 + i, rate, 0)
        for i, rate in enumerate([None, math.nan, math.inf, -math.inf, 1e300])
    ]
    loans_df = loans_df.union(
        spark.createDataFrame(edge_case_rows, "id long, rate double, label int")
    )
    mllib_predictions = forest.classifier.transform(
        forest.preprocessor.vectorize(loans_df)
    ).collect()
    scores = [
        (loan.id, loan.prediction_proba)
        for loan in score(loans_df, [({}, forest)]).collect()
    ]
    assert sorted(scores) == sorted(
        (loan.id, loan.probability[1]) for loan in mllib_predictions
    )
