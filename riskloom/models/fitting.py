"""Fit MLlib classifiers and score DataFrames with them."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.models.binned_trees import supports_binned_fit, fit_binned
from riskloom.models.estimators import Forest, LogisticSpec, ModelSpec
from riskloom.models.preprocessing import Preprocessor, balanced_weight, label_counts
from riskloom.operators.frames import create_local_df, stack
from riskloom.session import run_concurrently, map_concurrently
from riskloom.sources import files
from riskloom.sources.scratch import checkpoint
from riskloom.sources.tables import replace_table

IMPORTANCE_TABLE = "feature_importances"

# Minimum row count for training trees on binned blocks, which costs more to start than MLlib but far less per row.
BINNED_FROM_ROWS = 100_000

_MAX_SORT_FEATURES = 15


@dataclass(frozen=True, eq=False)
class FittedModel:
    spec: ModelSpec
    preprocessor: Preprocessor
    classifier: ProbabilisticClassificationModel

    @property
    def intercept(self) -> float:
        return self.classifier.intercept if isinstance(self.spec, LogisticSpec) else 0.0

    def weights(self) -> dict[str, float]:
        """Return each feature's coefficient, or its impurity-based importance for tree models."""
        is_linear = isinstance(self.spec, LogisticSpec)
        vector = (
            self.classifier.coefficients
            if is_linear
            else self.classifier.featureImportances
        )
        return dict(zip(self.preprocessor.features, vector.toArray().tolist()))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by descending absolute weight, breaking ties by name."""
        ranked = sorted(
            self.weights().items(), key=lambda item: (-abs(item[1]), item[0])
        )
        rows = [
            (name, abs(weight), rank, weight)
            for rank, (name, weight) in enumerate(ranked, start=1)
        ]
        return create_local_df(
            spark,
            rows,
            "feature_name string, importance double, importance_rank int, weight double",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier, preprocessor, settings and feature importances to a new directory."""
        files.write_json(
            spark, files.join(folder, "settings.json"), self.spec.settings()
        )
        run_concurrently(
            spark,
            [
                partial(self.classifier.save, files.join(folder, "classifier")),
                partial(self.preprocessor.save, spark, folder),
                partial(
                    replace_table, self.importances(spark), folder, IMPORTANCE_TABLE
                ),
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FittedModel":
        spec = ModelSpec.from_settings(
            files.read_json(spark, files.join(folder, "settings.json"))
        )
        return cls(
            spec,
            Preprocessor.load(spark, folder),
            spec.fitted_class.load(files.join(folder, "classifier")),
        )


@dataclass(frozen=True)
class Effort:
    """Limits on training parallelism and training set size. Scoring always covers every row.

    ``tasks`` sets the parallelism, which is otherwise derived from the row count. ``max_rows`` trains on a
    sample of about that many rows, selected by key hash; by default all rows are used.
    """

    tasks: int | None = None
    max_rows: int | None = None

    def sample(self, train: DataFrame, keys: Sequence[str]) -> DataFrame:
        if self.max_rows is None:
            return train
        return train.filter(
            F.pmod(F.xxhash64(*keys), F.lit(max(train.count(), 1))) < self.max_rows
        )


def _choose_task_count(rows: int) -> int:
    """Derive the number of training tasks from the row count alone, so every cluster fits the same model.

    Training makes hundreds of passes, each costing a per-task scan plus a merge across all tasks. The square
    root balances these costs, up to the point where a partition would no longer fit in memory.
    """
    return math.ceil(max(math.sqrt(rows / 2_048), rows / 250_000))


def fit_models(
    train: DataFrame,
    keys: Sequence[str],
    specs: Sequence[ModelSpec],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    loan_types: Sequence[str] = (),
    effort: Effort = Effort(),
) -> list[FittedModel]:
    """Fit one shared preprocessor and then each model, using only ``train``.

    Tree models sample rows by position, so the training data is partitioned and sorted by the unique
    ``keys`` and then checkpointed. This keeps fits deterministic regardless of input order or executor loss.
    """
    spark = train.sparkSession
    train = effort.sample(train, keys)
    class_counts, preprocessor = run_concurrently(
        spark,
        [
            partial(label_counts, train),
            partial(
                Preprocessor.fit, train, numeric_cols, categorical_cols, loan_types
            ),
        ],
    )
    num_rows = sum(class_counts.values())
    if not num_rows:
        raise MissingInputError("there are no rows to train on")
    vectorized_df = checkpoint(
        preprocessor.vectorize(train)
        .repartition(effort.tasks or _choose_task_count(num_rows), *keys)
        .sortWithinPartitions(*keys)
        .select("features", "label", balanced_weight(class_counts).alias("weight"))
    )

    def uses_binned_fit(spec: ModelSpec) -> bool:
        return (
            num_rows >= BINNED_FROM_ROWS
            and set(class_counts) == {0, 1}
            and supports_binned_fit(spec, len(preprocessor.features))
        )

    def fit_classifier(spec: ModelSpec) -> ProbabilisticClassificationModel:
        if uses_binned_fit(spec):
            return fit_binned(
                spec, vectorized_df, [class_counts[0], class_counts[1]], effort.tasks
            )
        estimator = spec.estimator(num_rows)
        return (estimator.setWeightCol("weight") if spec.balanced else estimator).fit(
            vectorized_df
        )

    # Run binned fits sequentially: each caches one partition per core, and concurrent jobs would skew their placement.
    classifiers = map_concurrently(
        spark, filterfalse(uses_binned_fit, specs), fit_classifier
    )
    classifiers |= {
        spec: fit_classifier(spec) for spec in filter(uses_binned_fit, specs)
    }
    return [FittedModel(spec, preprocessor, classifiers[spec]) for spec in specs]


def _sort_for_cache_locality(
    rows: DataFrame, features_col: str, forest: FittedModel
) -> DataFrame:
    """Sort each partition by its quantized feature values, most important feature first.

    A forest is far larger than the CPU cache. In this order, adjacent rows mostly traverse the same branches.
    """
    top_features = (-forest.classifier.featureImportances.toArray()).argsort()[
        :_MAX_SORT_FEATURES
    ]
    key_terms = (
        f"{8**power}L * floor(least(greatest(_order[{index}], -4), 3))"
        for power, index in enumerate(top_features[::-1])
    )
    keyed_df = rows.withColumn("_order", vector_to_array(features_col)).withColumn(
        "_order", F.expr(" + ".join(key_terms))
    )
    return keyed_df.sortWithinPartitions("_order").drop("_order")


def score(
    rows: DataFrame, models: Sequence[tuple[Mapping[str, object], FittedModel]]
) -> DataFrame:
    """Score ``rows`` in a single pass, returning one row per input row and model.

    Each model is paired with its identifying columns, such as ``{"model_id": "model_1"}``. These are
    added along with ``prediction_proba`` and ``prediction_label``.
    """
    scored_df = rows
    vector_cols = {}
    model_outputs = []
    for index, (identity, model) in enumerate(models):
        if model.preprocessor not in vector_cols:
            vector_cols[model.preprocessor] = f"_features_{index}"
            scored_df = model.preprocessor.vectorize(
                scored_df, vector_cols[model.preprocessor]
            )
        if isinstance(model.spec, Forest) and not rows.isStreaming:
            scored_df = _sort_for_cache_locality(
                scored_df, vector_cols[model.preprocessor], model
            )
        classifier = model.classifier
        probability_col = f"_chances_{index}"
        param_map = {
            classifier.featuresCol: vector_cols[model.preprocessor],
            classifier.probabilityCol: probability_col,
            classifier.rawPredictionCol: "",
            classifier.predictionCol: "",
        }
        scored_df = classifier.transform(scored_df, param_map)
        # A forest trained without any defaults has no positive-class entry in its probability vector.
        model_outputs.append(
            {
                **identity,
                "prediction_proba": F.zeroifnull(
                    F.get(vector_to_array(F.col(probability_col)), 1)
                ),
            }
        )
    predicted_label = (F.col("prediction_proba") > 0.5).cast("int")
    return scored_df.select(*rows.columns, stack(model_outputs)).withColumn(
        "prediction_label", predicted_label
    )
