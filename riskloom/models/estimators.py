"""Hyperparameter specs and MLlib estimators for the three loan default model types."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml import classification as mllib


@dataclass(frozen=True)
class ModelSpec:
    """Base model specification. If ``balanced`` is set, rows are weighted so both classes have equal total weight."""

    model_type: ClassVar[str]
    fitted_class: ClassVar[type]

    balanced: bool = False

    @staticmethod
    def from_settings(settings: Mapping[str, object]) -> "ModelSpec":
        spec_classes = {
            spec_class.model_type: spec_class
            for spec_class in ModelSpec.__subclasses__()
        }
        parameters = dict(settings)
        model_type = parameters.pop("model_type")
        if model_type not in spec_classes:
            raise ValueError(
                f"model type must be one of {sorted(spec_classes)}, not {model_type!r}"
            )
        return spec_classes[model_type](**parameters)

    def settings(self) -> dict[str, object]:
        return {"model_type": self.model_type, **asdict(self)}

    def estimator(self, train_rows: int) -> Estimator:
        raise NotImplementedError


@dataclass(frozen=True)
class LogisticSpec(ModelSpec):
    """Logistic regression minimising ``c`` times the summed log loss plus half the sum of squared coefficients."""

    model_type = "logistic_regression"
    fitted_class = mllib.LogisticRegressionModel

    balanced: bool = True
    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-7

    def estimator(self, train_rows: int) -> Estimator:
        # MLlib averages the loss instead of summing it, so divide the L2 penalty by the row count.
        return mllib.LogisticRegression(
            family="binomial",
            regParam=1 / (self.c * train_rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )


@dataclass(frozen=True)
class Forest(ModelSpec):
    model_type = "random_forest"
    fitted_class = mllib.RandomForestClassificationModel

    balanced: bool = True
    trees: int = 100
    max_depth: int = 10
    seed: int = 42

    def estimator(self, train_rows: int) -> Estimator:
        # Cache node IDs to avoid sending the growing forest to executors on every pass.
        return mllib.RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            cacheNodeIds=True,
        )


@dataclass(frozen=True)
class Boosting(ModelSpec):
    model_type = "gradient_boosting"
    fitted_class = mllib.GBTClassificationModel

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    min_leaf_rows: int = 1
    row_share: float = 1.0
    seed: int = 42

    @property
    def tree_weights(self) -> list[float]:
        """Per-tree weights: 1 for the first tree, which fits the labels directly, then ``learning_rate``."""
        return [1.0] + [self.learning_rate] * (self.trees - 1)

    def estimator(self, train_rows: int) -> Estimator:
        return mllib.GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            seed=self.seed,
        )
