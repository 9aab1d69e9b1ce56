"""Logistic regression models stored in the ``model_versions`` and ``model_weights`` tables.

A model's few weights are inlined as literals in one column expression, so scoring is a plain projection.
It needs no join or shuffle, and the same code handles batch and streaming DataFrames.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.functions.sql import literal
from riskloom.models.estimators import LogisticSpec
from riskloom.models.preprocessing import Scale, align_features, get_numeric_columns
from riskloom.operators.frames import collect_bounded
from riskloom.operators.latest import get_max_row_per_key
from riskloom.schemas import NUMERIC_FEATURES
from riskloom.sources.tables import read_table_with_schema

_REASON_SCHEMA = "struct<negated: double, feature_name: string, was_filled: boolean>"


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each model's latest version by training date, breaking ties by highest version id."""
    return get_max_row_per_key(versions, ["model_id"], ["training_date", "version_id"])


@dataclass(frozen=True)
class Term:
    feature: str
    weight: float
    scale: Scale


@dataclass(frozen=True)
class LinearModel:
    """A logistic model version. ``terms`` are sorted by feature name so scores do not depend on storage order."""

    model_id: str
    version_id: int
    intercept: float
    terms: tuple[Term, ...]

    def absent_features(self, loans: DataFrame) -> list[str]:
        """Return the features with no usable column in ``loans``; these are imputed with their stored fill values."""
        available_features = get_numeric_columns(_get_feature_columns(loans))
        return [
            term.feature
            for term in self.terms
            if term.feature not in available_features
        ]

    def log_odds(self, loans: DataFrame) -> str:
        """Return the SQL expression for a loan's log odds of default."""
        return self._total(self._inputs(loans))

    def reasons(self, loans: DataFrame, top_n: int = 3) -> DataFrame:
        """Return up to ``top_n`` features with the largest positive contributions for each loan predicted to default."""
        input_exprs = self._inputs(loans)
        # Negate contributions so one ascending sort ranks the largest first and breaks ties by feature name.
        reason_structs = ", ".join(
            f"struct({term.scale.standardized(expr, -term.weight)}, {literal(term.feature)}, {expr} IS NULL)"
            for term, expr in input_exprs.items()
        )
        reasons_array = f"cast(array({reason_structs}) AS array<{_REASON_SCHEMA}>)"
        return (
            loans.filter(f"{self._total(input_exprs)} > 0")
            .selectExpr(
                "loan_id",
                f"posexplode(slice(sort_array({reasons_array}), 1, {top_n})) AS (place, reason)",
            )
            .filter("reason.negated < 0")
            .selectExpr(
                "loan_id",
                "place + 1 AS reason_rank",
                "reason.feature_name",
                "-reason.negated AS contribution",
                "reason.was_filled",
            )
        )

    def _inputs(self, loans: DataFrame) -> dict[Term, str]:
        feature_exprs = align_features(
            _get_feature_columns(loans), [term.feature for term in self.terms]
        )
        return {term: feature_exprs[term.feature] for term in self.terms}

    def _total(self, input_exprs: Mapping[Term, str]) -> str:
        contributions = " + ".join(
            term.scale.standardized(expr, term.weight)
            for term, expr in input_exprs.items()
        )
        return f"({literal(self.intercept)} + ({contributions or 0}))"


def _get_feature_columns(loans: DataFrame) -> DataFrame:
    """Select only declared features, so a stored weight cannot bring any other column into a score."""
    return loans.selectExpr(
        *(name for name in NUMERIC_FEATURES if name in loans.columns)
    )


def load_latest_linear_models(spark: SparkSession, model_dir: str) -> list[LinearModel]:
    """Load the latest logistic version of each model, in ascending order of training date."""
    return _load_linear_models(spark, model_dir, newest_versions)


def load_linear_versions(spark: SparkSession, model_dir: str) -> list[LinearModel]:
    """Load every logistic version that still has stored weights, in ascending order of training date."""
    weights_df = read_table_with_schema(spark, model_dir, "model_weights")
    return _load_linear_models(
        spark,
        model_dir,
        lambda versions_df: versions_df.join(weights_df, "version_id", "left_semi"),
    )


def _load_linear_models(
    spark: SparkSession,
    model_dir: str,
    select_versions: Callable[[DataFrame], DataFrame],
) -> list[LinearModel]:
    versions_df = read_table_with_schema(spark, model_dir, "model_versions").filter(
        F.col("model_type") == LogisticSpec.model_type
    )
    selected_df = select_versions(
        versions_df.select("model_id", "version_id", "training_date", "intercept")
    )
    version_weights_df = selected_df.join(
        read_table_with_schema(spark, model_dir, "model_weights"), "version_id", "left"
    )
    rows = collect_bounded(
        version_weights_df.withColumn("training_date", F.unix_micros("training_date")),
        "model weights",
    )
    if not rows:
        raise MissingInputError(f"no logistic model is stored in {model_dir}")
    terms_by_version = {
        (row.training_date, row.version_id, row.model_id, row.intercept): set()
        for row in rows
    }
    for row in rows:
        if row.feature_name is not None:
            term = Term(
                row.feature_name,
                row.weight,
                Scale(row.fill_value, row.mean_value, row.std_value),
            )
            terms_by_version[
                row.training_date, row.version_id, row.model_id, row.intercept
            ].add(term)
    return [
        LinearModel(
            model_id,
            version_id,
            intercept,
            tuple(sorted(terms, key=lambda term: term.feature)),
        )
        for (_, version_id, model_id, intercept), terms in sorted(
            terms_by_version.items()
        )
    ]


def score_linear(loans: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Return one row per loan and model, with the model identifiers, probability of default and predicted label."""
    stack_args = ", ".join(
        f"{literal(model.model_id)}, '{LogisticSpec.model_type}', {model.version_id}L, {model.log_odds(loans)}"
        for model in models
    )
    stacked_scores = F.expr(
        f"stack({len(models)}, {stack_args}) AS (model_id, model_type, version_id, _log_odds)"
    )
    log_odds = F.col("_log_odds")
    prediction_cols = {
        "prediction_proba": 1 / (1 + F.exp(-log_odds)),
        "prediction_label": (log_odds > 0).cast("int"),
    }
    return (
        loans.select("*", stacked_scores).withColumns(prediction_cols).drop("_log_odds")
    )
