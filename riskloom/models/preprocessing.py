"""Feature preprocessing for model inputs, with statistics fitted on training data only."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from riskloom.functions.sql import to_column_exprs, literal, quoted
from riskloom.lake.loan_types import (
    LOAN_TYPES_COLUMN,
    LoanTypes,
    unique_indicator_names,
    indicator_exprs,
)
from riskloom.operators.frames import collect_bounded, create_local_df, unpivot_numeric
from riskloom.operators.numbering import with_row_number
from riskloom.operators.quantiles import median, prepare_median
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

UNKNOWN = "Unknown"

# Maximum number of loan types encoded with one expression each, which avoids a join. The rest use sparse encoding.
DENSE_LOAN_TYPES = 100


def get_numeric_columns(rows: DataFrame) -> set[str]:
    return {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    }


def align_features(rows: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """Return SQL casting each feature to double. Missing or non-numeric features are logged and treated as null."""
    numeric_cols = get_numeric_columns(rows)
    if missing := [name for name in features if name not in numeric_cols]:
        log.warning(
            "features absent or not numeric, taken as null: %s", ", ".join(missing)
        )
    return {
        name: (
            f"nanvl(double({quoted(name)}), NULL)"
            if name in numeric_cols
            else "double(NULL)"
        )
        for name in features
    }


@dataclass(frozen=True)
class Scale:
    """A feature's imputation value, mean and standard deviation."""

    fill_value: float
    mean_value: float
    std_value: float

    @classmethod
    def after_filling(cls, stats: Row) -> "Scale":
        """Derive the scale after median imputation from the statistics of the non-null values."""
        if stats.low == stats.high:
            return cls(stats.low, stats.low, 1.0)
        non_null_rate = stats.filled / stats.rows
        delta = stats.middle - stats.mean
        variance = non_null_rate * (
            stats.variance + (1 - non_null_rate) * delta * delta
        )
        if not 0 < variance < math.inf:
            return cls(stats.middle, stats.middle, 1.0)
        return cls(
            stats.middle, stats.mean + (1 - non_null_rate) * delta, math.sqrt(variance)
        )

    @classmethod
    def of_indicator(
        cls, positive_count: int, non_null_count: int, row_count: int
    ) -> "Scale":
        """Compute the scale of a feature that is 0 or 1 in ``non_null_count`` rows and null in the rest."""
        mean = positive_count / max(non_null_count, 1)
        median_value = 0.5 if mean == 0.5 else float(mean > 0.5)
        stats = {"middle": median_value, "mean": mean, "variance": mean * (1 - mean)}
        return cls.after_filling(
            Row(
                rows=row_count,
                filled=non_null_count,
                low=float(mean == 1),
                high=float(mean > 0),
                **stats,
            )
        )

    def standardized(self, value: str, weight: float = 1.0) -> str:
        """Return SQL for ``weight * (value - mean) / std``, imputing nulls with the fill value."""
        centred = f"(coalesce({value}, {literal(self.fill_value)}) - {literal(self.mean_value)})"
        return f"({literal(weight)} * {centred} / {literal(self.std_value)})"


@dataclass(frozen=True)
class Standardizer:
    """Imputes nulls with the exact median, then standardizes by mean and population standard deviation.

    Constant features use a standard deviation of 1. Features that are all null in training have no scale and stay null.
    """

    scales: Mapping[str, Scale | None]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Standardizer":
        stats_df = (
            prepare_median(unpivot_numeric(train_df, features), ["name"], "value")
            .groupBy("name")
            .agg(
                F.count("*").alias("rows"),
                F.count("value").alias("filled"),
                median().alias("middle"),
                F.avg("value").alias("mean"),
                F.var_pop("value").alias("variance"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
        )
        scales = {
            stats.name: Scale.after_filling(stats)
            for stats in collect_bounded(stats_df, "features")
            if stats.filled
        }
        return cls({name: scales.get(name) for name in features})

    def columns(self, rows: DataFrame) -> dict[str, str]:
        """Return a SQL expression for each standardized feature of ``rows``."""
        feature_exprs = align_features(rows, list(self.scales))
        return {
            name: scale.standardized(feature_exprs[name]) if scale else "double(NULL)"
            for name, scale in self.scales.items()
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        content = {name: scale and asdict(scale) for name, scale in self.scales.items()}
        files.write_json(spark, files.join(folder, "scales.json"), content)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Standardizer":
        content = files.read_json(spark, files.join(folder, "scales.json"))
        return cls({name: scale and Scale(**scale) for name, scale in content.items()})


@dataclass(frozen=True, eq=False)
class CategoryCodes:
    """Label encoder that assigns integer codes in code-point order. Nulls and unseen values map to ``Unknown``.

    Vocabularies are materialized as a (``feature``, ``value``, ``code``) table, so they can be any
    size: Spark uses a broadcast join if the table is small and a shuffle join otherwise.
    """

    features: tuple[str, ...] = ()
    table: DataFrame | None = None

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "CategoryCodes":
        if not features:
            return cls()
        unknown_df = create_local_df(
            train_df.sparkSession,
            [(name, UNKNOWN) for name in features],
            "feature string, value string",
        )
        values_df = (
            train_df.unpivot([], list(features), "feature", "value")
            .dropna()
            .union(unknown_df)
            .distinct()
        )
        codes_df = with_row_number(values_df, ["feature"], "value", "code")
        return cls(
            tuple(features),
            materialize(codes_df.withColumn("code", F.col("code").cast("int"))),
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add a ``<feature>_code`` column for each feature, treating missing columns as null."""
        for name in self.features:
            vocabulary_df = self.table.filter(F.col("feature") == name)
            unknown_code = (
                vocabulary_df.filter(F.col("value") == UNKNOWN).select("code").scalar()
            )
            codes_df = vocabulary_df.select(
                F.col("value").alias("_value"), F.col("code").alias("_code")
            )
            value = F.col(name) if name in rows.columns else F.lit(None)
            rows = (
                rows.withColumn("_value", value.cast("string"))
                .join(codes_df, "_value", "left")
                .withColumn(f"{name}_code", F.coalesce("_code", unknown_code))
                .drop("_value", "_code")
            )
        return rows

    def save(self, spark: SparkSession, folder: str) -> None:
        if self.features:
            replace_table(self.table, folder, "category_codes")
        files.write_json(spark, files.join(folder, "categories.json"), self.features)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryCodes":
        features = tuple(files.read_json(spark, files.join(folder, "categories.json")))
        return cls(
            features, read_table(spark, folder, "category_codes") if features else None
        )


@dataclass(frozen=True, eq=False)
class SparseLoanTypes:
    """Sparse multi-hot encoder for any number of loan types, using a vocabulary lookup table.

    Indicators are imputed and scaled like other features, but not centred, to preserve sparsity. This shifts a linear
    model's intercept and a tree's thresholds without affecting weights or scores.
    """

    scales: Mapping[str, Scale]

    @staticmethod
    def _located(rows: DataFrame, terms: Sequence[str]) -> DataFrame:
        vocabulary_df = create_local_df(
            rows.sparkSession, enumerate(terms), "position int, term string"
        )
        return LoanTypes(vocabulary_df).locate(rows, "_positions")

    @classmethod
    def fit(cls, train_df: DataFrame, terms: Sequence[str]) -> "SparseLoanTypes":
        if not terms:
            return cls({})
        terms = sorted(set(terms))
        indexed_df = cls._located(train_df, terms)
        row_count, non_null_count = indexed_df.agg(
            F.count("*"), F.count("_positions")
        ).first()
        counts_df = (
            indexed_df.select(F.explode("_positions").alias("position"))
            .groupBy("position")
            .count()
        )
        term_counts = dict(collect_bounded(counts_df, "loan types", limit=len(terms)))
        return cls(
            {
                term: Scale.of_indicator(
                    term_counts.get(i, 0), non_null_count, row_count
                )
                for i, term in enumerate(terms)
            }
        )

    def vectorize(
        self, rows: DataFrame, dense_exprs: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a sparse vector column with the SQL expressions ``dense_exprs`` followed by the indicators."""
        scales = list(self.scales.values())
        offset = len(dense_exprs)
        fill_values = {
            i: scale.fill_value for i, scale in enumerate(scales) if scale.fill_value
        }
        indices = F.transform(
            F.coalesce("_positions", F.lit(list(fill_values))),
            lambda position: position + offset,
        )
        ones = F.transform("_positions", lambda _: F.lit(1.0))
        # Spark SQL has no sparse vector constructor, but can parse a vector from its JSON representation.
        vector_struct = F.struct(
            F.lit(0).alias("type"),
            F.lit(offset + len(scales)).alias("size"),
            F.concat(F.lit(list(range(offset))), indices).alias("indices"),
            F.concat(
                F.array(*map(F.expr, dense_exprs)),
                F.coalesce(ones, F.lit(list(fill_values.values()))),
            ).alias("values"),
        )
        parsed = F.from_json(
            F.to_json(F.struct(vector_struct.alias("vector"))),
            StructType().add("vector", VectorUDT()),
        )
        scaling_factors = [1.0] * offset + [1 / scale.std_value for scale in scales]
        scaler = ElementwiseProduct(
            scalingVec=scaling_factors, inputCol="_unscaled", outputCol=output_col
        )
        unscaled_df = self._located(rows, list(self.scales)).withColumn(
            "_unscaled", parsed["vector"]
        )
        return scaler.transform(unscaled_df).drop("_positions", "_unscaled")

    def save(self, spark: SparkSession, folder: str) -> None:
        if self.scales:
            content = {term: asdict(scale) for term, scale in self.scales.items()}
            files.write_json(
                spark, files.join(folder, "sparse_loan_types.json"), content
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SparseLoanTypes":
        path = files.join(folder, "sparse_loan_types.json")
        content = files.read_json(spark, path) if files.exists(spark, path) else {}
        return cls({term: Scale(**scale) for term, scale in content.items()})


@dataclass(frozen=True, eq=False)
class Preprocessor:
    """Fitted pipeline that transforms feature columns into a feature vector. Saved with the model."""

    standardizer: Standardizer
    categories: CategoryCodes
    loan_types: tuple[str, ...] = ()
    sparse_loan_types: SparseLoanTypes = SparseLoanTypes({})

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        loan_types: Sequence[str] = (),
    ) -> "Preprocessor":
        """Fit all preprocessing stages, adding a numeric indicator feature for each of ``loan_types``."""
        dense_types = loan_types[:DENSE_LOAN_TYPES]
        sparse_types = loan_types[DENSE_LOAN_TYPES:]
        encoded_df = _with_indicators(train_df, dense_types)
        numeric_cols = [*numeric_cols, *indicator_exprs(dense_types)]
        fit_tasks = [
            partial(Standardizer.fit, encoded_df, numeric_cols),
            partial(CategoryCodes.fit, train_df, categorical_cols),
        ]
        return cls(
            *run_concurrently(train_df.sparkSession, fit_tasks),
            tuple(dense_types),
            SparseLoanTypes.fit(train_df, sparse_types),
        )

    @property
    def features(self) -> list[str]:
        dense_features = [*self.standardizer.scales, *self.categories.features]
        return [
            *dense_features,
            *unique_indicator_names(
                self.sparse_loan_types.scales, taken=dense_features
            ).values(),
        ]

    def vectorize(self, rows: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the feature vector column. Features that were all null in training are set to 0."""
        rows = _with_indicators(rows, self.loan_types)
        scaled_exprs = self.standardizer.columns(rows)
        numeric_exprs = [
            scaled_exprs[name] if scale else "0D"
            for name, scale in self.standardizer.scales.items()
        ]
        code_cols = [f"{name}_code" for name in self.categories.features]
        rows = self.categories.encode(rows)
        if self.sparse_loan_types.scales:
            rows = self.sparse_loan_types.vectorize(
                rows, [*numeric_exprs, *code_cols], output_col
            )
        else:
            rows = rows.withColumn(
                output_col,
                array_to_vector(
                    F.expr(f"array({', '.join([*numeric_exprs, *code_cols])})")
                ),
            )
        return rows.drop(*code_cols, *indicator_exprs(self.loan_types))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.standardizer.save(spark, folder)
        self.categories.save(spark, folder)
        self.sparse_loan_types.save(spark, folder)
        if self.loan_types:
            files.write_json(
                spark, files.join(folder, "loan_types.json"), self.loan_types
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preprocessor":
        path = files.join(folder, "loan_types.json")
        loan_types = (
            tuple(files.read_json(spark, path)) if files.exists(spark, path) else ()
        )
        sparse_loan_types = SparseLoanTypes.load(spark, folder)
        return cls(
            Standardizer.load(spark, folder),
            CategoryCodes.load(spark, folder),
            loan_types,
            sparse_loan_types,
        )


def _with_indicators(rows: DataFrame, loan_types: Sequence[str]) -> DataFrame:
    return (
        rows.withColumns(to_column_exprs(indicator_exprs(loan_types)))
        if loan_types and LOAN_TYPES_COLUMN in rows.columns
        else rows
    )


def label_counts(rows: DataFrame) -> dict[int, int]:
    return dict(collect_bounded(rows.groupBy("label").count(), "labels", limit=2))


def balanced_weight(train_counts: Mapping[int, int]) -> Column:
    """Return each row's balanced class weight, ``total / (2 * class count)``, from the training label counts."""
    total = sum(train_counts.values())
    weights = (
        F.when(F.col("label") == label, total / (2 * count))
        for label, count in train_counts.items()
    )
    return F.coalesce(*weights, F.lit(None).cast("double"))


def profile_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute counts, exact moments and approximate quartiles for each feature in a single scan."""
    value = F.col("value")
    stats_df = (
        unpivot_numeric(rows, features)
        .groupBy(F.col("name").alias("feature_name"))
        .agg(
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("std_value"),
            F.percentile_approx(value, [0.25, 0.5, 0.75], 1000).alias("quartiles"),
        )
    )
    feature_names_df = create_local_df(
        rows.sparkSession, [(name,) for name in features], "feature_name string"
    )
    return (
        feature_names_df.join(stats_df, "feature_name", "left")
        .fillna(0, ["value_count", "null_count"])
        .withColumns(
            {
                name: F.get("quartiles", i)
                for i, name in enumerate(("p25", "p50", "p75"))
            }
        )
        .drop("quartiles")
    )
