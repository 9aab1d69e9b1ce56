"""Toxicity classifier using gradient-boosted trees on dense features, with isotonic calibration.

Features use a fixed list of insults and a lexicon learned from the labels. Training features are always
computed with an out-of-fold lexicon to prevent target leakage.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.labelled import sample_training_docs
from riskloom.llm.tasks import map_batches, map_texts, sanitize_text
from riskloom.llm.toxicity_features import Lexicon, dense_features, term_counts
from riskloom.operators.frames import union_by_name
from riskloom.sources.scratch import temporary_tables

N_FOLDS = 4

# Hold out fold 0 for calibration if it and the rest each have this many texts per class; else use all rows for both.
MIN_CALIBRATION_TEXTS = 20

# Weight of the uncalibrated probability in the score, used to break ties within an isotonic calibration step.
_TIE_BREAK_WEIGHT = 1e-3


@dataclass(frozen=True)
class ToxicityTraining:
    """Training configuration. ``max_rows`` caps the labelled sample and ``max_terms`` caps the lexicon size."""

    max_rows: int = 20_000
    max_terms: int = 20_000
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 0.7
    min_leaf_rows: int = 5
    rows_per_task: int = 5_000
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. If training lacked either class, ``trees`` is None and all scores are ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon = frozenset()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the calibrated probability that the full ``text`` is toxic.

        Null text is treated as empty. Every row is scored, including duplicates; other columns are ignored.
        """
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.toxic_share).alias("score"))
        features_df = _extract_features(
            docs.select("doc_id", sanitize_text()), self.lexicon, ["doc_id"]
        )
        scored_df = self.calibration.transform(
            _with_tree_probability(self.trees, features_df)
        )
        score = (1 - _TIE_BREAK_WEIGHT) * F.col(
            "calibrated"
        ) + _TIE_BREAK_WEIGHT * F.col("tree_probability")
        return scored_df.select("doc_id", score.alias("score"))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityTraining = ToxicityTraining()
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic``, joined on ``doc_id``. With no usable labels, all scores are 0."""
    with temporary_tables(docs.sparkSession) as materialize:
        sample = (
            sample_training_docs(docs, labels, "toxic", config.max_rows)
            .select("text", "label")
            .distinct()
        )
        sample = sample.withColumn("order", F.xxhash64("text")).withColumn(
            "fold", F.pmod("order", F.lit(N_FOLDS))
        )
        sample = materialize(sample.sortWithinPartitions("fold"))
        counts = sample.groupBy(F.col("fold") == 0, "label").count().collect()
        n_texts = sum(row["count"] for row in counts)
        n_toxic = sum(row["count"] * row.label for row in counts)
        if n_toxic in (0, n_texts):
            return ToxicityModel(n_toxic / max(n_texts, 1))

        *out_of_fold_lexicons, lexicon = _learn_lexicons(
            sample, n_toxic / n_texts, config.max_terms
        )
        fold_dfs = (
            _extract_features(
                sample.filter(F.col("fold") == fold),
                fold_lexicon,
                ["order", "fold", "label"],
            )
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        )
        n_tasks = -(-n_texts // config.rows_per_task)
        train_df = calibration_df = (
            materialize(union_by_name(fold_dfs))
            .coalesce(n_tasks)
            .sortWithinPartitions("order")
        )
        if len(counts) == 4 and all(
            row["count"] >= MIN_CALIBRATION_TEXTS for row in counts
        ):
            train_df, calibration_df = train_df.filter("fold != 0"), train_df.filter(
                "fold = 0"
            )
        classifier = GBTClassifier(
            maxIter=config.trees,
            maxDepth=config.depth,
            stepSize=config.learning_rate,
            subsamplingRate=config.row_share,
            minInstancesPerNode=config.min_leaf_rows,
            maxBins=128,
            seed=config.seed,
        )
        trees = classifier.fit(train_df)
        isotonic = IsotonicRegression(
            featuresCol="tree_probability", predictionCol="calibrated"
        )
        calibration = isotonic.fit(_with_tree_probability(trees, calibration_df))
    return ToxicityModel(n_toxic / n_texts, lexicon, trees, calibration)


def _extract_features(
    texts: DataFrame, lexicon: Lexicon, passthrough_cols: list[str]
) -> DataFrame:
    features_df = map_texts(
        texts,
        partial(dense_features, lexicon),
        "features array<double>",
        passthrough_cols,
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _with_tree_probability(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "tree_probability", vector_to_array("probability")[1]
    )


def _learn_lexicons(
    sample: DataFrame, base_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return the out-of-fold lexicon for each fold, followed by the lexicon learned from all folds.

    A term's weight is its toxic rate, rescaled so that ``base_rate`` maps to 0 and the maximum is 1. Two non-toxic
    pseudocounts discount rare terms. A term must occur in at least two toxic texts and have a weight of at least 0.4.
    Weights are then raised to the fourth power so that many weak terms do not outweigh one strong term.
    """
    counts = map_batches(
        sample,
        term_counts,
        "term string, fold int, label int, n_texts long, n_words long",
    )
    weights = []
    for fold in range(N_FOLDS + 1):
        out_of_fold = (F.col("fold") != fold).cast("int")
        toxic = F.col("label")
        toxic_rate = F.sum(out_of_fold * toxic * F.col("n_words")) / (
            F.sum(out_of_fold * F.col("n_words")) + 2
        )
        has_min_support = F.sum(out_of_fold * toxic * F.col("n_texts")) > 1
        weights.append(
            F.when(
                has_min_support, (toxic_rate - base_rate) / (1 - base_rate)
            ).otherwise(0)
        )
    terms = (
        counts.groupBy("term")
        .agg(F.array(*weights).alias("weights"))
        .filter(F.array_max("weights") >= 0.4)
    )
    top_terms = (
        terms.orderBy(F.array_max("weights").desc(), "term").limit(max_terms).collect()
    )
    return [
        frozenset((term, w[fold] ** 4) for term, w in top_terms if w[fold] >= 0.4)
        for fold in range(N_FOLDS + 1)
    ]
