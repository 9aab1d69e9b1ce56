"""Pairwise model comparisons on the loans that both models scored.

Reruns are first deduplicated to one score per model, so the number of rows per loan is bounded by
the number of models before pairs are generated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.metrics import round_metric
from riskloom.functions.periods import truncate_to_month
from riskloom.models.predictions import get_latest_scores
from riskloom.operators.classification import SCORE, compute_classification_metrics
from riskloom.operators.joins import splittable_join

# A challenger's AUC must differ from the champion's by more than this to count as better or worse.
MIN_AUC_MARGIN = 0.02


def _deduplicate_scores(predictions: DataFrame, *keys: str) -> DataFrame:
    scores = predictions.dropna(subset="loan_id").select(
        *keys, "inference_timestamp", SCORE, "prediction_label"
    )
    return get_latest_scores(scores, keys)


def compare_champion_challenger(
    predictions: DataFrame, loans: DataFrame, margin: float = MIN_AUC_MARGIN
) -> DataFrame:
    """Return both AUCs and a decision for each champion/challenger pair, using their shared labelled loans."""
    paired_scores = (
        _deduplicate_scores(predictions, "loan_id", "model_id")
        .join(loans.select("loan_id", "label"), "loan_id")
        .withColumn(
            "scorers", F.collect_list("model_id").over(Window.partitionBy("loan_id"))
        )
        .select(
            F.col("model_id").alias("champion_id"),
            F.explode("scorers").alias("challenger_id"),
            SCORE,
            "prediction_label",
            "label",
        )
        .filter(F.col("champion_id") != F.col("challenger_id"))
    )
    pair_keys = ("champion_id", "challenger_id")
    # Each model pair has two rows, one per champion, so the challenger's AUC comes from the other row.
    pair_window = Window.partitionBy(
        F.least(*pair_keys), F.greatest(*pair_keys)
    ).orderBy("champion_id")
    gain = round_metric("auc_gain")
    return (
        compute_classification_metrics(paired_scores, pair_keys)
        .select(
            *pair_keys,
            F.col("total_samples").alias("loan_count"),
            F.col("roc_auc").alias("champion_auc"),
            F.coalesce(
                F.lead("roc_auc").over(pair_window), F.lag("roc_auc").over(pair_window)
            ).alias("challenger_auc"),
        )
        .withColumn("auc_gain", F.col("challenger_auc") - F.col("champion_auc"))
        .withColumn(
            "decision",
            F.when(gain > margin, "proceed")
            .when(gain < -margin, "investigate")
            .when(gain.isNotNull(), "review"),
        )
    )


def compute_agreement(predictions: DataFrame) -> DataFrame:
    """Compute monthly agreement metrics for each model pair, matching scores on loan and inference date."""
    latest_scores = _deduplicate_scores(
        predictions, "loan_id", "inference_date", "model_id"
    )
    abs_diff = F.abs(F.col(f"a.{SCORE}") - F.col(f"b.{SCORE}"))
    a_predicts_default = F.col("a.prediction_label") == 1
    b_predicts_default = F.col("b.prediction_label") == 1
    return (
        splittable_join(
            latest_scores.alias("a"),
            latest_scores.alias("b"),
            ["loan_id", "inference_date"],
        )
        .filter(F.col("a.model_id") < F.col("b.model_id"))
        .groupBy(
            F.col("a.model_id").alias("model_a"),
            F.col("b.model_id").alias("model_b"),
            truncate_to_month("inference_date").alias("inference_month"),
        )
        .agg(
            F.count("*").alias("match_count"),
            F.count_if(a_predicts_default & ~b_predicts_default).alias(
                "only_a_defaults"
            ),
            F.count_if(b_predicts_default & ~a_predicts_default).alias(
                "only_b_defaults"
            ),
            F.avg((a_predicts_default == b_predicts_default).cast("int")).alias(
                "agreement_rate"
            ),
            F.avg(abs_diff).alias("mean_abs_gap"),
            F.max(abs_diff).alias("max_abs_gap"),
        )
    )
