"""Join predictions to the ground-truth labels observed months later."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.parsing import parse_cohort_date, extract_loan_cohort
from riskloom.functions.periods import truncate_to_month
from riskloom.lake.ledger import SNAPSHOT_KEY
from riskloom.models.predictions import get_latest_scores
from riskloom.operators.frames import pin, stack
from riskloom.operators.joins import build_lookup_table, splittable_join
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import replace_table

log = logging.getLogger(__name__)

# A label is observed this many months after the application was scored.
MATURITY_MONTHS = 6


def with_inference_month(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn(
        "inference_month", truncate_to_month("inference_date")
    )


def with_outcomes(
    predictions: DataFrame, loans: DataFrame, *loan_columns: str
) -> DataFrame:
    """Return all predictions for labelled loans, including reruns, with ``label`` and ``inference_month`` added."""
    return with_inference_month(
        splittable_join(
            predictions, loans.select("loan_id", "label", *loan_columns), ["loan_id"]
        )
    )


def join_matured_labels(
    labels: DataFrame, predictions: DataFrame, lag_months: int = MATURITY_MONTHS
) -> DataFrame:
    """Join each label to every model's latest score for that loan from ``lag_months`` calendar months earlier."""
    join_keys = ["loan_id", "customer_id", "snapshot_month"]
    keyed_predictions = predictions.withColumn(
        "snapshot_month", F.add_months(truncate_to_month("inference_date"), lag_months)
    )
    keyed_labels = labels.select(
        *SNAPSHOT_KEY,
        "label",
        truncate_to_month("snapshot_date").alias("snapshot_month"),
    )
    return get_latest_scores(
        splittable_join(keyed_predictions, keyed_labels, join_keys),
        ["model_id", *SNAPSHOT_KEY],
    )


def compute_cohort_coverage(predictions: DataFrame) -> DataFrame:
    """Count rows and loans in each prediction batch by origination cohort, parsed from the date in the loan ID."""
    cohort = F.expr(f"coalesce({extract_loan_cohort('loan_id')}, 'none') AS cohort")
    return (
        predictions.groupBy("model_id", "inference_date", cohort)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loan_id").alias("loan_count"),
        )
        .select(
            "model_id",
            "inference_date",
            "cohort",
            F.expr(parse_cohort_date("cohort")).alias("start_date"),
            "row_count",
            "loan_count",
        )
    )


@dataclass(frozen=True)
class BatchMatchResult:
    """The matched rows, plus one row giving the reason for each model and label snapshot with no matches."""

    matches: DataFrame
    gaps: DataFrame


def match_batches(
    labels: DataFrame,
    predictions: DataFrame,
    output_dir: str,
    lag_months: int = MATURITY_MONTHS,
) -> BatchMatchResult:
    """Match each label snapshot to one prediction batch per model, and write the matches and unmatched snapshots.

    The batch is selected from the dates on which the model ran, in order of preference: ``lag_months``
    before the snapshot, the start dates in the snapshot's loan IDs, then the snapshot date. Selection
    uses only the distinct dates, so labels and predictions need just a single equi-join.
    """
    labels = materialize(labels.select(*SNAPSHOT_KEY, "label"))
    batches = pin(predictions.select("model_id", "inference_date").distinct())
    cohorts = labels.select(
        "snapshot_date", F.expr(extract_loan_cohort("loan_id")).alias("cohort")
    ).distinct()
    match_rules = {
        "offset": F.add_months("snapshot_date", -lag_months),
        "loan_id": F.expr(parse_cohort_date("cohort")),
        "same_day": F.col("snapshot_date"),
    }
    candidates = stack(
        {"preference": preference, "inference_date": candidate_date, "match_rule": rule}
        for preference, (rule, candidate_date) in enumerate(match_rules.items())
    )
    selected_batches = build_lookup_table(
        cohorts.select("snapshot_date", candidates)
        .join(batches, "inference_date")
        .groupBy("model_id", "snapshot_date")
        .agg(
            F.min(F.struct("preference", "inference_date", "match_rule")).alias("batch")
        )
        .select("model_id", "snapshot_date", "batch.inference_date", "batch.match_rule")
    )
    joined = splittable_join(
        predictions.join(selected_batches, ["model_id", "inference_date"]),
        labels,
        SNAPSHOT_KEY,
    )
    columns = (
        "model_id",
        *SNAPSHOT_KEY,
        "inference_date",
        "match_rule",
        "label",
        "prediction_proba",
        "prediction_label",
    )
    matches = replace_table(joined.select(*columns), output_dir, "matched_predictions")

    join_keys = ["model_id", "snapshot_date"]
    model_ids = batches.select(F.collect_set("model_id")).scalar()
    unmatched = (
        labels.select("snapshot_date")
        .distinct()
        .withColumn("models", model_ids)
        .select(F.explode("models").alias("model_id"), "snapshot_date")
        .join(matches.select(join_keys).distinct(), join_keys, "left_anti")
        .join(selected_batches, join_keys, "left")
        .withColumn(
            "problem",
            F.when(F.col("inference_date").isNull(), "no_batch").otherwise("no_match"),
        )
    )
    gaps = replace_table(unmatched, output_dir, "unmatched_snapshots")
    if not gaps.isEmpty():
        log.warning(
            "some label snapshots match no predictions of a model; see unmatched_snapshots in %s",
            output_dir,
        )
    return BatchMatchResult(matches, gaps)
