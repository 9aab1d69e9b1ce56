"""Corpus preprocessing pipeline from raw documents to packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns and returns an empty DataFrame for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.pii import redact_personal_data
from riskloom.llm.queries import DECISION_THRESHOLD, build_packing_plan, quality_model
from riskloom.sources.scratch import materialize, temporary_tables
from riskloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality model trained on the labelled documents in ``sf_dir``. Null text is scored as empty."""
    return quality_model(spark, sf_dir).keep_good(docs, DECISION_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Keeps one document with the smallest id per cluster. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text or no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for changed rows. Preserves all rows and null text."""
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    original_metadata = F.struct(
        F.col("n_chars").alias("given"), F.xxhash64("text").alias("text_hash")
    )
    redacted_df = redact_personal_data(docs.withColumn("n_chars", original_metadata))
    return redacted_df.withColumn(
        "n_chars",
        F.expr("if(xxhash64(text) = n_chars.text_hash, n_chars.given, length(text))"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null or empty text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory.

    Each intermediate result is deleted once the next is written, so at most two copies of the corpus are stored.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for _, stage in cleaning_stages:
            with cleanup_stack.pop_all():
                write_temp_table = cleanup_stack.enter_context(temporary_tables(spark))
                docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
