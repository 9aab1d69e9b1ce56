"""Corpus operators with their production settings. Each query takes a Spark session and a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import find_contamination
from riskloom.llm.embedding_join import find_near_duplicate_vectors
from riskloom.llm.jaccard_join import find_near_duplicate_texts
from riskloom.llm.labelled import HoldOut
from riskloom.llm.packing import SEQUENCE_TOKENS, tokenize_and_split, pack_pieces
from riskloom.llm.page_differencing import extract_main_text
from riskloom.llm.pii import find_personal_data
from riskloom.llm.pii_patterns import PATTERN_KINDS
from riskloom.llm.quality import QualityModel, train_quality_model
from riskloom.llm.token_counts import count_prefixes, total_tokens
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.toxicity import train_toxicity
from riskloom.sources.scratch import make_scratch_folder
from riskloom.sources.tables import read_table, repartition_small_scan

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3
QUALITY_HOLDOUT = HoldOut(folds=5, fold=0)
TOXICITY_HOLDOUT = HoldOut(folds=4, fold=2)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise PII per document: pattern span counts by kind, a digest of those spans, and all spans as text."""
    pii_df = find_personal_data(_read_documents(spark, folder))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all documents through token files and return each document's offset, length and checksum."""
    output_folder = make_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"), output_folder, BYTE_TOKENIZER
    )
    return _with_checksum(read_token_files(spark, output_folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a quarter of the labels from training."""
    train_labels = read_table(spark, folder, "labels").filter(~TOXICITY_HOLDOUT.column)
    model = train_toxicity(read_table(spark, folder, "documents"), train_labels)
    return _apply_decision_threshold(
        model.score(_read_documents(spark, folder)), TOXICITY_HOLDOUT
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels from training."""
    return _apply_decision_threshold(
        quality_model(spark, folder).score(_read_documents(spark, folder)),
        QUALITY_HOLDOUT,
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links, cluster and keep flag at cosine similarity 0.93 within its label."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the position of each piece."""
    return build_packing_plan(_read_documents(spark, folder))


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster at Jaccard similarity 0.9 on three-word shingles."""
    return find_near_duplicate_texts(
        _read_documents(spark, folder), width=3, threshold=0.9
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, with counts of shared lines and neighbouring pages."""
    extracted_df = extract_main_text(
        repartition_small_scan(read_table(spark, folder, "pages"))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "n_shared_lines", "n_partners"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts_df = count_prefixes(
        _read_documents(spark, folder), WORD_TOKENIZER
    ).withColumn("n_tokens", total_tokens())
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a quality model on the documents and labels in ``folder``, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~QUALITY_HOLDOUT.column)
    return train_quality_model(read_table(spark, folder, "documents"), train_labels)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, split and pack ``docs``, replacing each piece's token ids with a checksum."""
    return pack_pieces(_with_checksum(tokenize_and_split(docs, WORD_TOKENIZER)))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "documents"))


def _with_checksum(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _apply_decision_threshold(scored_df: DataFrame, holdout: HoldOut) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        holdout.column.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
