"""Document quality scoring with a factorisation machine over hashed words, text statistics and metadata.

Training uses iterative parameter mixing: each shard of the sample runs gradient descent from the same
parameters in its own task, and the results are averaged. Only fixed-size parameters are collected to the driver.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.factorization import (
    SparseRows,
    fit_adagrad,
    init_parameters,
    predict_proba,
)
from riskloom.llm.labelled import sample_training_docs
from riskloom.llm.tasks import (
    Columns,
    flatten_list_array,
    to_list_array,
    map_groups,
    map_texts,
    sanitize_text,
)
from riskloom.llm.words import CharacterMap, WordCache, Words, kept, split_words
from riskloom.sources.scratch import temporary_tables

# Metadata available for any document: bucketed log2 byte size and bytes per character (a measure of non-ASCII text).
TEXT_METADATA = (
    "floor(log2(1 + coalesce(octet_length(text), 0)))",
    "ceil(4 * try_divide(octet_length(text), length(text)))",
)

# Feature layout: hashed words, then hashed metadata, then text statistics.
WORD_FEATURES = 1 << 16
METADATA_FEATURES = 1 << 10

_N_STATISTICS, _N_BANDS = 12, 8
_STATISTICS_OFFSET = WORD_FEATURES + METADATA_FEATURES
_N_FEATURES = _STATISTICS_OFFSET + _N_STATISTICS * (1 + _N_BANDS)
_CHAR_CLASSES = "aA9.#\n"


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. ``max_rows`` caps the labelled training sample and does not limit scoring."""

    max_rows: int = 20_000
    shard_rows: int = 4_000
    rank: int = 8
    mixes: int = 3
    steps: int = 120
    word_penalty: float = 1e-2
    penalty: float = 1e-4
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine parameters and the SQL expressions that compute a document's metadata features."""

    parameters: np.ndarray
    metadata: Sequence[str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` is high quality.

        Null text is scored as an empty string. Every row is scored, including duplicates; other columns are ignored.
        """
        return self._scored(docs, F.col("doc_id").alias("carried")).withColumnRenamed(
            "carried", "doc_id"
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all input columns."""
        scored_df = self._scored(docs, F.struct("*").alias("carried"))
        return scored_df.filter(F.col("score") >= threshold).select("carried.*")

    def _scored(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        input_df = docs.select(
            passthrough_col, sanitize_text(), _metadata_features(self.metadata)
        )
        return map_texts(
            input_df,
            partial(_score_batch, self.parameters),
            "score double",
            ["carried"],
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = TEXT_METADATA,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from documents joined on ``doc_id``.

    ``metadata`` lists SQL expressions over the documents, such as ``source``; each is a categorical feature.
    If there are no usable labels, the model scores every document 0.5.
    """
    sample_df = sample_training_docs(
        docs, labels, "quality", training.max_rows, _metadata_features(metadata)
    )
    with temporary_tables(docs.sparkSession) as materialize:
        features_df = materialize(
            map_texts(
                sample_df,
                _featurize_batch,
                "features array<int>, values array<float>",
                ["doc_id", "label"],
            )
        )
        n_shards = -(-features_df.count() // training.shard_rows)
        parameters = init_parameters(_N_FEATURES, training.rank, training.seed)
        if not n_shards:
            return QualityModel(np.zeros_like(parameters), metadata)
        sharded_df = features_df.withColumn(
            "shard", F.pmod(F.hash("doc_id"), F.lit(n_shards))
        )
        for mix in range(training.mixes):
            fit = partial(_train_shard, parameters, training, mix)
            shard_results = sorted(
                map_groups(
                    sharded_df, ["shard"], fit, "shard int, parameters binary"
                ).collect()
            )
            mean = np.mean(
                [
                    np.frombuffer(shard.parameters, np.float32)
                    for shard in shard_results
                ],
                axis=0,
            )
            parameters = mean.reshape(parameters.shape)
    return QualityModel(parameters, metadata)


def _metadata_features(metadata: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(index), F.expr(expr).cast("string"))
        for index, expr in enumerate(metadata)
    )
    features = (
        WORD_FEATURES + F.pmod(hash_col, F.lit(METADATA_FEATURES))
        for hash_col in hashes
    )
    return F.array(*features).cast("array<int>").alias("metadata")


def _char_class(character: str) -> str:
    if character.isalnum():
        return "9" if character.isdigit() else "A" if character.isupper() else "a"
    if character.isspace():
        return character
    return "." if character in ".,;:'\"()-" else "#"


_CHAR_CLASS_MAP = CharacterMap(_char_class)


def _describe(words: list[str]) -> pa.FixedSizeListArray:
    """Return each word's hash and its character count for each class in ``_CHAR_CLASSES``."""
    word_stats = []
    for word in words:
        word_stats.append(
            zlib.crc32(word.strip(string.whitespace + ".,").lower().encode())
        )
        word_stats += map(word.translate(_CHAR_CLASS_MAP).count, _CHAR_CLASSES)
    return pa.FixedSizeListArray.from_arrays(
        pa.array(word_stats, pa.uint32()), 1 + len(_CHAR_CLASSES)
    )


def _compute_text_statistics(
    words: Words, word_stats: np.ndarray, n_distinct: np.ndarray
) -> np.ndarray:
    """Compute ``_N_STATISTICS`` values in [0, 1] for each text. The first is a constant bias term."""
    hashes, lower, upper, digits, punctuation, symbols, line_breaks = word_stats.T
    letters = lower + upper
    is_repeat = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    is_repeat[words.bounds[:-1][words.counts > 0]] = False
    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(words.totals(word_stats[:, 1:-1].sum(axis=1)), 1)
    word_flags = (
        is_repeat,
        letters == 0,
        (upper > 1) & (lower == 0),
        punctuation > 0,
        line_breaks > 0,
    )
    statistics = [
        np.ones(len(n_words)),
        np.log1p(words.counts) / 12,
        n_characters / n_words / 16,
        n_distinct / n_words,
        *(words.totals(flags) / n_words for flags in word_flags),
        *(words.totals(counts) / n_characters for counts in (upper, digits, symbols)),
    ]
    return np.minimum(np.column_stack(statistics), 1)


def _extract_features(part: pa.RecordBatch) -> SparseRows:
    """Build each text's sparse features: L2-normalised distinct words, metadata, and raw and binned statistics."""
    words = split_words(part["text"])
    n_rows = part.num_rows
    word_stats = (
        kept(WordCache, _describe)
        .lookup(words.values)
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(_CHAR_CLASSES))
    )
    row_word_keys = np.sort(
        words.owners * WORD_FEATURES + word_stats[:, 0] % WORD_FEATURES
    )
    row_indices, word_features = np.divmod(
        row_word_keys[np.diff(row_word_keys, prepend=-1) > 0], WORD_FEATURES
    )
    n_distinct = np.bincount(row_indices, minlength=n_rows)

    statistics = _compute_text_statistics(words, word_stats, n_distinct)
    metadata = flatten_list_array(part["metadata"])[0].reshape(n_rows, -1)
    stat_features = np.broadcast_to(
        _STATISTICS_OFFSET + (1 + _N_BANDS) * np.arange(_N_STATISTICS), statistics.shape
    )
    bin_features = (
        stat_features + 1 + np.minimum(statistics * _N_BANDS, _N_BANDS - 1).astype(int)
    )
    features = np.hstack([stat_features, bin_features, metadata])
    values = np.hstack(
        [statistics, np.full(bin_features.shape, 0.25), np.full(metadata.shape, 0.25)]
    )
    row_ends = np.cumsum(n_distinct)
    insert_positions = np.repeat(row_ends, features.shape[1])
    return SparseRows(
        np.insert(word_features, insert_positions, features.ravel()).astype(np.int32),
        np.insert(
            1 / np.sqrt(n_distinct[row_indices]), insert_positions, values.ravel()
        ).astype(np.float32),
        np.append(0, row_ends) + features.shape[1] * np.arange(n_rows + 1),
    )


def _featurize_batch(part: pa.RecordBatch) -> Columns:
    rows = _extract_features(part)
    return {
        "features": to_list_array(rows.features, rows.bounds),
        "values": to_list_array(rows.values, rows.bounds),
    }


def _score_batch(parameters: np.ndarray, part: pa.RecordBatch) -> Columns:
    return {"score": predict_proba(parameters, _extract_features(part))}


def _train_shard(
    parameters: np.ndarray, training: QualityTrainingConfig, mix: int, shard: pa.Table
) -> Columns:
    shard, shard_id = shard.sort_by("doc_id"), shard["shard"][0].as_py()
    rows = SparseRows(
        flatten_list_array(shard["features"])[0], *flatten_list_array(shard["values"])
    )
    penalties = np.where(
        np.arange(_N_FEATURES) < WORD_FEATURES, training.word_penalty, training.penalty
    )
    rng = np.random.default_rng([training.seed, mix, shard_id])
    fitted_parameters = fit_adagrad(
        parameters, rows, shard["label"].to_numpy(), training.steps, penalties, rng
    )
    return {"shard": [shard_id], "parameters": [fitted_parameters.tobytes()]}
