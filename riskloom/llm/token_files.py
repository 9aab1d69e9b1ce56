"""Parallel reader and writer for a corpus stored as entropy-coded token ids in document order.

<folder>/frames    files of consecutive documents. Each record is one :mod:`~riskloom.llm.rans` frame with the
                   ids and lengths of its documents. Parquet is only the container format: it lets Spark
                   commit the files on any file system, split them, and skip frames by ``doc_id``.
<folder>/manifest  the global token offset of each file. It is written last.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import rans
from riskloom.llm.tasks import (
    LARGE_ROW_WRITE_OPTIONS,
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    iter_text_slices,
    sanitize_text,
)
from riskloom.llm.tokenizing import encode_documents, read_tokenizer
from riskloom.operators.frames import create_local_df
from riskloom.session import tuned
from riskloom.sources import files
from riskloom.sources.scratch import SHUFFLE_CLEANUP_SETTINGS

FRAME_TOKENS = 2 << 20

_FRAME_SCHEMA = "file int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, frame binary"
_MANIFEST_SCHEMA = "file int, file_start long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    frame_tokens: int = FRAME_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write to a new ``folder`` in ascending ``doc_id`` order.

    A frame is flushed once it has at least ``frame_tokens`` tokens; documents are never split across frames.
    Null or empty text is encoded as just ``end_id``. Every row is written, including duplicates: null
    ``doc_id`` values sort first, and ties are broken by a hash of the text. Other columns are ignored, and
    empty input produces files that read back as an empty DataFrame.
    """
    spark = docs.sparkSession
    sort_keys = ("doc_id", F.xxhash64("text"))
    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    frames_df = map_batches(
        sorted_df,
        partial(_encode_frames, read_tokenizer(tokenizer_path), end_id, frame_tokens),
        _FRAME_SCHEMA,
    )
    output_df = frames_df.withColumns(
        {"first_doc_id": F.array_min("doc_ids"), "last_doc_id": F.array_max("doc_ids")}
    )
    with tuned(spark, SHUFFLE_CLEANUP_SETTINGS):
        output_df.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
            files.join(folder, "frames")
        )

    # Safe to collect: one row per file, and at most one file per shuffle partition.
    file_sizes = sorted(
        _read_frames(spark, folder).groupBy("file").sum("n_tokens").collect()
    )
    file_offsets = lengths_to_offsets([size for _, size in file_sizes]).tolist()
    manifest_df = create_local_df(
        spark, zip((file for file, _ in file_sizes), file_offsets), _MANIFEST_SCHEMA
    )
    manifest_df.coalesce(1).write.parquet(files.join(folder, "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (32-bit little-endian).

    If ``between`` is given, return only that inclusive ``doc_id`` range and decode only the blocks it needs.
    A block checksum mismatch fails the job.
    """
    frames_df = _read_frames(spark, folder)
    if between:
        frames_df = frames_df.filter(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.join(folder, "manifest")
    )
    joined_df = frames_df.join(manifest_df, "file").selectExpr(
        "file_start + offset AS start", "doc_ids", "lengths", "frame"
    )
    return map_batches(
        joined_df,
        partial(_decode_documents, between),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(
        f"{_FRAME_SCHEMA}, first_doc_id long, last_doc_id long"
    ).parquet(files.join(folder, "frames"))


def _iter_document_chunks(
    definition: str, end_id: int, frame_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Yield consecutive documents as lists of ``(doc_id, token_ids)`` pairs, one list per frame."""
    chunk, n_tokens = [], 0
    for batch in iter_text_slices(batches):
        ids, offsets = encode_documents(definition, batch["text"], end_id)
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            chunk.append((doc_id, token_ids))
            n_tokens += len(token_ids)
            if n_tokens >= frame_tokens:
                yield chunk
                chunk, n_tokens = [], 0
    if chunk:
        yield chunk


def _encode_frames(
    definition: str, end_id: int, frame_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    offset = 0
    for chunk in _iter_document_chunks(definition, end_id, frame_tokens, batches):
        doc_ids, documents = zip(*chunk)
        ids = np.concatenate(documents)
        yield {
            "file": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": [doc_ids],
            "lengths": [[len(document) for document in documents]],
            "frame": [rans.encode(ids)],
        }
        offset += len(ids)


def _decode_documents(
    between: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for frame_start, doc_ids, lengths, frame in zip(*batch.columns):
            doc_ids = doc_ids.values
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if between:
                start = doc_ids.null_count + pc.less(doc_ids, between[0]).true_count
                end = len(doc_ids) - pc.greater(doc_ids, between[1]).true_count
                doc_ids = doc_ids[start:end]
                offsets = offsets[start : end + 1]
            if len(doc_ids):
                ids = rans.Frame(frame.as_py()).decode(offsets[0], offsets[-1])
                yield {
                    "doc_id": doc_ids,
                    "start": frame_start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets - offsets[0]),
                }
