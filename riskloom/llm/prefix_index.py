"""Count shingle frequencies across a corpus and build prefix-filter signatures from each text's rarest shingles.

The corpus is read once and materialized in blocks of a few thousand texts. Each block shuffles its distinct
tokens, packed and pre-aggregated, to their hash buckets and receives a frequency level for each. Even the most
common shingle therefore reaches its bucket only once per block, and each token costs about four bytes of shuffle.

A token consists of a shingle's bucket and 32 more bits of its hash. A collision only makes the shingles appear
more frequent than they are, which can add candidates but never removes any.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.prefix_signatures import (
    frequency_levels,
    shingle_sets,
    compute_signatures,
)
from riskloom.llm.similarity import Similarity
from riskloom.llm.tasks import (
    LARGE_ROW_WRITE_OPTIONS,
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    map_groups,
    iter_text_slices,
)
from riskloom.sources.scratch import Store

# Bytes of input text per bucket, roughly one million tokens.
BUCKET_BYTES = 8 << 20

_TOKEN_DTYPE = np.dtype("<u4")
# Used for text indices and counts within a block, which holds at most ``SLICE_ROWS`` texts.
_UINT16_DTYPE = np.dtype("<u2")

_BLOCK_SCHEMA = (
    "members array<struct<doc_id long, key binary, size long>>, keys array<binary>, "
    "buckets array<int>, tokens array<binary>, counts array<binary>, owners binary"
)
_PREFIX_SCHEMA = (
    "key binary, size long, family long, rarer long, signatures array<long>"
)


def index_texts(
    texts: DataFrame, width: int, similarity: Similarity, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set ``size`` and the prefix of each text that could have a match.

    Input rows have ``doc_id``, ``key`` and ``text``. Each prefix has its ``signatures`` and a ``family`` that
    near-duplicates usually share: the first token at the same frequency level as the last required prefix token.
    ``rarer`` is the number of tokens before the ``family`` token.
    A text duplicated across several blocks gets the same prefix from each block.
    """
    n_buckets = (
        1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    )
    n_buckets = max(n_buckets, texts.sparkSession.sparkContext.defaultParallelism * 4)
    blocks = map_batches(texts, partial(_build_blocks, width, n_buckets), _BLOCK_SCHEMA)
    blocks = store(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        {**LARGE_ROW_WRITE_OPTIONS, "compression": "snappy"},
    )

    partial_counts = blocks.select(
        "block", F.inline(F.arrays_zip("buckets", "tokens", "counts"))
    )
    bucket_results = map_groups(
        partial_counts,
        ["buckets"],
        _count,
        "block long, bucket int, levels binary, shared binary",
    )
    levels_by_block = bucket_results.groupBy("block").agg(
        F.collect_list(F.struct("bucket", "levels", "shared")).alias("replies")
    )
    blocks_with_levels = blocks.select("block", "keys", "counts", "owners").join(
        levels_by_block, "block"
    )
    return blocks.select(F.inline("members")), map_batches(
        blocks_with_levels, partial(_build_prefixes, similarity), _PREFIX_SCHEMA
    )


def _build_blocks(
    width: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for part in iter_text_slices(batches):
        keys = part["key"].dictionary_encode()
        _, first_indices = np.unique(keys.indices.to_numpy(), return_index=True)
        hashes, bounds = shingle_sets(part["text"].take(first_indices), width)
        sizes = np.diff(bounds)

        tokens = (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF
        order = np.argsort(tokens)
        tokens = tokens[order]
        text_indices = np.repeat(np.arange(len(sizes), dtype=_UINT16_DTYPE), sizes)[
            order
        ]
        run_starts = np.flatnonzero(np.diff(tokens, prepend=-1))
        tokens, counts = tokens[run_starts], np.diff(
            run_starts, append=len(tokens)
        ).astype(_UINT16_DTYPE)
        bucket_offsets = np.append(
            np.flatnonzero(np.diff(tokens >> 32, prepend=-1)), len(tokens)
        )
        members = {
            "doc_id": part["doc_id"],
            "key": part["key"],
            "size": sizes[keys.indices.to_numpy()],
        }
        yield {
            "members": _to_single_row_list(pa.record_batch(members).to_struct_array()),
            "keys": _to_single_row_list(keys.dictionary),
            "buckets": _to_single_row_list(pa.array(tokens[bucket_offsets[:-1]] >> 32)),
            "tokens": _to_single_row_list(
                to_binary_array(tokens.astype(_TOKEN_DTYPE), bucket_offsets)
            ),
            "counts": _to_single_row_list(to_binary_array(counts, bucket_offsets)),
            "owners": [text_indices.tobytes()],
        }


def _to_single_row_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _count(bucket: pa.Table) -> Columns:
    """For each block, return the frequency levels of its tokens and the tokens that occur more than once in the corpus."""
    token_buffers = bucket["tokens"].to_pylist()
    tokens = np.frombuffer(b"".join(token_buffers), _TOKEN_DTYPE)
    bounds = lengths_to_offsets(
        [len(buffer) // _TOKEN_DTYPE.itemsize for buffer in token_buffers]
    )
    _, inverse = np.unique(tokens, return_inverse=True)
    levels = frequency_levels(
        np.bincount(
            inverse,
            np.frombuffer(b"".join(bucket["counts"].to_pylist()), _UINT16_DTYPE),
        )
    )[inverse]
    return {
        "block": bucket["block"],
        "bucket": bucket["buckets"],
        "levels": to_binary_array(levels, bounds),
        "shared": to_binary_array(
            tokens[levels > 0], lengths_to_offsets(levels > 0)[bounds]
        ),
    }


def _build_prefixes(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    ):
        sizes, text_indices, levels, tokens = _decode_shared_tokens(block)
        bounds = np.searchsorted(text_indices, np.arange(len(sizes) + 1))
        prefixes = {"key": [], "size": [], "family": [], "rarer": [], "signatures": []}
        # A text cannot have a match if it has more unshared tokens than the similarity threshold allows.
        last_prefix_idx = similarity.may_lack(sizes) - (sizes - np.diff(bounds))
        for text_idx in np.flatnonzero((last_prefix_idx >= 0) & (sizes > 0)):
            token_slice = slice(bounds[text_idx], bounds[text_idx + 1])
            size = int(sizes[text_idx])
            text_tokens = tokens[token_slice].tolist()
            text_levels = levels[token_slice].tolist()
            family_idx = text_levels.index(text_levels[last_prefix_idx[text_idx]])
            prefixes["key"].append(block["keys"][text_idx])
            prefixes["size"].append(size)
            prefixes["family"].append(text_tokens[family_idx])
            prefixes["rarer"].append(size - len(text_tokens) + family_idx)
            prefixes["signatures"].append(
                compute_signatures(similarity, size, text_tokens, text_levels)
            )
        yield prefixes


def _decode_shared_tokens(block: dict) -> tuple[np.ndarray, ...]:
    """Return each text's set size, and the text index, frequency level and value of all shared tokens, sorted by those keys."""
    bucket_results = sorted(block["replies"], key=lambda result: result["bucket"])
    levels = np.frombuffer(
        b"".join(result["levels"] for result in bucket_results), np.uint8
    )
    shared_tokens = np.concatenate(
        [
            np.frombuffer(result["shared"], _TOKEN_DTYPE)
            | np.int64(result["bucket"] << 32)
            for result in bucket_results
        ]
    )
    counts = np.frombuffer(b"".join(block["counts"]), _UINT16_DTYPE)
    text_indices = np.frombuffer(block["owners"], _UINT16_DTYPE)
    sizes = np.bincount(text_indices, minlength=len(block["keys"]))

    tokens = np.repeat(shared_tokens, counts[levels > 0])
    levels = np.repeat(levels, counts)
    text_indices = text_indices[levels > 0]
    levels = levels[levels > 0]
    order = np.lexsort((levels, text_indices))
    return sizes, text_indices[order], levels[order], tokens[order]
