"""Exact token counts for every text prefix, and column expressions that query them without a tokenizer.

Counts are not monotonic: ``unbelievabl`` can take more tokens than ``unbelievable``. Truncating an encoding
to ``n`` tokens therefore does not give the longest prefix that fits in ``n``; the stored counts do.
"""

from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bpe_prefixes import PrefixCounter, validate_byte_level_bpe
from riskloom.llm.tasks import (
    Columns,
    lengths_to_offsets,
    flatten_list_array,
    to_list_array,
    map_texts,
    sanitize_text,
)
from riskloom.llm.tokenizing import read_tokenizer
from riskloom.llm.words import WordCache, kept, split_words


def count_prefixes(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for each row.

    ``prefix_tokens[i]`` is the token count of the first ``i`` code points, tokenized on their own without
    special tokens. Null and empty texts give ``[0]``. Every row is returned regardless of its id, including
    duplicates; other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)
    validate_byte_level_bpe(definition)
    texts_df = docs.select("doc_id", sanitize_text()).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    return map_texts(
        texts_df,
        partial(_count_prefix_tokens, definition),
        "prefix_tokens array<int>",
        ["doc_id", "n_bytes"],
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return F.element_at("prefix_tokens", -1).cast("long")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` code points."""
    clamped_index = F.greatest(
        F.lit(0), F.least(F.lit(n_chars), F.size("prefix_tokens") - 1)
    )
    return F.get("prefix_tokens", clamped_index.cast("int")).cast("long")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens; null for a negative budget."""
    return F.array_max(
        F.transform(
            "prefix_tokens", lambda count, n_chars: F.when(count <= budget, n_chars)
        )
    )


def _compute_count_deltas(counter: PrefixCounter, words: list[str]) -> pa.ListArray:
    """Compute the change in token count at each code point of each word."""
    prefix_counts = array("i")
    for word in words:
        prefix_counts.extend(counter.counts(word))
    counts = np.array(prefix_counts, np.int32)
    offsets = lengths_to_offsets([len(word) for word in words])
    deltas = np.diff(counts, prepend=0)
    deltas[offsets[:-1]] = counts[offsets[:-1]]
    return to_list_array(pa.array(deltas, pa.int8()), offsets)


def _get_count_delta_cache(definition: str) -> WordCache:
    return WordCache(partial(_compute_count_deltas, PrefixCounter(definition)))


def _count_prefix_tokens(definition: str, part: pa.RecordBatch) -> Columns:
    words = split_words(part["text"], stops_apart=True)
    deltas, word_offsets = flatten_list_array(
        kept(_get_count_delta_cache, definition).lookup(words.values)
    )
    text_offsets = word_offsets[words.bounds]
    counts = np.zeros(len(deltas) + part.num_rows, np.int32)
    for n_empty_prefixes, (start, end) in enumerate(
        zip(text_offsets, text_offsets[1:]), 1
    ):
        np.cumsum(
            deltas[start:end],
            dtype=np.int32,
            out=counts[start + n_empty_prefixes : end + n_empty_prefixes],
        )
    return {
        "prefix_tokens": to_list_array(
            counts, text_offsets + np.arange(len(text_offsets))
        )
    }
