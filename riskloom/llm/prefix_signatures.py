"""Shingling and prefix-filter signatures: similar sets always share a signature (based on Wang et al. 2016).

Tokens are sorted in a global order, rarest first, and assigned to frequency classes. A rare token
is a signature by itself; frequent tokens are only used in pairs or triples, which are far more
selective. Each frequent class is hash-partitioned into groups to limit the number of combinations.

If a candidate shares no ``k``-combination of a group's ``n`` tokens, it is missing at least
``n - k + 1`` of them. The prefix is extended until these lower bounds sum to more than a similar set
can be missing, so the filter has no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from riskloom.llm.similarity import Similarity
from riskloom.llm.tasks import lengths_to_offsets
from riskloom.llm.words import to_python_strings

# Minimum frequency levels for combining tokens into pairs (over 16 documents) and triples (over 1,024).
PAIR_LEVEL = 5
TRIPLE_LEVEL = 11

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_63_BITS = (1 << 63) - 1


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes as a flat array with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. Fewer than ``width`` words form a single shingle.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, to_python_strings(encoded.dictionary.cast(pa.binary()))),
        np.uint64,
    )
    offsets = lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]

    # Zero-pad each text so that shingles do not cross into the next one.
    padded = np.insert(
        vocab_hashes[encoded.indices.to_numpy()[non_empty]],
        np.repeat(offsets[1:], width),
        0,
    )
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = (hashes ^ hashes >> 29) * np.uint64(_HASH_MULTIPLIER) + padded[
            shift : shift + len(hashes)
        ]
    hashes = ((hashes ^ hashes >> 29) * np.uint64(_HASH_MULTIPLIER)).view(np.int64)
    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    sets = [
        _deduplicate_sorted(np.sort(hashes[start:end]))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def frequency_levels(doc_frequencies: np.ndarray) -> np.ndarray:
    """Bucket document frequencies on a log2 scale: 0 for one document, 1 for two, 2 for up to four, and so on."""
    return np.ceil(np.log2(doc_frequencies)).astype(np.uint8)


def compute_signatures(
    similarity: Similarity, size: int, tokens: Sequence[int], levels: Sequence[int]
) -> list[int]:
    """Compute the signatures of a set of ``size`` tokens.

    ``tokens`` holds only the tokens that also occur in other documents, in global order.

    The number of groups depends on the size band (bit length of the size) of the smaller set in a pair,
    so signatures are generated for every band that the smaller set could fall into.
    """
    max_missing = similarity.may_lack(size)
    signatures = set()
    required_coverage = max_missing + 1 - (size - len(tokens))
    for size_band in range((size - max_missing).bit_length(), size.bit_length() + 1):
        min_size = 1 << size_band - 1
        n_groups = max(1, similarity.may_lack(min_size) // 2)
        # One token per pair group and two per triple group add no coverage; tiny sets have too few to spare.
        use_combinations = min_size - similarity.may_lack(min_size) > 3 * n_groups
        for combination in _prefix_combinations(
            tokens,
            levels if use_combinations else [0] * len(tokens),
            n_groups,
            required_coverage,
        ):
            signature = size_band
            for token in combination:
                signature = (
                    signature ^ signature >> 29
                ) * _HASH_MULTIPLIER + token & _LOW_63_BITS
            signatures.add(signature)
    return sorted(signatures)


def _prefix_combinations(
    tokens: Sequence[int], levels: Sequence[int], n_groups: int, required_coverage: int
) -> Iterator[tuple[int, ...]]:
    groups = defaultdict(list)
    for token, level in zip(tokens, levels):
        if required_coverage <= 0:
            return
        n_extra_tokens = (level >= PAIR_LEVEL) + (level >= TRIPLE_LEVEL)
        if not n_extra_tokens:
            required_coverage -= 1
            yield (token,)
            continue
        group_tokens = groups[n_extra_tokens, token % n_groups]
        required_coverage -= len(group_tokens) >= n_extra_tokens
        yield from (
            (*extra_tokens, token)
            for extra_tokens in combinations(group_tokens, n_extra_tokens)
        )
        group_tokens.append(token)
