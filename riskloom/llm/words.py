"""Split texts into words and cache expensive per-word computations."""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.tasks import lengths_to_offsets

T = TypeVar("T")

# Unicode whitespace characters, split into ASCII and non-ASCII.
ASCII_SPACES = " \t\n\v\f\r"
UNICODE_SPACES = "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

MEMO_BYTES = 32 << 20

_UNICODE_SPACE_CODES = [int.from_bytes(space.encode()) for space in UNICODE_SPACES]
_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Flattened words for a batch of texts. Concatenating ``values[bounds[i]:bounds[i + 1]]`` gives text ``i``."""

    values: pa.StringArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """Index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])


class CharacterMap(dict):
    """Lazy ``str.translate`` table that caches the result of ``replacement`` for each character."""

    def __init__(self, replacement: Callable[[str], str]):
        self._replacement = replacement

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._replacement(chr(code_point)))


def to_utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their byte offsets."""
    strings = strings.cast(pa.string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array, stops_apart: bool = False) -> Words:
    """Split before each whitespace run that starts with ASCII whitespace, so words keep their leading whitespace.

    ``stops_apart`` also splits before a period or comma following a-z, which yields far fewer distinct words.
    """
    data, offsets = to_utf8_bytes(texts)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    tail = sum(
        data[np.maximum(after_multibyte - lag, 0)].astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    is_boundary[
        after_multibyte[
            np.isin(tail, _UNICODE_SPACE_CODES)
            | np.isin(tail & 0xFFFF, _UNICODE_SPACE_CODES)
        ]
    ] = False
    if stops_apart:
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_punct = (data == ord(".")) | (data == ord(","))
        is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
    is_boundary[offsets] = True

    starts = np.flatnonzero(is_boundary).astype(np.int32)
    values = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return Words(values, np.searchsorted(starts, offsets))


class WordCache:
    """Per-word cache of ``compute_fn`` results. Evicts the least recently used half when it exceeds ``MEMO_BYTES``.

    Each hash slot points to one entry. Lookups also compare the stored word, so a collision only causes a cache miss.
    """

    def __init__(self, compute_fn: Callable[[list[str]], pa.Array]):
        self._describe = compute_fn
        self._entry_at = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([" "])
        self._answers = compute_fn([" "])
        self._last_used = np.zeros(1, np.int32)
        self._clock = 0

    def lookup(self, words: pa.StringArray) -> pa.Array:
        """Return the result for each word, computing and caching any misses."""
        slots = _hash_words(words)
        entries = self._entry_at[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )
        )
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            self._answers = pa.concat_arrays(
                [self._answers, self._describe(to_python_strings(new_words.dictionary))]
            )
            self._entry_at[slots[misses]] = entries[misses] = (
                new_words.indices.to_numpy() + len(self._words)
            )
            self._words = pa.concat_arrays([self._words, new_words.dictionary])
            self._last_used = np.resize(self._last_used, len(self._words))
        self._last_used[entries] = self._clock = self._clock + 1
        results = self._answers.take(entries)
        while (
            self._words.nbytes + self._answers.nbytes > MEMO_BYTES
            and len(self._words) > 1
        ):
            self._keep(
                np.sort(
                    np.argsort(-self._last_used, kind="stable")[: len(self._words) // 2]
                )
            )
        pa.default_memory_pool().release_unused()
        return results

    def _keep(self, entries: np.ndarray) -> None:
        self._words, self._answers = self._words.take(entries), self._answers.take(
            entries
        )
        self._last_used = self._last_used[entries]
        self._entry_at[:] = 0
        self._entry_at[_hash_words(self._words)] = np.arange(len(entries))


@lru_cache(maxsize=1)
def kept(make: Callable[..., T], *arguments: Hashable) -> T:
    """Return ``make(*arguments)``, cached across tasks. Each worker keeps only the latest result to bound memory."""
    return make(*arguments)


def _hash_words(words: pa.StringArray) -> np.ndarray:
    """Hash each word using its length and its first and last eight bytes."""
    data, offsets = to_utf8_bytes(words)
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = np.diff(offsets)
    masks = _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    head = windows[offsets[:-1]] & masks
    tail = windows[np.maximum(offsets[1:] - 8, offsets[:-1])] & masks
    mixed = (head + lengths.astype(np.uint64)) * _HASH_MULTIPLIER
    return ((mixed ^ mixed >> 32 ^ tail) * _HASH_MULTIPLIER >> 64 - _SLOT_BITS).astype(
        np.intp
    )
