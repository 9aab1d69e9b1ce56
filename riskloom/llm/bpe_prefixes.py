"""Count the BPE tokens in every prefix of a word using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe 2023). Among the tokens that end at a given position, exactly
one is therefore compatible with the last token of the preceding prefix, and

    count[end] = count[end - len(that token)] + 1.

Each prefix is encoded as a complete word, so with an end-of-word suffix every position is solved twice: with
an unsuffixed last token, used to extend to longer prefixes, and with a suffixed one, which gives the result.
"""

import json
import math
import unicodedata
from collections.abc import Callable, Hashable
from itertools import accumulate, pairwise
from typing import Any

from riskloom.llm.tokenizing import load_tokenizer
from riskloom.llm.word_encoder import WordEncoder
from riskloom.llm.words import ASCII_SPACES, UNICODE_SPACES

_MAX_CACHE_ENTRIES = 200_000
_SPACES = frozenset(ASCII_SPACES + UNICODE_SPACES)


class _BoundedCache(dict):
    """A cache that computes missing values on demand and evicts all entries when full."""

    def __init__(self, compute_fn: Callable[[Any], Any]):
        self._work_out = compute_fn

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._work_out(key)
        return value


def validate_byte_level_bpe(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if the tokenizer is not plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    has_unsupported_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if (
        model["type"] != "BPE"
        or has_unsupported_options
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
    ):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")


class PrefixCounter:
    """Computes prefix token counts for a tokenizer, using its normaliser and pre-tokenizer to prepare the input."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._tokenizer = load_tokenizer(tokenizer_json)
        normalizer = self._tokenizer.normalizer
        self._normalize = normalizer.normalize_str if normalizer is not None else str
        self._pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._plain_symbols = WordEncoder(self._tokenizer).symbols
        self._drops_space = not self._encoded_length(ASCII_SPACES)
        self._splitting_marks = [
            "'",
            *(token["content"] for token in config["added_tokens"]),
        ]
        self._marker = model.get("end_of_word_suffix") or ""

        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._tokens = set(model["vocab"])
        token_texts = {token.removesuffix(self._marker) for token in self._tokens}
        self._beginnings = {
            text[:end] for text in token_texts for end in range(len(text) + 1)
        }
        self._histories, self._states = _BoundedCache(self._history), _BoundedCache(
            self._state
        )
        self._may_follow = _BoundedCache(self._stay_apart)

    def counts(self, word: str) -> list[int]:
        """Return the token counts of ``word[:1]``, ``word[:2]`` and so on. Leading whitespace is allowed."""
        stripped = word.lstrip(ASCII_SPACES) if self._drops_space else word
        return [0] * (len(word) - len(stripped)) + (
            self._regular_counts(stripped) or self._irregular_counts(stripped)
        )

    def _regular_counts(self, word: str) -> list[int] | None:
        """Return prefix counts if all prefixes normalise and pre-tokenize like the full word, otherwise ``None``."""
        if symbols := self._plain_symbols(word):
            counts_by_byte = self._piece_counts(symbols, 0)
            if len(symbols) == len(word):
                return counts_by_byte
            return [
                counts_by_byte[num_bytes - 1]
                for num_bytes in accumulate(map(len, map(self._plain_symbols, word)))
            ]
        if self._drops_space and _SPACES.issuperset(word):
            return [0] * len(word)
        normalized = self._normalize(word)
        if len(normalized) != len(word) or normalized.casefold() != word.casefold():
            return None
        if not word.isalpha() and not _SPACES.issuperset(word):
            if not _SPACES.isdisjoint(word[1:]) or any(
                delimiter in word for delimiter in self._splitting_marks
            ):
                return None
        counts, num_tokens = [], 0
        for symbols, (start, end) in self._pre_tokenize(normalized):
            counts += [num_tokens] * (start - len(counts))
            counts_by_byte = self._piece_counts(symbols, num_tokens)
            if len(symbols) == end - start:
                counts += counts_by_byte
            else:
                counts += [
                    counts_by_byte[num_bytes - 1]
                    for num_bytes in accumulate(
                        map(len, map(str.encode, normalized[start:end]))
                    )
                ]
            num_tokens = counts_by_byte[-1]
        return counts + [num_tokens] * (len(word) - len(counts))

    def _irregular_counts(self, word: str) -> list[int]:
        """Return prefix counts for a word with contractions, special tokens, inner whitespace or combining characters.

        When truncated, such a piece tokenizes differently and may merge with the previous one, so only those two are re-encoded.
        """
        encoding = self._tokenizer.encode(word, add_special_tokens=False)
        boundaries = {0, len(word)}
        for (piece_id, (_, end)), (next_piece_id, (start, _)) in pairwise(
            zip(encoding.word_ids, encoding.offsets)
        ):
            if (
                piece_id != next_piece_id
                and end <= start
                and not unicodedata.category(word[start]).startswith("M")
            ):
                if word[end] in _SPACES:
                    boundaries.add(end)
                if self._drops_space or word[start - 1] not in _SPACES:
                    boundaries.add(start)
        counts, prev_start = [0], 0
        for start, end in pairwise(sorted(boundaries)):
            splits_whitespace = start and _SPACES.issuperset(
                word[start - 1 : start + 1]
            )
            if not splits_whitespace and (
                piece_counts := self._regular_counts(word[start:end])
            ):
                counts += [counts[start] + count for count in piece_counts]
            else:
                counts += [
                    counts[prev_start]
                    + self._encoded_length(word[prev_start : idx + 1])
                    for idx in range(start, end)
                ]
            prev_start = start
        return counts[1:]

    def _encoded_length(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _piece_counts(self, symbols: str, initial_count: int) -> list[int]:
        """Evaluate the recurrence over the bytes of one piece, starting from ``initial_count`` preceding tokens."""
        states = self._states
        is_compatible = self._may_follow
        suffix = ""
        last_tokens = [None]
        unsuffixed_counts = [initial_count]
        counts = []
        for symbol in symbols:
            suffix, unsuffixed_tokens, suffixed_tokens = states[suffix + symbol]
            for token, offset in suffixed_tokens:
                if is_compatible[last_tokens[offset], token]:
                    break
            counts.append(unsuffixed_counts[offset] + 1)
            for token, offset in unsuffixed_tokens:
                if is_compatible[last_tokens[offset], token]:
                    break
            unsuffixed_counts.append(unsuffixed_counts[offset] + 1)
            last_tokens.append(token)
        return counts

    def _state(self, text: str) -> tuple:
        """Return the longest suffix of ``text`` that is a token prefix, and the unsuffixed and suffixed tokens ending it."""
        if text not in self._beginnings:
            return self._states[text[1:]]
        suffixes = [(text[offset:], offset) for offset in range(-len(text), 0)]
        unsuffixed_tokens = tuple(
            (suffix, offset) for suffix, offset in suffixes if suffix in self._tokens
        )
        suffixed_tokens = tuple(
            (token, offset)
            for suffix, offset in suffixes
            if (token := suffix + self._marker) in self._tokens
        )
        return text, unsuffixed_tokens, suffixed_tokens

    def _history(self, token: str) -> list[tuple[float, str, str]] | None:
        """Return (rank, first part, last part) before each merge that builds ``token``, or ``None`` if it is unreachable."""
        parts = list(token.removesuffix(self._marker))
        parts[-1] += token[len(parts) :]
        merge_history = []
        while len(parts) > 1:
            rank, idx = min(
                (self._ranks.get(pair, math.inf), idx)
                for idx, pair in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return None
            merge_history.append((rank, parts[0], parts[-1]))
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return [*merge_history, (math.inf, token, token)]

    def _stay_apart(self, pair: tuple[str | None, str]) -> bool:
        """Return whether two adjacent tokens never merge across their boundary. ``None`` marks the start of a piece."""
        right_history = self._histories[pair[1]]
        if right_history is None or pair[0] is None:
            return right_history is not None
        left_history = self._histories[pair[0]]
        i = 0
        j = 0
        while True:
            (left_rank, _, left_edge), (right_rank, right_edge, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get((left_edge, right_edge), math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)
