"""Word-level encoding with a fast path that calls the tokenizer's model directly.

Normalising and pre-tokenizing a word is several times more expensive than the merge step. For a sequence of cased
letters, both steps operate per character, so their results are cached per letter and per template of surrounding
whitespace and punctuation. All other words fall back to the full tokenizer pipeline.
"""

import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.tasks import to_list_array
from riskloom.llm.words import ASCII_SPACES, CharacterMap

ID = np.dtype("<u4")

# Allowed prefix and suffix characters. Apostrophes are excluded because how they split depends on adjacent letters.
_AFFIX_CHARS = ASCII_SPACES + '.,;:!?()"'
_PLACEHOLDER = "a"
_IRREGULAR_MARKER = "\0"
_MAX_CACHED_TEMPLATES = 4096
_MAX_TEMPLATE_LENGTH = 16


class WordEncoder:
    """Encode words to the same token IDs that ``tokenizer`` produces for each word in isolation."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._letters = CharacterMap(self._letter_symbols)
        self._setting = lru_cache(_MAX_CACHED_TEMPLATES)(self._read_setting)
        added = (
            token.content.strip(_AFFIX_CHARS)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._by_letter = tokenizer.pre_tokenizer is not None and all(
            text and not text.isalpha() for text in added
        )

    def __call__(self, words: list[str]) -> pa.ListArray:
        ids, offsets = array("I"), [0]
        for word in words:
            ids.extend(
                self._plain_ids(word)
                or self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            offsets.append(len(ids))
        return to_list_array(np.array(ids, ID), np.array(offsets))

    def symbols(self, letters: str) -> str:
        """Return the single pre-token for a sequence of cased letters, or an empty string for any other text."""
        symbols = letters.translate(self._letters)
        return "" if _IRREGULAR_MARKER in symbols else symbols

    def _plain_ids(self, word: str) -> list[int] | None:
        letters = word.strip(_AFFIX_CHARS)
        symbols = len(word) - len(letters) <= _MAX_TEMPLATE_LENGTH and self.symbols(
            letters
        )
        template = symbols and self._setting(word.replace(letters, _PLACEHOLDER))
        if not template:
            return None
        prefix_ids, leading_symbols, suffix_ids = template
        return (
            prefix_ids
            + [token.id for token in self._merge(leading_symbols + symbols)]
            + suffix_ids
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]

    def _letter_symbols(self, letter: str) -> str:
        """Return a cased letter's symbols, or ``_IRREGULAR_MARKER`` if they vary by position or split the word."""
        if not self._by_letter or unicodedata.category(letter) not in ("Ll", "Lu"):
            return _IRREGULAR_MARKER
        symbols = "".join(self._pieces(letter))
        is_regular = symbols and self._pieces(letter + _PLACEHOLDER + 2 * letter) == [
            symbols + _PLACEHOLDER + 2 * symbols
        ]
        return symbols if is_regular else _IRREGULAR_MARKER

    def _read_setting(self, template: str) -> tuple[list[int], str, list[int]] | None:
        """Return the IDs before the placeholder's pre-token, that pre-token's leading symbols, and the IDs after it."""
        pre_tokens = self._pieces(template)
        ids = [
            [token.id for token in self._merge(pre_token)] for pre_token in pre_tokens
        ]
        for i, pre_token in enumerate(pre_tokens):
            if pre_token.endswith(_PLACEHOLDER):
                return (
                    sum(ids[:i], []),
                    pre_token.removesuffix(_PLACEHOLDER),
                    sum(ids[i + 1 :], []),
                )
        return None
