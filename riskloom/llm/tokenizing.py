"""Tokenization that matches the ``tokenizers`` library exactly, cached so each distinct word is encoded once."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.errors import MissingInputError
from riskloom.llm.tasks import flatten_list_array
from riskloom.llm.word_encoder import WordEncoder
from riskloom.llm.words import WordCache, kept, split_words

_PROBE_TEXT = "It's one  text,\n\n\tcut 4 ways. "


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths are resolved against ``TOKENIZER_DIR``, if set.

    Tokenizers whose tokens cross the word boundaries of :func:`~riskloom.llm.words.split_words` are rejected.
    """
    resolved_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if not resolved_path.is_file():
        raise MissingInputError(f"there is no tokenizer at {resolved_path}")
    definition = resolved_path.read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    ids_by_word = WordEncoder(tokenizer)(
        split_words(pa.array([_PROBE_TEXT]), stops_apart=True).values.to_pylist()
    )
    if (
        ids_by_word.flatten().to_pylist()
        != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(f"{resolved_path} does not encode a text word by word")
    return definition


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _get_word_id_cache(definition: str) -> WordCache:
    return WordCache(WordEncoder(load_tokenizer(definition)))


def encode_documents(
    definition: str, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts, appending ``end_id`` to each, and return the flat token ids with per-text offsets."""
    words = split_words(texts, stops_apart=True)
    ids, word_offsets = flatten_list_array(
        kept(_get_word_id_cache, definition).lookup(words.values)
    )
    text_offsets = word_offsets[words.bounds]
    return np.insert(ids, text_offsets[1:], end_id), text_offsets + np.arange(
        len(text_offsets)
    )
