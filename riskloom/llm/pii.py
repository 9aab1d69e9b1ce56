"""Detect and redact personally identifiable information (PII).

A conditional random field (CRF) labels each word in each line using the shapes of the surrounding words. It
detects entities that patterns miss: names, street addresses, social security numbers, local phone numbers and
obfuscated e-mail addresses. Its spans supplement those from :mod:`~riskloom.llm.pii_patterns`, which are always kept.
"""

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.crf import LinearChainCRF, fit_crf
from riskloom.llm.pii_examples import generate_synthetic_examples
from riskloom.llm.pii_patterns import Span, find_pattern_spans
from riskloom.llm.tasks import Columns, lengths_to_offsets, map_texts, sanitize_text
from riskloom.llm.words import (
    CharacterMap,
    WordCache,
    Words,
    to_python_strings,
    kept,
    split_words,
)
from riskloom.operators.frames import collect_bounded

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"

# Features with fewer training occurrences than this are treated as unknown.
MIN_FEATURE_COUNT = 3

# Log-odds margin over the outside label that each word needs to be tagged. PII is far rarer in a real corpus
# than in the training examples, so without this penalty the tagger would flag ordinary words.
ENTITY_LABEL_PENALTY = 1.0

_OPENERS = "\"'“‘<"
_CLOSERS = "\"'”’>.,;:!?"
_RUNS = re.compile(r"(.)\1+")
_LONG_RUNS = re.compile(r"([^9])\1+|(9{6})9+")
_UNKNOWN, _BEYOND = "unknown", "beyond the line"


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with BIO labels: 0 is outside, ``2k + 1`` begins a span of ``kinds[k]`` and ``2k + 2`` continues it."""

    kinds: Sequence[str] = field(compare=False)
    features: Sequence[str] = field(compare=False)
    chain: LinearChainCRF = field(compare=False)
    identity: uuid.UUID = field(default_factory=uuid.uuid4)


def train_tagger(labelled: DataFrame, max_rows: int = 20_000) -> Tagger:
    """Train a tagger on rows of short ``text`` and its ``spans`` (see ``SPANS_SCHEMA``). Raises if ``max_rows`` is exceeded."""
    rows = collect_bounded(
        labelled.select(sanitize_text(), "spans"), "labelled lines", max_rows
    )
    return _fit_tagger(
        sorted((text, [tuple(span) for span in spans or ()]) for text, spans in rows)
    )


@cache
def starter_tagger() -> Tagger:
    """Return the default tagger, trained on the synthetic examples from :mod:`~riskloom.llm.pii_examples`."""
    return _fit_tagger(generate_synthetic_examples())


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its ``text``, as end-exclusive code point offsets.

    Pattern spans come first, followed by tagger spans that do not overlap them; each group is ordered by kind, then
    start. A null or empty text has no spans. Every input row produces an output row, including duplicates; other
    columns are ignored.
    """
    find_spans = partial(_find_spans_batch, tagger or starter_tagger())
    return map_texts(
        docs.select("doc_id", sanitize_text()),
        find_spans,
        f"spans {SPANS_SCHEMA}",
        ["doc_id"],
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. Texts without spans, including nulls, are unchanged.
    """
    passthrough = (
        F.struct("*", F.col("text").isNull()).dropFields("text").alias("others")
    )
    rows = docs.select(
        passthrough, F.col("text").isNotNull().alias("has_text"), sanitize_text()
    )
    redacted = map_texts(
        rows,
        partial(_redact_batch, tagger or starter_tagger()),
        "text string",
        ["others", "has_text"],
    )
    text = F.when(F.col("has_text"), F.col("text"))
    return redacted.select(
        *(
            (text if name == "text" else F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def _char_shape(character: str) -> str:
    return (
        "9"
        if character.isdigit()
        else "A" if character.isupper() else "a" if character.isalpha() else character
    )


_CHAR_SHAPE_MAP = CharacterMap(_char_shape)


@lru_cache(maxsize=1 << 14)
def _shape_features(shape: str) -> tuple[str, str, str]:
    right_stripped = shape.rstrip(_CLOSERS)
    stripped = right_stripped.lstrip(_OPENERS)
    trailing_punct = shape[len(right_stripped) :][:1]
    return (
        "shape " + _LONG_RUNS.sub(r"\1\2", stripped),
        "brief " + _RUNS.sub(r"\1", stripped),
        "end " + trailing_punct,
    )


def word_features(word: str) -> tuple[str, ...]:
    """Return the lowercased word, its shape with and without digit run lengths, and its trailing punctuation mark."""
    word = word.strip()
    return "word " + word.rstrip(_CLOSERS).lstrip(_OPENERS).lower(), *_shape_features(
        word.translate(_CHAR_SHAPE_MAP)
    )


class _WordTypeIndex:
    """Maps words with identical known features to the same type id. Type 0 is padding beyond the ends of a line."""

    def __init__(self, features: Sequence[str]):
        self._numbers = {
            feature: feature_id for feature_id, feature in enumerate(features)
        }
        self._types = {(self._numbers[_BEYOND], 0, 0, 0): 0}
        self._memo = WordCache(
            lambda words: pa.array([self._describe(word) for word in words], pa.int32())
        )

    def _describe(self, word: str) -> int:
        feature_ids = tuple(
            [self._numbers.get(feature, 0) for feature in word_features(word)]
        )
        return 2 * self._types.setdefault(feature_ids, len(self._types)) + (
            "\n" in word
        )

    def sequences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature ids of each type, the type id of each word, and the line boundaries."""
        type_ids, after_line_break = np.divmod(
            self._memo.lookup(words.values).to_numpy(), 2
        )
        return (
            np.array(list(self._types)),
            type_ids,
            np.union1d(words.bounds, np.flatnonzero(after_line_break)),
        )


def _get_word_type_index(tagger: Tagger) -> _WordTypeIndex:
    return _WordTypeIndex(tagger.features)


def _fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> Tagger:
    words = split_words(pa.array([text for text, _ in examples], pa.string()))
    word_strings = to_python_strings(words.values)
    feature_counts = Counter(
        feature for word in word_strings for feature in word_features(word)
    )
    features = [
        _UNKNOWN,
        _BEYOND,
        *sorted(
            name for name, count in feature_counts.items() if count >= MIN_FEATURE_COUNT
        ),
    ]
    kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})

    labels = np.zeros(len(word_strings), np.int64)
    for (_, spans), start_idx, end_idx in zip(examples, words.bounds, words.bounds[1:]):
        word_ends = np.cumsum([len(word) for word in word_strings[start_idx:end_idx]])
        word_starts = word_ends - [
            len(word.lstrip()) for word in word_strings[start_idx:end_idx]
        ]
        for kind, start, end in spans:
            span_indices = start_idx + np.flatnonzero(
                (word_starts < end) & (word_ends > start)
            )
            labels[span_indices] = 2 * kinds.index(kind) + 2
            labels[
                [
                    idx
                    for idx in span_indices
                    if idx == span_indices[0] or "\n" in word_strings[idx]
                ]
            ] -= 1

    prev_label, label = np.ogrid[: 2 * len(kinds) + 1, : 2 * len(kinds) + 1]
    allowed_transitions = (
        (label == 0)
        | (label % 2 == 1)
        | (prev_label == label)
        | (prev_label == label - 1)
    )
    crf = fit_crf(
        *_WordTypeIndex(features).sequences(words), labels, allowed_transitions
    )
    return Tagger(
        kinds,
        features,
        LinearChainCRF(
            crf.weights, crf.transitions - ENTITY_LABEL_PENALTY * (label > 0)
        ),
    )


def _predict_spans(tagger: Tagger, texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield (row index, span) for every span the tagger predicts."""
    words = split_words(texts)
    labels = np.append(
        tagger.chain.decode(*kept(_get_word_type_index, tagger).sequences(words)), 0
    )
    char_offsets = lengths_to_offsets(pc.utf8_length(words.values).to_numpy())
    for start_idx in np.flatnonzero(labels % 2).tolist():
        end_idx = start_idx + 1
        while labels[end_idx] == labels[start_idx] + 1:
            end_idx += 1
        row = int(np.searchsorted(words.bounds, start_idx, "right")) - 1
        span_text = (
            "".join(words.values[start_idx:end_idx].to_pylist())
            .lstrip()
            .lstrip(_OPENERS)
        )
        start = int(char_offsets[end_idx] - char_offsets[words.bounds[row]]) - len(
            span_text
        )
        kind = tagger.kinds[labels[start_idx] // 2]
        span_text = span_text.rstrip().rstrip(_CLOSERS)
        if span_text not in ("", _redaction_placeholder(kind)):
            yield row, (kind, start, start + len(span_text))


def _redaction_placeholder(kind: str) -> str:
    return f"[{kind.upper()}]"


def _find_spans_batch(tagger: Tagger, part: pa.RecordBatch) -> Columns:
    texts = part["text"]
    spans = [[] for _ in range(part.num_rows)]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        spans[row] = find_pattern_spans(texts[row].as_py())
    predictions_by_row = defaultdict(list)
    for row, span in _predict_spans(tagger, texts):
        predictions_by_row[row].append(span)
    for row, predictions in predictions_by_row.items():
        pattern_mask = np.zeros(predictions[-1][2], bool)
        for _, start, end in spans[row]:
            pattern_mask[start:end] = True
        spans[row] += sorted(
            (kind, start, end)
            for kind, start, end in predictions
            if not pattern_mask[start:end].any()
        )
    return {"spans": spans}


def _redact_batch(tagger: Tagger, part: pa.RecordBatch) -> Columns:
    texts = to_python_strings(part["text"])
    for row, spans in enumerate(_find_spans_batch(tagger, part)["spans"]):
        segments, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                segments += [texts[row][cursor:start], _redaction_placeholder(kind)]
            cursor = max(cursor, end)
        texts[row] = "".join([*segments, texts[row][cursor:]])
    return {"text": texts}
