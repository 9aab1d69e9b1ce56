"""Dense toxicity features: lexicon matches, second-person targeting, emphasis and obfuscation."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from riskloom.llm.tasks import Columns, to_list_array, iter_text_slices
from riskloom.llm.words import WordCache, Words, to_python_strings, kept, split_words

# Common English insults and profanity. Other words and languages are learned from the labels.
INSULTS = frozenset(
    "asshole bastard bitch clown crap disgusting dumb fool fuck garbage hate idiot imbecile jerk loser moron "
    "pathetic scum shit stupid trash ugly worthless".split()
)
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours you're yourself u toi tu vous dein dich dir du te tú usted".split()
)
# Map leetspeak substitutions back to letters.
LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")

STEM_LENGTHS = (3, 4, 5, 6)
PROXIMITY_WINDOW = 4

FEATURES = (
    *(
        f"{lexicon}_{metric}"
        for lexicon in ("insult", "word", "stem")
        for metric in ("density", "total", "peak")
    ),
    "second_person_density",
    "abuse_near_second_person",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)

# Learned (term, weight) pairs, with weights in [0, 1]. A trailing space distinguishes stems from whole words.
Lexicon = frozenset[tuple[str, float]]

_STRIP_CHARS = string.whitespace + ".,;:!?\"'()[]{}<>*#%&$|"
_OBFUSCATION_PATTERN = re.compile(
    r"[^\W\d_][\d@$!*._-]+[^\W\d_]|^[\d@][^\W\d_]{2}|([^\W\d_])\1\1"
)
_REPEATS = re.compile(r"(\w)\1+")
_SEPARATORS = re.compile(r"[._-]")
_SQUEEZED_INSULTS = frozenset(_REPEATS.sub(r"\1", insult) for insult in INSULTS)
_FULL, _N_FACTS = 255, 7


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the texts containing each word or stem, and their distinct matching words, by ``fold`` and ``label``.

    Texts containing a known insult are skipped: the insult explains the label, so it gives no signal for other words.
    """
    for part in iter_text_slices(batches):
        counts = defaultdict(lambda: (Counter(), Counter()))
        for text, fold, label in zip(
            to_python_strings(part["text"]),
            part["fold"].to_pylist(),
            part["label"].to_pylist(),
        ):
            words = {word.strip(_STRIP_CHARS) for word in set(text.lower().split())}
            if words.isdisjoint(INSULTS):
                stems = [
                    word[:length] + " "
                    for length in STEM_LENGTHS
                    for word in words
                    if len(word) > length
                ]
                n_texts, n_words = counts[fold, label]
                n_texts.update(words.union(stems))
                n_words.update([*words, *stems])
        for (fold, label), (n_texts, n_words) in counts.items():
            yield {
                "term": list(n_texts),
                "fold": np.full(len(n_texts), fold),
                "label": np.full(len(n_texts), label),
                "n_texts": list(n_texts.values()),
                "n_words": list(map(n_words.get, n_texts)),
            }


def dense_features(lexicon: Lexicon, part: pa.RecordBatch) -> Columns:
    """Compute one feature array per text, in ``FEATURES`` order."""
    words = split_words(part["text"])
    word_features = (
        kept(_get_word_feature_cache, lexicon)
        .lookup(words.values)
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FACTS)
    )
    *weights, second_person, capitals, punctuation, obfuscated = np.ascontiguousarray(
        word_features.T
    )
    n_words, columns = np.maximum(words.counts, 1), []
    for weight in weights:
        total = words.totals(weight) / _FULL
        peak = np.zeros(part.num_rows)
        hits = np.flatnonzero(weight)
        np.maximum.at(
            peak, np.searchsorted(words.bounds, hits, "right") - 1, weight[hits] / _FULL
        )
        columns += [total / n_words, total, peak]
    columns += [
        words.totals(second_person) / n_words,
        _score_targeted_abuse(words, np.maximum.reduce(weights), second_person),
    ]
    columns += [
        *(
            words.totals(flags) / n_words
            for flags in (capitals, punctuation, obfuscated)
        ),
        np.log1p(words.counts),
    ]
    return {
        "features": to_list_array(
            np.column_stack(columns).ravel(),
            len(FEATURES) * np.arange(part.num_rows + 1),
        )
    }


def _score_targeted_abuse(
    words: Words, abuse_weights: np.ndarray, second_person: np.ndarray
) -> np.ndarray:
    """Sum the weights of abusive words within ``PROXIMITY_WINDOW`` words of a second-person pronoun, per text."""
    hits = np.flatnonzero(abuse_weights)
    pronouns = np.flatnonzero(second_person)
    rows = np.searchsorted(words.bounds, hits, "right") - 1
    start = np.searchsorted(
        pronouns, np.maximum(hits - PROXIMITY_WINDOW, words.bounds[rows])
    )
    end = np.searchsorted(
        pronouns, np.minimum(hits + PROXIMITY_WINDOW + 1, words.bounds[rows + 1])
    )
    return np.bincount(
        rows, abuse_weights[hits] / _FULL * (end > start), len(words.counts)
    )


def _get_word_feature_cache(lexicon: Lexicon) -> WordCache:
    return WordCache(
        partial(_describe, {term: round(weight * _FULL) for term, weight in lexicon})
    )


def _describe(weights: dict[str, int], words: list[str]) -> pa.FixedSizeListArray:
    word_features = bytearray()
    get_weight = weights.get
    for word in words:
        term = word.strip(_STRIP_CHARS).lower()
        obfuscated = _OBFUSCATION_PATTERN.search(term) is not None
        decoded = (
            _SEPARATORS.sub("", term.translate(LEETSPEAK_MAP)) if obfuscated else term
        )
        is_insult = (
            decoded in INSULTS
            or decoded.removesuffix("s") in INSULTS
            or obfuscated
            and _is_obfuscated_insult(decoded)
        )
        word_features += bytes(
            (
                _FULL * is_insult,
                get_weight(term) or get_weight(decoded, 0),
                max(
                    [
                        get_weight(term[:length] + " ", 0)
                        for length in STEM_LENGTHS
                        if len(term) > length
                    ],
                    default=0,
                ),
                term in SECOND_PERSON,
                word.isupper() and len(term) > 1,
                "!" in word or "?" in word,
                obfuscated,
            )
        )
    return pa.FixedSizeListArray.from_arrays(
        pa.array(np.frombuffer(word_features, np.uint8)), _N_FACTS
    )


def _is_obfuscated_insult(word: str) -> bool:
    """Return whether the word is an insult with repeated letters or letters masked by asterisks."""
    if "*" not in word:
        return _REPEATS.sub(r"\1", word) in _SQUEEZED_INSULTS
    candidates = (insult for insult in INSULTS if len(insult) == len(word))
    return any(
        all(char in (expected, "*") for char, expected in zip(word, insult))
        for insult in candidates
    )
