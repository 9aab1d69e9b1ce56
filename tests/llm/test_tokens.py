"""Tests for word splitting, token files and prefix counts, using the tokenizers library as the reference."""

import random
import sys
import unicodedata

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.errors import MissingInputError
from riskloom.llm import rans, token_counts, words
from riskloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.tokenizing import encode_documents, load_tokenizer, read_tokenizer
from riskloom.llm.word_encoder import WordEncoder
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text

FRAGMENTS = (
    *(
        "'",
        "'s",
        "re",
        "ll",
        "ab",
        "The",
        "1",
        ".",
        ",",
        "!",
        "<|",
        "<|endoftext|>",
        " ",
        "  ",
        "\n",
        "\x00",
        "\x1c",
    ),
    *("\x85", "\xa0", " ", "é", "é", "̖", "̸", "İ", "Σ", "漢", "😀", "ᄀ", "ᅡ"),
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
    | st.text(max_size=8),
    min_size=1,
)


def reference_token_ids(name, text):
    return (
        load_tokenizer(TOKENIZER_DEFINITIONS[name])
        .encode(text or "", add_special_tokens=False)
        .ids
    )


TOKENIZER_DEFINITIONS = {
    name: read_tokenizer(name) for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
}


@pytest.mark.parametrize("name", TOKENIZER_DEFINITIONS)
@hypothesis.settings(deadline=None, max_examples=150, database=None, derandomize=True)
@hypothesis.given(EDGE_CASE_TEXT_STRATEGY)
def test_token_ids_match_reference(name, texts):
    ids, bounds = encode_documents(TOKENIZER_DEFINITIONS[name], pa.array(texts), 0)
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, bounds[1:-1])] == [
        [*reference_token_ids(name, text), 0] for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_DEFINITIONS)
@hypothesis.settings(deadline=None, max_examples=150, database=None, derandomize=True)
@hypothesis.given(EDGE_CASE_TEXT_STRATEGY)
def test_prefix_token_counts_match_reference(name, texts):
    counts = token_counts._count_prefix_tokens(
        TOKENIZER_DEFINITIONS[name], pa.record_batch({"text": texts})
    )["prefix_tokens"]
    expected = [
        [len(reference_token_ids(name, text[:end])) for end in range(len(text) + 1)]
        for text in texts
    ]
    assert counts.to_pylist() == expected


@pytest.mark.parametrize("name", TOKENIZER_DEFINITIONS)
def test_cased_letter_encoding_matches_reference_across_contexts(name):
    letters = [
        letter
        for letter in map(chr, range(sys.maxunicode))
        if unicodedata.category(letter) in ("Ll", "Lu")
    ]
    affixes = ["", "", " ", "  ", "\n", "\r\n\t", ' ("', ".", '?!")', "'", "." * 40]
    rng = random.Random(2)
    input_words = [
        f"{rng.choice(affixes)}{body}{rng.choice(affixes)}"
        for letter in letters
        for body in (letter, f"s{letter}", f"{letter}re{rng.choice(letters)}")
    ]
    tokenizer = load_tokenizer(TOKENIZER_DEFINITIONS[name])
    assert WordEncoder(tokenizer)(input_words).to_pylist() == [
        tokenizer.encode(word).ids for word in input_words
    ]


@pytest.mark.parametrize("added", ["zzq", " zzq.", "?!"])
def test_added_token_is_recognized_inside_word(added):
    tokenizer = Tokenizer.from_str(TOKENIZER_DEFINITIONS[BYTE_TOKENIZER])
    tokenizer.add_tokens([added])
    input_words = [" azzqb", " zzq.", " what?!"]
    assert WordEncoder(tokenizer)(input_words).to_pylist() == [
        tokenizer.encode(word).ids for word in input_words
    ]


def test_word_cache_handles_eviction_and_hash_collisions(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 2000)
    cache = words.WordCache(
        lambda batch: pa.array([word[::-1] for word in batch], pa.string())
    )
    rng = random.Random(1)
    for _ in range(20):
        # The appended words have the same length and first and last eight bytes, so they hash to the same slot.
        input_words = [
            *generate_text(rng, 200).split(),
            *(f"{'a' * 8}{rng.randrange(10)}{'b' * 8}" for _ in range(9)),
        ]
        assert cache.lookup(pa.array(input_words)).to_pylist() == [
            word[::-1] for word in input_words
        ]


def test_missing_tokenizer_error_includes_filename():
    with pytest.raises(MissingInputError, match="nowhere.json"):
        read_tokenizer("nowhere.json")


class TestFrames:
    IDS = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 50_256).astype(
        np.uint32
    )

    @pytest.mark.parametrize(
        "ids", [IDS, IDS[:1], IDS[:8193], np.zeros(9000, np.uint32), np.arange(70_000)]
    )
    def test_round_trip_is_lossless(self, ids):
        assert np.array_equal(rans.Frame(rans.encode(ids)).decode(), ids)

    def test_encoded_size_is_close_to_entropy(self):
        ids = np.tile(self.IDS, 20)
        probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
        assert (
            len(rans.encode(ids))
            < 1.03 * len(ids) * -(probabilities * np.log2(probabilities)).sum() / 8
        )

    def test_corruption_is_detected_and_other_blocks_remain_readable(self):
        # Simulate corruption by flipping one bit in the last block, then one in the header table.
        encoded = bytearray(rans.encode(self.IDS, block_tokens=1000))
        encoded[-40] ^= 1
        frame = rans.Frame(bytes(encoded))
        assert np.array_equal(frame.decode(2500, 7001), self.IDS[2500:7001])
        with pytest.raises(rans.CorruptFrameError, match="block 49"):
            frame.decode()
        encoded[30] ^= 1
        with pytest.raises(rans.CorruptFrameError, match="head"):
            rans.Frame(bytes(encoded))


class TestTokenFiles:
    def test_documents_round_trip_in_id_order(self, spark, settings, tmp_path):
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        rng = random.Random(2)
        rows = [
            (doc_id, generate_text(rng, rng.randrange(300)))
            for doc_id in rng.sample(range(900), 200)
        ]
        rows += make_edge_case_documents()
        write_token_files(
            make_documents_df(spark, rows),
            str(tmp_path),
            BYTE_TOKENIZER,
            frame_tokens=3000,
        )
        stored_rows = sorted(
            read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
        )

        decoded = sort_rows(
            (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
        )
        assert decoded == sort_rows(
            (doc_id, [*reference_token_ids(BYTE_TOKENIZER, text), 0])
            for doc_id, text in rows
        )
        assert [(row.doc_id,) for row in stored_rows] == sort_rows(
            (doc_id,) for doc_id, _ in rows
        )
        assert [row.start for row in stored_rows] == np.cumsum(
            [0, *(row.n_tokens for row in stored_rows)]
        )[:-1].tolist()
        rows_in_range = collect_sorted_rows(
            read_token_files(spark, str(tmp_path), between=(-5, 400))
        )
        assert rows_in_range == [
            tuple(row)
            for row in stored_rows
            if row.doc_id is not None and -5 <= row.doc_id <= 400
        ]

    def test_empty_input_round_trips(self, spark, tmp_path):
        write_token_files(make_documents_df(spark, []), str(tmp_path), BYTE_TOKENIZER)
        assert read_token_files(spark, str(tmp_path)).isEmpty()


class TestPrefixCounts:
    def test_byte_and_token_totals_for_edge_cases(self, spark):
        counts_df = token_counts.count_prefixes(
            make_documents_df(spark, make_edge_case_documents()), WORD_TOKENIZER
        )
        assert collect_sorted_rows(
            counts_df.select("doc_id", "n_bytes", token_counts.total_tokens())
        ) == sort_rows(
            (
                doc_id,
                len((text or "").encode()),
                len(reference_token_ids(WORD_TOKENIZER, text)),
            )
            for doc_id, text in make_edge_case_documents()
        )
        assert token_counts.count_prefixes(
            make_documents_df(spark, []), WORD_TOKENIZER
        ).isEmpty()

    def test_token_budget_and_prefix_lookups_with_non_monotonic_counts(self, spark):
        text = "Unbelievable results, they're telling us"
        counts = [
            len(reference_token_ids(WORD_TOKENIZER, text[:end]))
            for end in range(len(text) + 1)
        ]
        assert counts != sorted(counts)
        expressions = [
            *map(token_counts.longest_prefix_within, range(-1, 9)),
            *map(token_counts.tokens_in_prefix, (-1, 9, 99)),
        ]
        result = (
            token_counts.count_prefixes(
                make_documents_df(spark, [(1, text)]), WORD_TOKENIZER
            )
            .select(expressions)
            .first()
        )
        max_prefix_lengths = [
            max(end for end, count in enumerate(counts) if count <= budget)
            for budget in range(9)
        ]
        assert list(result) == [None, *max_prefix_lengths, 0, counts[9], counts[-1]]
