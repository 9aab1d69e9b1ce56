"""Tests for document splitting, genetic bin packing and sequence assembly."""

import random
from collections import defaultdict

import numpy as np

from riskloom.llm.bin_evolution import GeneticBinPacker
from riskloom.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from riskloom.llm.queries import WORD_TOKENIZER
from riskloom.operators.frames import create_local_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_token_ids


def make_triplet_lengths(n_bins, seed=0):
    """Generate ``n_bins`` triplets of lengths that each sum to 1,000, a hard case for best-fit decreasing."""
    rng, lengths = random.Random(seed), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return np.array(lengths)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] <= capacity - length
        end_offsets[sequence_id] += length
    return len(end_offsets)


def test_offspring_are_valid_packings_and_evolution_beats_best_fit():
    packer = GeneticBinPacker(make_triplet_lengths(40), 1000, np.random.default_rng(0))
    initial_population = packer.founders(6)
    population = packer.evolve(initial_population, 6, 60)
    for packing in [*population, packer.cross(initial_population[0], population[0])]:
        assert (
            packing.min() == 0
            and 0 < packer.loads(packing).min()
            and packer.loads(packing).max() <= 1000
        )
    assert (
        packer.lower_bound
        == 40
        <= population[0].max() + 1
        < initial_population[0].max() + 1
    )


def test_lower_bound_accounts_for_items_that_cannot_share_a_bin():
    assert (
        GeneticBinPacker(
            np.array([60, 60, 60, 45, 45, 45]), 100, np.random.default_rng(0)
        ).lower_bound
        == 5
    )


def test_island_model_beats_best_fit_and_is_deterministic(spark):
    pieces_df = create_local_df(
        spark, enumerate(make_triplet_lengths(60).tolist()), "doc_id long, length long"
    )
    config = EvolutionConfig(generations=30)
    packed_df, rerun_df = (pack_pieces(pieces_df, 1000, config) for _ in range(2))
    baseline_df = pack_pieces(
        pieces_df, 1000, EvolutionConfig(population=1, epochs=1, generations=0)
    )
    assert (
        60
        <= validate_and_count_sequences(packed_df, 1000)
        < validate_and_count_sequences(baseline_df, 1000)
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(rerun_df)


def test_every_token_is_packed_into_exactly_one_sequence(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(150))) for doc_id in range(300)
    ] + make_edge_case_documents()
    rows += [(5, "word " * 127), (6, "word " * 128)]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), WORD_TOKENIZER, 128),
        128,
        EvolutionConfig(shard_pieces=100),
    )
    encoded = [
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 0])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 128, start, ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    ]

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        validate_and_count_sequences(packed_df, 128)
        <= 1.02 * sum(len(ids) for _, ids in encoded) / 128
    )


def test_invalid_lengths_are_unassigned_and_empty_input_returns_no_rows(spark):
    pieces_df = with_conflicting_columns(
        create_local_df(spark, [(None,), (0,), (7,), (10,), (11,)], "length long")
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert collect_sorted_rows(packed_df, "length", "offset") == [
        (None, None),
        (0, None),
        (7, 0),
        (10, 0),
        (11, None),
    ]
    assert set(packed_df.columns) == {*pieces_df.columns, "sequence_id"}
    assert pack_pieces(
        tokenize_and_split(make_documents_df(spark, []), WORD_TOKENIZER)
    ).isEmpty()
