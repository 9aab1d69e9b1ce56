"""Tests comparing both near-duplicate joins, connected components and decontamination with brute-force results."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import components, decontamination, jaccard_join
from riskloom.llm.embedding_join import find_near_duplicate_vectors
from riskloom.llm.prefix_signatures import compute_signatures
from riskloom.llm.similarity import Similarity
from riskloom.operators.frames import create_local_df
from riskloom.sources.scratch import temporary_tables
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    get_component_min_ids,
    with_conflicting_columns,
)


def make_shingles(words, width):
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def find_jaccard_edges(rows, width, threshold):
    shingle_sets = [
        make_shingles((text or "").encode().lower().split(), width) for _, text in rows
    ]
    min_similarity = Fraction(str(threshold))
    pairs = combinations([i for i, shingles in enumerate(shingle_sets) if shingles], 2)
    return shingle_sets, [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= min_similarity * len(shingle_sets[a] | shingle_sets[b])
    ]


@pytest.fixture(scope="module")
def copies():
    """Build loose and tight near-duplicate clusters, an edit chain, shared passages and short low-vocabulary texts."""
    rng, texts = random.Random(4), []
    for n_words, n_copies in [(150, 120), (60, 40), (400, 6), (25, 8), *[(90, 2)] * 20]:
        original = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(6)) for _ in range(n_copies)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passage = generate_text(rng, 70)
    texts += [f"{generate_text(rng, rng.randrange(15))}\n{passage}" for _ in range(40)]
    texts += [
        " ".join(rng.choices(["a", "B", "b", "É", "é"], k=rng.randrange(12)))
        for _ in range(60)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


class TestJaccard:
    @pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
    def test_similar_sets_always_share_a_signature(self, threshold):
        rng = random.Random(5)
        similarity = Similarity.of(threshold)
        for _ in range(1500):
            frequency_levels = rng.choice([(1, 6, 12), (6,), (12,), (6, 12)])
            universe = sorted(
                (rng.choice(frequency_levels), rng.getrandbits(40))
                for _ in range(rng.randint(1, 140))
            )
            # Worst case: the maximum allowed number of tokens differ, and they are among the rarest.
            n_differing = similarity.may_lack(len(universe))
            differing = rng.sample(
                universe[: n_differing + rng.randrange(9)], n_differing
            )
            split_index = rng.randint(0, n_differing)
            token_lists = [
                [token for token in universe if token not in excluded]
                for excluded in (differing[:split_index], differing[split_index:])
            ]
            left_signatures, right_signatures = (
                compute_signatures(similarity, len(tokens), *list(zip(*tokens))[::-1])
                for tokens in token_lists
            )
            assert set(left_signatures) & set(right_signatures)

    @pytest.mark.parametrize(
        ("width", "threshold", "count_links"),
        [(3, 0.9, False), (5, 0.8, True), (2, 0.5, False)],
    )
    def test_clusters_and_edge_counts_match_brute_force(
        self, spark, monkeypatch, copies, width, threshold, count_links
    ):
        monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 3000)
        shingle_sets, edges = find_jaccard_edges(copies, width, threshold)
        ids = [doc_id for doc_id, _ in copies]
        degrees = Counter(node for edge in edges for node in edge)
        expected_columns = [
            ids,
            map(len, shingle_sets),
            get_component_min_ids(ids, find_connected_components(len(ids), edges)),
        ]
        expected_columns += [[degrees[i] for i in range(len(ids))]] * count_links
        result_df = jaccard_join.find_near_duplicate_texts(
            make_documents_df(spark, copies), width, threshold, count_links
        )
        assert collect_sorted_rows(result_df) == sort_rows(zip(*expected_columns))

    def test_keeps_one_row_per_cluster(self, spark):
        # Sets of nine and ten shingles match at exactly 0.9; sets of eight and nine fall below the threshold.
        boundary_rows = [
            (3, "a b c d e f g h i"),
            (2, "A b c d e f g h i j"),
            (1, "b c d e f g h i"),
            (None, "a b c d e f g h i"),
        ]
        docs_df = make_documents_df(
            spark, [*boundary_rows, (4, None), (4, None), *make_edge_case_documents()]
        )
        deduplicated_df = jaccard_join.drop_near_duplicates(docs_df, 1, 0.9)
        assert deduplicated_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
            [
                *boundary_rows[1:3],
                (4, None),
                (4, None),
                *set(make_edge_case_documents()),
            ]
        )

    def test_empty_input_returns_no_rows(self, spark):
        assert jaccard_join.find_near_duplicate_texts(
            make_documents_df(spark, [])
        ).isEmpty()


def test_contraction_preserves_components_of_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "FINISHING_EDGES", 40)
    edges = (
        [(i, i + 1) for i in range(300) if i % 100 != 99]
        + [(300, i) for i in range(300, 500)]
        + [(500, 500)]
    )
    rows = [
        (a.to_bytes(2), b.to_bytes(2), a)
        for edge in edges
        for a, b in (edge, edge[::-1])
    ]
    with temporary_tables(spark) as store:
        actual = collect_sorted_rows(
            components.connected_components(
                create_local_df(spark, rows, "key binary, other binary, id long"), store
            )
        )
    assert actual == [
        (node.to_bytes(2), root.to_bytes(2), root)
        for node, root in enumerate(find_connected_components(501, edges))
    ]


class TestEmbeddings:
    SCHEMA = "vec_id long, embedding array<double>, label int"

    @pytest.mark.parametrize(
        ("dimensions", "cell_size", "max_pivots"), [(3, 12, 100), (8, 25, 3)]
    )
    def test_edges_across_cells_and_tiles_match_brute_force(
        self, spark, dimensions, cell_size, max_pivots
    ):
        rng = np.random.default_rng(6)
        points = rng.normal(size=(400, dimensions))
        points[:130] = points[0] + 0.3 * rng.normal(size=(130, dimensions))
        points[130:150] = points[130]
        labels = rng.integers(2, size=400)
        unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
        adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (
            labels[:, None] == labels
        )
        roots = find_connected_components(400, zip(*np.nonzero(adjacency)))

        vectors_df = create_local_df(
            spark, zip(range(400), points.tolist(), labels.tolist()), self.SCHEMA
        )
        result_df = find_near_duplicate_vectors(vectors_df, 0.93, cell_size, max_pivots)
        assert collect_sorted_rows(result_df) == [
            (i, adjacency[i].sum() - 1, root, root == i) for i, root in enumerate(roots)
        ]

    def test_handles_edge_case_rows(self, spark):
        invalid_vectors = [
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [1.0, math.nan],
            [math.inf, 1.0],
        ]
        rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
            (12, [1.0, 1.0], None),
            (13, [1.0, 1.0], None),
        ]
        similar_rows = [
            (21, [1.0, 1.0], 1),
            (21, [1.0, 1.0], 1),
            (22, [1e300, 1e300], 1),
            (None, [1e-300, 1e-300], 1),
        ]
        vectors_df = create_local_df(
            spark,
            [*rows, (14, [1.0, 1.0, 0.0], 1), (15, [1.0, 1.0], 2), *similar_rows],
            self.SCHEMA,
        )
        expected_cluster = [
            (21, 3, 21, True),
            (21, 3, 21, True),
            (22, 3, 21, False),
            (None, 3, 21, False),
        ]
        assert collect_sorted_rows(
            find_near_duplicate_vectors(with_conflicting_columns(vectors_df))
        ) == sort_rows([*((i, 0, i, True) for i in range(16)), *expected_cluster])
        assert find_near_duplicate_vectors(vectors_df.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(7)
    items = [
        generate_text(rng, n_words) for n_words in (5, 6, 9, 14, 20, 21, 37, 59, 200)
    ]
    rows = []
    for item in items:
        halves = (
            item.split()[: len(item.split()) // 2],
            item.split()[len(item.split()) // 2 :],
        )
        variants = [
            item.upper().replace(" ", ", "),
            f" {generate_text(rng, 500)} ".join(map(" ".join, halves)),
        ]
        for variant in (
            *variants,
            *(apply_random_edits(rng, item, n_edits) for n_edits in (0, 1, 1, 2, 3, 4)),
        ):
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, rng.randrange(2000))}\n{variant}. {generate_text(rng, 30)}",
                )
            )
    rows += [
        *make_edge_case_documents(),
        (None, items[3]),
        (999, items[4]),
        (999, items[4]),
    ]
    return rows, [
        *enumerate(items),
        (3, items[3]),
        (None, items[0]),
        (50, None),
        (51, "?!"),
        (52, "One two"),
    ]


class TestDecontamination:
    @pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
    def test_detected_contamination_matches_brute_force(
        self, spark, monkeypatch, planted, broadcast_bytes
    ):
        monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
        rows, items = planted
        shingle_sets = {
            text: make_shingles(re.findall(r"[^\W_]+", (text or "").lower()), 5)
            for _, text in rows + items
        }
        expected = {
            (doc_id, text, item_id): (
                len(shingle_sets[item] & shingle_sets[text]),
                len(shingle_sets[item]),
            )
            for doc_id, text in rows
            for item_id, item in items
            if shingle_sets[item]
            and 5 * len(shingle_sets[item] & shingle_sets[text])
            >= 4 * len(shingle_sets[item])
        }
        assert any(overlap < size for overlap, size in expected.values())

        docs_df = make_documents_df(spark, rows)
        benchmark_df = with_conflicting_columns(
            create_local_df(spark, items, "item_id long, text string")
        )
        matches_df = decontamination.find_contamination(docs_df, benchmark_df).drop(
            "containment"
        )
        assert collect_sorted_rows(matches_df) == sort_rows(
            (doc_id, item_id, *sizes)
            for (doc_id, _, item_id), sizes in expected.items()
        )
        clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
        assert clean_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
            row for row in rows if row not in {key[:2] for key in expected}
        )

    def test_short_items_are_found_inside_longer_documents(self, spark):
        # The benchmark items and documents are synthetic.
        items = [
            "Zebra",
            "red fox",
            "one small step",
            "to be or not",
            "今天天气很好，我们去公园。",
            "a b c d e f",
        ]
        contaminated_rows = [
            (i, f"It begins like this: {item} And so it ends.")
            for i, item in enumerate(items)
        ]
        clean_rows = [
            (10, "Two zebras and a red old fox took one step, small, to be or"),
            (11, "one small"),
            (12, None),
        ]
        docs_df = make_documents_df(
            spark, [*contaminated_rows, (9, "A red fox"), *clean_rows]
        )
        benchmark_df = create_local_df(
            spark, enumerate(items), "item_id long, text string"
        )
        expected = [
            *((i, i, 1, 1, 1.0) for i in range(5)),
            (5, 5, 2, 2, 1.0),
            (9, 1, 1, 1, 1.0),
        ]
        assert (
            collect_sorted_rows(
                decontamination.find_contamination(docs_df, benchmark_df)
            )
            == expected
        )
        assert (
            collect_sorted_rows(
                decontamination.drop_contaminated(docs_df, benchmark_df),
                "doc_id",
                "text",
            )
            == clean_rows
        )

    def test_empty_tables(self, spark):
        docs_df = make_documents_df(spark, [(1, "a b c d e")])
        benchmark_df = create_local_df(
            spark, [(1, "a b c d e")], "item_id long, text string"
        )
        assert decontamination.find_contamination(
            docs_df.limit(0), benchmark_df
        ).isEmpty()
        assert (
            decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count()
            == 1
        )
