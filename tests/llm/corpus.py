"""Builders for small test corpora. All texts are synthetic."""

import random

from riskloom.operators.frames import create_local_df

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioué"]

# Column names the operators use internally or return; inputs containing them must not cause name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "score",
    "words",
    "size",
    "features",
    "length",
    "offset",
    "spans",
    "others",
    "a.b",
)

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n\t\r",
        "x",
        "one two",
        "\x00",
        "😀 漢字。",
        "İΣ café\xa0\xa0 it's <|endoftext|>!",
    ),
    "long " * 30_000,
    "z" * 50_000,
)


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = rng.choices(
            ["ha", "ho"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_edge_case_documents(
    first_id: int = 1000,
) -> list[tuple[int | None, str | None]]:
    """Build documents with edge-case texts, three identical rows, an ID with two texts, and null and extreme IDs."""
    duplicate_id_rows = [(first_id - 1, "the same row, again and again")] * 3 + [
        (first_id - 1, "another text under that id")
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *duplicate_id_rows,
        (None, "no id at all"),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(spark, rows, n_partitions: int = 3):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(
            n_partitions
        )
    )


def find_connected_components(n_nodes: int, edges) -> list[int]:
    """Return the smallest node index in each node's connected component, using naive relabelling."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_component_min_ids(ids, labels) -> list[int | None]:
    return [
        min(
            (
                i
                for i, node_label in zip(ids, labels)
                if node_label == label and i is not None
            ),
            default=None,
        )
        for label in labels
    ]
