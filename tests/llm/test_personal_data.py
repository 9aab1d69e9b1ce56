"""Tests for PII patterns, the CRF tagger and redaction. All names, addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from riskloom.llm import crf, pii
from riskloom.llm.pii_examples import generate_synthetic_examples
from riskloom.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from riskloom.operators.frames import create_local_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text


def detect_entities(spark, texts, tagger=None):
    rows = collect_sorted_rows(
        pii.find_personal_data(make_documents_df(spark, enumerate(texts)), tagger)
    )
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, (_, spans) in zip(texts, rows)
    ]


class TestPatterns:
    def test_optimized_search_matches_reference_regexes(self):
        rng = random.Random(8)
        for _ in range(20_000):
            text = "".join(
                rng.choices(
                    [
                        "a",
                        "1",
                        "25",
                        "256",
                        "00",
                        ".",
                        ".",
                        ".1",
                        "@",
                        "-",
                        "_",
                        " ",
                        "é",
                    ],
                    k=14,
                )
            )
            emails = re.finditer(
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text
            )
            ips = [
                ip
                for ip in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
                if max(map(int, ip[0].split("."))) < 256
            ]
            expected = [
                *(("email", *match.span()) for match in emails),
                *(("ip", *match.span()) for match in ips),
            ]
            assert [
                span for span in find_pattern_spans(text) if span[0] != "card"
            ] == expected

    @pytest.mark.parametrize(
        ("text", "spans"),
        [
            ("😀 4111 1111-1111 1111.", [("card", 2, 21)]),
            ("4111111111111112", []),
            ("4111111111111111 0000", []),
            ("+1 (974) 555-0100.", [("phone", 0, 17)]),
            ("+1 555 010", []),
            ("+4222222222222", [("card", 1, 14), ("phone", 0, 14)]),
            ("9" * 200_000 + ".1.1.1 " + "a" * 200_000 + " @", []),
        ],
        ids=range(7),
    )
    def test_match_failing_validation_is_not_retried(self, text, spans):
        assert find_pattern_spans(text) == spans


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(9)
    model = crf.LinearChainCRF(
        rng.normal(size=(len(crf.WINDOW), 6, 3)), 3 * rng.normal(size=(3, 3))
    )
    features = rng.integers(6, size=(5, 2))
    bounds = np.cumsum([0, 3, 1, 6, 4, 4, 2])
    types = rng.integers(1, 5, size=bounds[-1])

    def score_path(sequence, path):
        padded = [0, 0, *sequence, 0, 0]
        emission_score = sum(
            model.weights[w, features[padded[i + w]], label].sum()
            for i, label in enumerate(path)
            for w in range(5)
        )
        return emission_score + sum(
            model.transitions[pair] for pair in zip((0, *path), path)
        )

    path_scores = [
        {path: score_path(seq, path) for path in product(range(3), repeat=len(seq))}
        for seq in np.split(types, bounds[1:-1])
    ]
    assert model.decode(features, types, bounds).tolist() == [
        label for scores in path_scores for label in max(scores, key=scores.get)
    ]
    log_partition, marginals, transitions = crf.forward_backward(
        model, features, types, bounds
    )
    log_normalizers = [
        np.logaddexp.reduce(list(scores.values())) for scores in path_scores
    ]
    assert log_partition == pytest.approx(
        sum(log_normalizers)
    ) and transitions.sum() == pytest.approx(len(types))
    assert marginals[1, 2] == pytest.approx(
        sum(
            np.exp(score - log_normalizers[0])
            for path, score in path_scores[0].items()
            if path[1] == 2
        )
    )


class TestTagger:
    def test_detects_entities_missed_by_patterns(self, spark):
        texts = [
            "😀 Please ask Dr. Okafor about it,\nor call (415) 555-0134 today, or +1 (974) 555-0100 tomorrow.",
            "Hello, my name is Priya Raman and I live at 221 Example Street, far away.",
            "Her SSN is 900-45-6789. Write to priya [at] example [dot] com or to p@example.com",
        ]
        assert detect_entities(spark, texts) == [
            [
                ("phone", "+1 (974) 555-0100"),
                ("name", "Okafor"),
                ("telephone", "(415) 555-0134"),
            ],
            [("address", "221 Example Street"), ("name", "Priya Raman")],
            [
                ("email", "p@example.com"),
                ("mailbox", "priya [at] example [dot] com"),
                ("ssn", "900-45-6789"),
            ],
        ]

    def test_accurate_on_held_out_examples_with_no_false_positives_in_prose(
        self, spark
    ):
        examples = generate_synthetic_examples(600, seed=99)
        *detected, prose_entities = detect_entities(
            spark,
            [*(text for text, _ in examples), generate_text(random.Random(1), 20_000)],
        )
        predicted = [
            [span for span in spans if span[0] not in PATTERN_KINDS]
            for spans in detected
        ]
        expected = [
            [(kind, text[start:end]) for kind, start, end in spans]
            for text, spans in examples
        ]
        assert (
            np.mean(
                [
                    prediction == target
                    for prediction, target in zip(predicted, expected)
                ]
            )
            > 0.95
            and not prose_entities
        )

    def test_learns_new_entity_kind_from_dataframe(self, spark):
        rng = random.Random(10)
        rows = [
            (
                f"{prefix} XK-{rng.randint(1000, 9999)} {generate_text(rng, 3)}",
                len(prefix) + 1,
            )
            for prefix in (generate_text(rng, 4) for _ in range(60))
        ]
        labelled_rows = [
            (text, [("badge", start, start + 7)]) for text, start in rows
        ] + [(None, None), (generate_text(rng, 40), [])]
        tagger = pii.train_tagger(
            create_local_df(
                spark, labelled_rows, f"text string, spans {pii.SPANS_SCHEMA}"
            )
        )
        assert detect_entities(spark, ["worn by XK-2024 at work"], tagger) == [
            [("badge", "XK-2024")]
        ]


def test_redaction_changes_only_pii_spans(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "é a@example.com, +4222222222222 and Mr. Vantongeren."),
            *make_edge_case_documents(),
        ],
    )
    redacted_df = pii.redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(1, "é [EMAIL], [PHONE] and Mr. [NAME]."), *make_edge_case_documents()]
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "others") == sort_rows(
        (*row, "others") for row in expected
    )
    assert collect_sorted_rows(pii.find_personal_data(redacted_df)) == sort_rows(
        (doc_id, []) for doc_id, _ in expected
    )
    assert pii.redact_personal_data(docs_df.select("text").limit(0)).isEmpty()
