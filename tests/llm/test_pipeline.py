"""End-to-end pipeline and query digest tests on a corpus with injected synthetic documents."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm import queries
from riskloom.sources import files
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_edge_case_documents, with_conflicting_columns
from tests.llm.test_tokens import reference_token_ids

CLEAN, JUNK, COPY, NEAR_COPY, LEAK, PRIVATE = range(5000, 5006)


@pytest.fixture(scope="module")
def planted(data_root, tmp_path_factory):
    """Return the table directory and the injected texts keyed by document ID.

    Reversing the word order of high-quality documents gives new text that still passes the quality filter.
    """
    source_dir = data_root / "sf0.001"
    data_dir = tmp_path_factory.mktemp("corpus")
    docs, labels, benchmark = (
        pq.read_table(source_dir / f"{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_ids = {row["doc_id"] for row in labels.to_pylist() if row["quality"]}
    candidates = (
        row["text"]
        for row in docs.to_pylist()
        if row["doc_id"] in high_quality_ids and 1500 < row["n_chars"] < 4000
    )
    first, second, third, *_ = (
        " ".join(text.split(" ")[::-1])
        for text in candidates
        if not any(map(str.isdigit, text))
    )
    texts = {
        CLEAN: first,
        JUNK: "!! ".join(second.upper().split()),
        COPY: first,
        NEAR_COPY: f"Preface. {first}",
        LEAK: f"{second} {benchmark['text'][0]}",
        PRIVATE: f"é someone@example.com {third}",
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in (*texts.items(), *make_edge_case_documents())
    ]
    pq.write_table(
        pa.concat_tables([docs, pa.Table.from_pylist(rows, docs.schema)]),
        data_dir / "documents.parquet",
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir), texts


def compute_token_checksum(tokenizer_name, text):
    return zlib.crc32(np.array([*reference_token_ids(tokenizer_name, text), 0], "<u4"))


def test_each_stage_handles_its_injected_case_and_run_chains_stages(spark, planted):
    data_dir, texts = planted
    docs_df, expected_ids = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    ), set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{JUNK}, {COPY, NEAR_COPY}, {LEAK}, set()]
    ):
        output_df, expected_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            expected_ids - dropped_ids,
        )
        assert output_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in output_df.collect()} & set(texts) == expected_ids
        docs_df = output_df
    redacted = texts[PRIVATE].replace("someone@example.com", "[EMAIL]")
    assert collect_sorted_rows(
        docs_df.filter(f"doc_id = {PRIVATE}"), "text", "n_chars"
    ) == [(redacted, len(redacted))]

    pieces = corpus_pipeline.run(spark, data_dir).collect()
    packed_doc_counts = Counter(piece.doc_id for piece in pieces if piece.piece == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in docs_df.collect())
    checksums = {
        piece.doc_id: piece.ids_crc32 for piece in pieces if piece.doc_id in texts
    }
    assert checksums == {
        doc_id: compute_token_checksum(queries.WORD_TOKENIZER, text)
        for doc_id, text in {CLEAN: texts[CLEAN], PRIVATE: redacted}.items()
    }


def test_intermediate_tables_are_deleted_after_next_stage_and_input_is_preserved(
    spark, planted, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def recording_stage(spark, docs_df, data_dir):
        input_paths.append(docs_df.inputFiles()[0])
        exists_by_stage.append([files.exists(spark, path) for path in input_paths])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", recording_stage)] * 4)
    assert (
        corpus_pipeline.run(spark, planted[0]).count()
        == read_table(spark, planted[0], "documents").count()
    )
    assert exists_by_stage == [
        [True],
        [True, True],
        [True, False, True],
        [True, False, False, True],
    ]
    assert not files.exists(spark, input_paths[-1])


def test_all_stages_handle_empty_input(spark, planted):
    empty_df = materialize(read_table(spark, planted[0], "documents").limit(0))
    assert all(
        stage(spark, empty_df, planted[0]).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_query_digests_for_single_document(spark, planted):
    data_dir, text = planted[0], planted[1][PRIVATE]

    def get_result_row(query):
        return query(spark, data_dir).filter(f"doc_id = {PRIVATE}").first()[1:]

    assert get_result_row(queries.personal_data) == (
        1,
        0,
        0,
        0,
        hashlib.sha256(b"email:2:21").hexdigest(),
        "email:2:21",
    )
    assert get_result_row(queries.token_file_index)[2] == compute_token_checksum(
        queries.BYTE_TOKENIZER, text
    )
    assert get_result_row(queries.token_counts) == (
        len(text.encode()),
        len(reference_token_ids(queries.WORD_TOKENIZER, text)),
        False,
    )
