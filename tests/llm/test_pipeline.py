"""Tests that each corpus pipeline stage removes only the data it targets."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(1, 20)


def make_document_row(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, len(text) if text else None


CLEAN_ROWS = [
    *(make_document_row(doc_id, generate_text(doc_id, 80)) for doc_id in range(10, 30)),
    make_document_row(30, generate_text(30, 60_000)),
    make_document_row(None, generate_text(31, 80), None, None),
]


@pytest.fixture
def apply(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [BENCHMARK_TEXT])
    return lambda stage, rows: stage(
        spark,
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)),
        data_dir,
    )


def test_drops_texts_without_known_language(apply):
    unknown_rows = [
        make_document_row(1, None),
        make_document_row(2, ""),
        make_document_row(3, "12 34"),
        make_document_row(4, "αβγ δεζ ηθι", None),
    ]
    assert_rows_equal(
        apply(pipeline.keep_known_languages, CLEAN_ROWS * 2 + unknown_rows),
        CLEAN_ROWS * 2,
    )
    assert_rows_equal(
        apply(
            pipeline.keep_known_languages,
            [CLEAN_ROWS[-1], make_document_row(1, "1", None)],
        ),
        CLEAN_ROWS[-1:],
    )


def test_drops_gibberish_in_known_script(apply):
    gibberish_row = make_document_row(5, generate_text(5, 80, "qrstuvwxyz"), None)
    assert_rows_equal(
        apply(pipeline.keep_known_languages, [*CLEAN_ROWS, gibberish_row]), CLEAN_ROWS
    )


def test_drops_low_quality_rows(apply):
    low_quality_rows = [
        make_document_row(10, "too short"),
        make_document_row(None, None, None, None),
        make_document_row(2, "again and " * 50),
    ]
    symbol_row = make_document_row(3, generate_text(3, 50, "#$%&<>ab"))
    assert_rows_equal(
        apply(
            pipeline.keep_good_quality, [*CLEAN_ROWS * 2, *low_quality_rows, symbol_row]
        ),
        CLEAN_ROWS * 2,
    )


def test_deduplication_keeps_one_row_per_cluster(apply):
    duplicate_rows = [
        CLEAN_ROWS[0],
        CLEAN_ROWS[0],
        make_document_row(40, CLEAN_ROWS[1][1].upper()),
        make_document_row(41, CLEAN_ROWS[2][1] + " more"),
    ]
    blank_rows = [
        make_document_row(doc_id, text)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    assert_rows_equal(
        apply(
            pipeline.keep_one_of_each_group, CLEAN_ROWS + duplicate_rows + blank_rows
        ),
        CLEAN_ROWS + blank_rows,
    )


def test_removes_benchmark_passages(apply):
    prefix = generate_text(2, 50)
    rows = [
        *CLEAN_ROWS * 2,
        make_document_row(1, None),
        make_document_row(2, f"{prefix} {BENCHMARK_TEXT}."),
        make_document_row(3, BENCHMARK_TEXT),
    ]
    cleaned_df = apply(pipeline.remove_benchmark_passages, rows)
    assert_rows_equal(cleaned_df, [*rows[:-2], make_document_row(2, f"{prefix} .")])


def test_packs_every_row(apply):
    rows = [
        *CLEAN_ROWS,
        CLEAN_ROWS[0],
        make_document_row(1, None),
        make_document_row(2, ""),
    ]
    packed_df = apply(pipeline.pack_sequences, rows)
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"), [row[:1] for row in rows]
    )


@pytest.mark.parametrize("stage", dict(pipeline.STAGES))
def test_stage_handles_empty_input(apply, stage):
    assert apply(dict(pipeline.STAGES)[stage], []).isEmpty()


def test_end_to_end_keeps_most_documents_and_removes_duplicates(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample_dir)}
    output_texts = [
        texts[row.doc_id]
        for row in pipeline.run(spark, sample_dir).collect()
        if not row.piece
    ]
    assert (
        0.7 * len(texts)
        < len(output_texts)
        == len(set(output_texts))
        < len(set(texts.values()))
    )
