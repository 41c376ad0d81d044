"""Tests for language identification: Viterbi decoding, spans, scripts and held-out accuracy."""

from __future__ import annotations

import zlib
from string import ascii_lowercase

import numpy as np
import pytest

from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.queries import document_languages
from tallyhouse.llm.viterbi import decode_labels
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

# The alphabet of each synthetic language.
ALPHABETS = {"aa": "abcdeilo", "cy": "абвгдеил", "zz": "ilostuvz"}
EXAMPLES_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 400, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 4)
    ]
    edge_case_rows = [(None, None, "aa"), (20, "αβγ δεζ", None), rows[0]]
    return train_language_model(
        with_conflicting_columns(
            create_df(spark, EXAMPLES_SCHEMA, rows + edge_case_rows)
        )
    )


@pytest.mark.parametrize(
    ("length", "spread"), [(1, 9), (127, 9), (129, 9), (2000, 9), (2000, 2)]
)
def test_decoded_path_score_matches_reference_viterbi(length, spread):
    rng = np.random.default_rng(length)
    emission_scores = rng.integers(0, spread, (length, 3)).astype(np.int32)
    penalties = np.where(rng.random(length) < 0.002, 0, 20).astype(np.int32)
    path_scores = np.zeros(3)
    for emission, penalty in zip(emission_scores, penalties):
        path_scores = np.maximum(path_scores, path_scores.max() - penalty) + emission
    labels = decode_labels(emission_scores, penalties)
    total_penalty = penalties[1:][np.diff(labels) != 0].sum()
    assert (
        emission_scores[np.arange(length), labels].sum() - total_penalty
        == path_scores.max()
    )


def test_spans_split_on_quotations_and_scripts_but_not_loanwords(spark, model):
    main_text = generate_text(50, 60, ALPHABETS["aa"])
    quotation = generate_text(51, 20, "stuvz")
    texts = [
        f"🙂 {main_text}: {quotation}!",
        f"{main_text} zuzutu {main_text}",
        f"{main_text} где {main_text}",
        "αβγ δεζ",
    ]
    predictions = (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    spans = [
        [(texts[row.doc_id][s.start : s.end], s.lang) for s in row.spans]
        for row in predictions
    ]
    assert spans[0] == [(main_text, "aa"), (quotation, "zz")]
    assert spans[1] == [(texts[1], "aa")]
    assert spans[2] == [(main_text, "aa"), ("где", "cy"), (main_text, "aa")]
    assert predictions[0].lang_pred == "aa" and 0.7 < predictions[0].score < 0.8
    assert predictions[3].lang_pred in ALPHABETS and predictions[3].score == 0


def test_surprisal_is_high_for_gibberish_but_not_mixed_languages(spark, model):
    known_texts = [generate_text(60, 200, alphabet) for alphabet in ALPHABETS.values()]
    texts = [
        *known_texts,
        " ".join(known_texts),
        generate_text(61, 200, ascii_lowercase),
    ]
    predictions = (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    *known_surprisals, gibberish_surprisal = (row.surprise for row in predictions)
    assert (
        known_surprisals == pytest.approx([0] * len(known_surprisals), abs=1)
        and gibberish_surprisal > 4
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = make_edge_case_rows("́ 1", "12.")
    predictions = identify_languages(
        create_documents_df(spark, rows), model, keep=["text"]
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1


def test_handles_empty_inputs(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
    untrained_model = train_language_model(create_df(spark, EXAMPLES_SCHEMA, []))
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "abc")]), untrained_model
    )
    assert_rows_equal(predictions_df, [(1, "und", 0.0, [], 0.0)])


def test_classifies_held_out_documents_accurately(spark, larger_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows(larger_dir)}
    predictions = document_languages(spark, larger_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
