"""Tests for language model scoring: exact counts, normalization and held-out likelihood."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.maxent import NUM_OUTPUTS, Weights
from tallyhouse.llm.queries import document_likelihoods
from tallyhouse.llm.scoring import FEATURES, score_texts, train_text_model
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal


def tokenize(text):
    return [*split_words(text), None]


@pytest.mark.parametrize("broadcast_words", [2**20, 5])
def test_base_scores_are_exact_regardless_of_broadcast_vocabulary_size(
    spark, broadcast_words
):
    train_rows = make_edge_case_rows(
        generate_text(1, 500, "abc"), generate_text(2, 300, "abC")
    )
    rows = [*train_rows, (50, generate_text(3, 200, "abcd"))]
    model = train_text_model(
        create_documents_df(spark, train_rows), broadcast_words=broadcast_words
    )
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(model.frequent) <= broadcast_words

    def make_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        probabilities = (
            (count + 1) / (counts.total() + len(counts) + 1) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(map(math.log10, probabilities)),
            True,
        )

    scored_df = score_texts(create_documents_df(spark, rows), model)
    score_in_range = "score BETWEEN -10 * n_tokens AND 0"
    assert_rows_equal(
        scored_df.selectExpr("* EXCEPT (score)", score_in_range),
        [make_expected_row(*row) for row in rows],
    )


def test_trained_model_is_normalized_and_uses_skip_grams():
    rng = np.random.default_rng(0)
    weights = Weights.untrained(
        rng.integers(1, 50, NUM_OUTPUTS).astype(float), FEATURES, bits=15
    )
    # In each sequence, the third output repeats the first and the second is random noise.
    outputs = rng.integers(0, NUM_OUTPUTS, (40_000, 3))
    outputs[:, 0] = outputs[:, 2] = rng.integers(0, 10, len(outputs)) * 100
    weights.learn(outputs.ravel(), np.arange(0, outputs.size + 1, 3))
    continuations = np.array([[300, 77, last] for last in range(NUM_OUTPUTS)])
    offsets = np.arange(0, continuations.size + 1, 3)
    probabilities = (
        10 ** weights.log10_probabilities(continuations.ravel(), offsets)[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)
    assert probabilities[300] > 0.5


def test_learns_word_order_across_tasks(spark):
    phrase = "one two three four five six "
    model = train_text_model(
        create_documents_df(spark, [(n, phrase * (20 + n)) for n in range(40)])
    )
    reversed_text = " ".join(reversed(phrase.split() * 5))
    scored_df = score_texts(
        create_documents_df(spark, [(0, phrase * 5), (1, reversed_text)]), model
    )
    forward_row, reversed_row = scored_df.sort("doc_id").collect()
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < forward_row.base_score < 2 * forward_row.score


def test_handles_empty_inputs(spark):
    model = train_text_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, []), model).isEmpty()
    row = score_texts(create_documents_df(spark, [(1, "a b")]), model).first()
    assert row == (1, 3, 0, 0.0, pytest.approx(3 * math.log10(1 / 512)))


def test_outperforms_unigram_baseline_on_held_out_documents(spark, larger_dir):
    scored_pdf = document_likelihoods(spark, larger_dir).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (
        scored_pdf.train_tokens == scored_pdf[~scored_pdf.held_out].n_tokens.sum()
    ).all()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.95
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.2
