"""Tests for document quality metrics and host-level filtering with a fitted Beta prior."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm.definitions import DOCUMENT_QUALITY
from tallyhouse.llm.quality import MEASURES, fit_beta_prior, judge_documents
from tallyhouse.llm.queries import document_quality, read_corpus_table
from tests.llm.corpus import (
    LONG_TEXT,
    SHORT_ODD_TEXTS,
    run_duckdb_query,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, create_df, settings


def run_quality_checks(spark, rows, **options):
    docs_df = create_df(spark, "doc_id long, text string, source string", rows)
    return judge_documents(with_conflicting_columns(docs_df), **options)


def test_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0, 0),
        "a a a a a": (5, 5, 0, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6, 0),
        "a b c d e f X a b c d e f Y A b c d e": (19, 19, 0, 0, 12, 0),
        "#é🙂\n \n#é🙂\n \n#é🙂\r\n<p>": (4, 12, 5, 1, 0, 0),
        "| a -- 7\n»\t-b 漢 🙂": (8, 10, 1, 0, 0, 4),
        "-" * 200_000 + "a": (1, 200_001, 0, 0, 0, 0),
        LONG_TEXT: (200_000, len(LONG_TEXT) - 199_999, 0, 0, 200_000, 0),
    }
    quality_df = run_quality_checks(
        spark, [(None, text, None) for text in expected], keep=["text"]
    )
    assert_rows_equal(
        quality_df.select("text", *MEASURES),
        [(text, *metrics) for text, metrics in expected.items()],
    )


def test_rejects_menu_but_keeps_prose_with_dashes_and_numbers(spark):
    menu = generate_text(1, 40).replace(" ", " | ")
    report = f"{generate_text(2, 10)} - 12 345 6.7 89 % - {generate_text(3, 10)}"
    quality_df = run_quality_checks(spark, [(1, menu, None), (2, report, None)])
    expected = [(1, ["not_prose"], False), (2, [], True)]
    assert_rows_equal(quality_df.select("doc_id", "broken_rules", "kept"), expected)


def test_filter_agrees_with_quality_labels(spark, larger_dir):
    labels_df = read_corpus_table(spark, larger_dir, "labels")
    labelled_df = document_quality(spark, larger_dir).join(labels_df, "doc_id")
    pass_rates_df = (
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.95


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    texts = [
        *SHORT_ODD_TEXTS,
        *(" ".join(generate_text(seed, seed, "ab")) for seed in range(30)),
    ]
    for data_dir in (sample_dir, write_corpus(tmp_path, texts, [""])):
        assert_rows_equal(
            document_quality(spark, data_dir),
            run_duckdb_query(DOCUMENT_QUALITY, data_dir),
        )


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_drops_valid_documents_from_spam_host_but_not_small_host(spark, limits):
    host_counts = {
        "spam": (10, 60),
        "unlucky": (1, 3),
        "huge": (3000, 200),
        None: (1, 60),
    }
    host_counts |= {f"usual{i}": (40, i) for i in range(8)}
    rows = [
        row
        for host, (num_valid, num_invalid) in host_counts.items()
        for row in [(1, generate_text(1, 30), host)] * num_valid
        + [(2, "buy now", host)] * num_invalid
    ]
    with settings(spark, limits):
        retained_counts_df = (
            run_quality_checks(spark, rows, keep=["source"])
            .filter("kept")
            .groupBy("source")
            .count()
        )
        assert_rows_equal(
            retained_counts_df,
            [
                (host, num_valid)
                for host, (num_valid, _) in host_counts.items()
                if host != "spam"
            ],
        )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(5)
    doc_counts = rng.integers(1, 80, 5000)
    failures = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    hosts_df = create_df(
        spark,
        "documents long, failures long",
        zip(doc_counts.tolist(), failures.tolist()),
    )
    assert fit_beta_prior(hosts_df) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(15, rel=0.15),
    )


def test_handles_empty_input(spark):
    assert run_quality_checks(spark, []).isEmpty()
