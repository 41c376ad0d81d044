"""Tests that benchmark overlaps match a brute-force search and are fully removed."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.automaton import SuffixAutomaton
from tallyhouse.llm.decontamination import (
    find_overlaps,
    index_benchmark,
    remove_overlaps,
)
from tallyhouse.llm.definitions import BENCHMARK_OVERLAPS
from tallyhouse.llm.queries import benchmark_overlaps
from tests.llm.corpus import (
    LONG_TEXT,
    SHORT_ODD_TEXTS,
    run_duckdb_query,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
)
from tests.support import settings as session_settings

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)
BENCHMARK_TEXT = generate_text(1, 24)


def build_benchmark_index(spark, rows, **options):
    return index_benchmark(
        create_df(spark, "item_id long, text string", rows), **options
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(SEQUENCES, max_size=5),
    st.integers(1, 5),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_automaton_finds_all_matching_ngrams(items, ngram_size, tokens):
    sizes = [min(ngram_size, len(item)) for item in items]
    automaton = SuffixAutomaton(items, sizes)
    matches = {
        (end, i)
        for end, hit in automaton.matches(tokens)
        for i in automaton.items_of[hit]
    }
    assert matches == {
        (end, item_index)
        for item_index, (item, size) in enumerate(zip(items, sizes))
        for start in range(len(item) - size + 1)
        for end in range(size, len(tokens) + 1)
        if size and item[start : start + size] == tokens[end - size : end]
    }


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    words = BENCHMARK_TEXT.split()
    items = [
        BENCHMARK_TEXT,
        None,
        "",
        "?!",
        "one",
        "Twice, over",
        "漢字 🙂",
        *[" ".join(words[8:20])] * 5,
    ]
    texts = [
        BENCHMARK_TEXT.upper(),
        "_".join(words[3:13]),
        " ".join(words[:9]),
        " ".join(words[9:18]),
    ]
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, [*texts, *SHORT_ODD_TEXTS], items),
    ):
        expected = run_duckdb_query(BENCHMARK_OVERLAPS, data_dir)
        assert any(row[-1] for row in expected)
        assert_rows_equal(benchmark_overlaps(spark, data_dir), expected)


def test_finds_overlap_at_end_of_long_text(spark):
    docs_df = create_documents_df(spark, [(1, f"{LONG_TEXT} {BENCHMARK_TEXT}")])
    overlaps_df = find_overlaps(
        docs_df, build_benchmark_index(spark, [(7, BENCHMARK_TEXT)])
    )
    assert_rows_equal(overlaps_df.drop("spans"), [(1, 200_024, 24, ["7"])])


def test_multi_block_index_matches_single_block_without_shuffling_texts(spark, capsys):
    words = generate_text(2, 60).split()
    items = [
        (start % 20, " ".join(words[start : start + 12])) for start in range(0, 48, 4)
    ]
    docs_df = create_documents_df(
        spark, make_edge_case_rows("é " + " ".join(words), " ".join(words[5:30]))
    )
    single_block_index, multi_block_index = (
        build_benchmark_index(spark, items, block_bytes=size) for size in (10_000, 300)
    )
    assert len(single_block_index.blocks) == 1 < len(multi_block_index.blocks)
    expected = collect_sorted_rows(find_overlaps(docs_df, single_block_index))
    overlaps_df = find_overlaps(docs_df, multi_block_index)
    assert_rows_equal(overlaps_df, expected)
    overlaps_df.explain()
    assert "hashpartitioning(key" not in capsys.readouterr().out
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(find_overlaps(docs_df, multi_block_index), expected)


def test_coverage_threshold_allows_partial_match_of_short_item(spark):
    docs_df = create_documents_df(spark, [(1, "x b c d e y"), (2, "a b c x e")])
    overlaps_df = find_overlaps(
        docs_df, build_benchmark_index(spark, [(None, "a b c d e")], coverage=0.8)
    )
    assert_rows_equal(overlaps_df, [(1, 6, 4, [""], [(1, 5, 2, 9)]), (2, 5, 0, [], [])])


def test_removes_overlaps_until_none_remain(spark):
    words = BENCHMARK_TEXT.split()
    context = "é🙂 " + generate_text(3, 40)
    nested_text = (
        f"{context} {' '.join(words[:6])} ({BENCHMARK_TEXT}) {' '.join(words[6:12])}."
    )
    rows = make_edge_case_rows(
        f"{context} «» {BENCHMARK_TEXT}! {context}",
        nested_text,
        f"Mostly: {BENCHMARK_TEXT}",
    )
    cleaned_df = remove_overlaps(
        create_documents_df(spark, [*rows, rows[0]]),
        build_benchmark_index(spark, [(1, BENCHMARK_TEXT)]),
    )
    cleaned_row = (0, f"{context} «» ! {context}")
    assert_rows_equal(
        cleaned_df, [cleaned_row, cleaned_row, (1, f"{context} ."), *rows[3:]]
    )


def test_handles_empty_inputs(spark):
    empty_index = build_benchmark_index(spark, [])
    assert_rows_equal(
        find_overlaps(create_documents_df(spark, [(1, "a b")]), empty_index),
        [(1, 2, 0, [], [])],
    )
    assert remove_overlaps(create_documents_df(spark, []), empty_index).isEmpty()
