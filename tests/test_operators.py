"""Test the relational operators against brute-force results on data with many ties and nulls."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import asc_nulls_last

from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.numbering import with_row_numbers
from tallyhouse.operators.ranking import get_top_n_rows, filter_top_ranks
from tallyhouse.operators.spread import repeat_rows
from tallyhouse.operators.subtotals import compute_subtotals
from tallyhouse.operators.versions import (
    deduplicate_by_key,
    with_next_version_date,
    with_value_as_of,
)
from tests.support import assert_rows_equal, create_df, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_random_rows(count, *upper_bounds, seed=0):
    """Generate rows in which each column is null or a random integer below its upper bound."""
    rng = Random(seed)
    return [
        tuple(rng.choice([None, *range(bound)]) for bound in upper_bounds)
        for _ in range(count)
    ]


def nulls_last(row):
    return [(value is None, value) for value in row]


def group_rows_by_key(rows, key=lambda row: row[0]):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_non_null_values(rows, column_index):
    return [row[column_index] for row in rows if row[column_index] is not None]


def total(rows, column_index):
    return (
        sum(get_non_null_values(rows, column_index))
        if get_non_null_values(rows, column_index)
        else None
    )


@pytest.mark.parametrize(
    "rows", [generate_random_rows(500, 30, 3), [(1, 1)] * 200, [(None, None)], []]
)
def test_row_numbers_are_consecutive_and_ordered(spark, rows):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_numbers(
            create_df(spark, "a long, b long", rows), "n", ["a", "b"]
        )
    assert_rows_equal(
        numbered_df,
        [(n, *row) for n, row in enumerate(sorted(rows, key=nulls_last), 1)],
    )


def test_deduplication_keeps_entire_first_row_per_key(spark):
    rows = generate_random_rows(200, 10, 3, 3)
    order_by = [asc_nulls_last("a"), asc_nulls_last("b")]
    deduplicated_df = deduplicate_by_key(
        create_df(spark, "key long, a long, b long", rows), "key", order_by
    )
    assert_rows_equal(
        deduplicated_df,
        [min(group, key=nulls_last) for group in group_rows_by_key(rows).values()],
    )


def test_adds_next_version_date_per_key(spark):
    rows = generate_random_rows(600, 4, 5, 40)
    order_by = [asc_nulls_last("day"), asc_nulls_last("id")]
    versions_df = create_df(spark, "key long, day long, id long", rows)
    expected = []
    for group in group_rows_by_key(sorted(rows, key=nulls_last)).values():
        next_days = [day for _, day, _ in group[1:]] + [None]
        expected += [(*row, day) for row, day in zip(group, next_days, strict=True)]
    assert_rows_equal(
        with_next_version_date(versions_df, "key", "day", order_by, "next_day"),
        expected,
    )


def test_as_of_join_uses_latest_change_on_or_before_event_date(spark):
    changes = [(1, 10, 100), (1, 20, 200), (2, None, 7), (None, 1, 8)]
    expected = [(1, 9, None), (1, 10, 100), (1, 19, 100), (1, 25, 200), (2, 5, None)]
    expected.append((None, 5, None))
    events_df = create_df(spark, "key long, day long", [row[:2] for row in expected])
    changes_df = create_df(spark, "key long, day long, cost long", changes)
    assert_rows_equal(
        with_value_as_of(events_df, changes_df, "key", "day", "cost"), expected
    )


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("lowest", [False, True])
def test_top_ranks_keep_all_ties(spark, lowest, dense):
    scores = [None, None, 9, 8, 8, 8, 7, 5, 4, 3, 2, 2, -1, -1, -1]

    def compute_rank(score):
        sorted_scores = scores[::-1] if lowest else scores
        preceding_scores = sorted_scores[: sorted_scores.index(score)]
        return 1 + len(set(preceding_scores) if dense else preceding_scores)

    df = create_df(spark, "id long, score long", enumerate(scores))
    expected = [
        (i, score, compute_rank(score))
        for i, score in enumerate(scores)
        if compute_rank(score) <= 4
    ]
    assert_rows_equal(filter_top_ranks(df, "score", 4, "rank", lowest, dense), expected)


def test_top_n_ranks_null_scores_highest_and_null_keys_last(spark):
    df = create_df(
        spark, "id long, score long", [(None, 5), (2, 5), (1, 5), (3, None), (4, 1)]
    )
    assert_rows_equal(get_top_n_rows(df, "score", "id", 3), [(3, None), (1, 5), (2, 5)])
    assert_rows_equal(
        get_top_n_rows(df, "score", "id", 2, lowest=True), [(4, 1), (1, 5)]
    )


def test_repeat_rows_handles_block_boundaries(spark):
    counts = [None, 1, 9_999, 10_000, 10_001, 25_000]
    df = create_df(spark, "id long, copies long", [(count, count) for count in counts])
    assert_rows_equal(
        repeat_rows(df, "copies").groupBy("id").count(), [(n, n or 1) for n in counts]
    )


def test_subtotals_distinguish_null_values_from_totals(spark):
    rows = generate_random_rows(120, 2, 3, 5, 25)
    subtotals_df = compute_subtotals(
        create_df(spark, "a long, b long, x long, who long", rows),
        {"0": "a", "1": "b"},
        {"x_total": "x"},
        {"people": "who"},
    )
    expected = []
    for grouping_set in (c for size in range(3) for c in combinations(range(2), size)):
        label = ",".join(map(str, grouping_set)) or "all"
        masked_rows = [
            (*(row[i] if i in grouping_set else None for i in range(2)), *row[2:])
            for row in rows
        ]
        for group_key, group in group_rows_by_key(
            masked_rows, lambda row: row[:2]
        ).items():
            expected.append(
                (
                    label,
                    *group_key,
                    total(group, 2),
                    len({*get_non_null_values(group, 3)}),
                )
            )
    assert_rows_equal(subtotals_df, expected)


def make_shuffled_chain(length):
    nodes = Random(2).sample(range(-50, 1000), length)
    return list(zip(nodes, nodes[1:], strict=False))


@pytest.mark.parametrize(
    "edges",
    [
        make_shuffled_chain(100),
        [(500, leaf) for leaf in range(300)],
        [edge for edge in generate_random_rows(90, 120, 120) if None not in edge],
        [(1, 1)],
    ],
    ids=["chain", "star", "random", "loop"],
)
def test_connected_components_are_labeled_by_smallest_node(spark, edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        find_connected_components(create_df(spark, "a long, b long", edges), "a", "b"),
        expected,
    )
