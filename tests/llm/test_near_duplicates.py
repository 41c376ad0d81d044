"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.definitions import DUPLICATE_GROUPS
from tallyhouse.llm.forest import LEAF_SIZE, find_candidate_pairs
from tallyhouse.llm.minhash import (
    PATH_BYTES,
    ROOT_DEPTH,
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from tallyhouse.llm.near_duplicates import near_duplicate_groups, join_shingle_sets
from tallyhouse.llm.queries import duplicate_groups
from tests.llm.corpus import (
    LONG_TEXT,
    run_duckdb_query,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, create_df, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", f"new{rng.random()}"])
    return " ".join(words)


def brute_force_clusters(rows, similarity):
    def compute_shingles(words, width=similarity.shingle_words):
        starts = range(max(len(words) - width, 0) + 1)
        return {tuple(words[start : start + width]) for start in starts} - {()}

    shingle_sets = [
        (doc_id, compute_shingles(split_words(text))) for doc_id, text in rows
    ]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [s for s in shingle_sets if s[0] is not None], 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left_set) + len(right_set) - overlap
        ):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize(
    ("similarity", "limits"),
    [
        (SimilarityConfig(3, 85), NO_COALESCE_CONF),
        (SimilarityConfig(), NO_BROADCAST_CONF),
    ],
)
def test_matches_brute_force_on_large_clusters_chains_and_edge_cases(
    spark, similarity, limits
):
    rng = Random(3)
    # This cluster's source text is not in the corpus, so many pairs barely meet the threshold.
    texts = [
        apply_random_edits(generate_text(1, 150), rng, rng.randint(1, 6))
        for _ in range(250)
    ]
    texts += [
        f"{generate_text(2, 80)} {generate_text(100 + n, rng.randint(1, 40))}"
        for n in range(100)
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 7)
    ]
    texts += [generate_text(4, 30)] * 40 + [
        "A b",
        "a\tB",
        "b a",
        LONG_TEXT + " end",
        None,
        "",
    ]
    rng.shuffle(texts)
    rows = [
        *make_edge_case_rows(*texts),
        (901, generate_text(5, 30)),
        (901, generate_text(4, 30)),
        (902, generate_text(5, 31)),
    ]
    with settings(spark, limits):
        clusters_df = near_duplicate_groups(
            create_documents_df(spark, rows), similarity
        )
        assert_rows_equal(clusters_df, brute_force_clusters(rows, similarity))


def test_lsh_forest_emits_all_pairs_in_small_buckets_across_partitions_and_batches(
    spark,
):
    similarity = SimilarityConfig(3, 85)
    sizes = [1, 2, 3, LEAF_SIZE, LEAF_SIZE + 1, 40] * 3
    groups = [group for group, size in enumerate(sizes) for _ in range(size)]
    shingle_sets = compute_shingle_sets(
        pa.array([generate_text(group, 50) for group in groups]), 3
    )
    rows = [
        (n, 48, signature)
        for n, signature in enumerate(
            compute_signatures(*shingle_sets, similarity.trees).to_pylist()
        )
    ]
    signatures_df = create_df(spark, "id long, size long, signature binary", rows)
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        candidates = set(
            map(tuple, find_candidate_pairs(signatures_df, similarity).collect())
        )
    overflow_ids = {n for n, group in enumerate(groups) if sizes[group] > LEAF_SIZE}
    duplicate_pairs = {
        (b, a) for a, b in combinations(range(len(groups)), 2) if groups[a] == groups[b]
    }
    pairs = {pair for pair in candidates if pair[1] is not None}
    assert {n for n, partner in candidates if partner is None} == overflow_ids
    assert (
        {pair for pair in duplicate_pairs if pair[0] not in overflow_ids}
        <= pairs
        <= duplicate_pairs
    )
    assert len(pairs) < LEAF_SIZE * len(groups)


def test_skewed_join_key_is_spread_across_partitions_without_aqe(spark):
    shingles_df = spark.range(20_001).selectExpr("id", "array(id) AS shingles")
    pairs_df = spark.range(1, 20_001).selectExpr("id", "0L AS partner")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_shingle_sets(pairs_df.union(pairs_df), shingles_df).filter(
            "own[0] = id AND other[0] = 0"
        )
        counts_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 10_000


def test_prefix_collision_rate_matches_theory():
    # Each pair shares 170 of 200 words.
    pair_words = [[f"{n}x{word}" for word in range(200)] for n in range(1500)]
    texts = [
        " ".join(part) for words in pair_words for part in (words[:185], words[15:])
    ]
    signatures = compute_signatures(
        *compute_shingle_sets(pa.array(texts), 1), trees=16
    ).to_pylist()
    paths = np.array([list(signature[: 16 * PATH_BYTES]) for signature in signatures])
    paths = paths.reshape(-1, 2, 16, PATH_BYTES)
    collisions = (
        (paths[:, 0] == paths[:, 1])[:, :, : 1 + 2 * ROOT_DEPTH].all(axis=2).sum(axis=1)
    )
    probability = 0.85**ROOT_DEPTH
    assert collisions.mean() == pytest.approx(16 * probability, rel=0.03)
    assert collisions.var() == pytest.approx(
        16 * probability * (1 - probability), rel=0.15
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        duplicate_groups(spark, sample_dir),
        run_duckdb_query(DUPLICATE_GROUPS, sample_dir),
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
