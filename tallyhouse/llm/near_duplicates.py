"""Cluster near-duplicate documents using MinHash and an LSH forest.

Documents with identical shingle sets are deduplicated first. The forest generates candidate pairs
from the rest, and every match is verified against the full shingle sets. The first pass checks one
or two candidates per document; the second checks all pairs that are not yet connected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm import crowds
from tallyhouse.llm.forest import find_candidate_pairs
from tallyhouse.llm.minhash import (
    SimilarityConfig,
    compute_fingerprints,
    compute_shingle_sets,
    compute_signatures,
)
from tallyhouse.llm.tasks import Batches, map_texts
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.lookup import lookup, lookup_by_keys
from tallyhouse.operators.sizing import shuffled, apply_join_strategy
from tallyhouse.operators.spread import find_hot_keys, salt_buckets_for_key
from tallyhouse.runtime import materialize

_EDGES_PER_TASK = 1_000_000


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest ID in the document's connected component, and `kept` is true if
    that is its own ID. Text is split on ASCII whitespace, with A-Z lowercased. Null texts and texts
    with no words never match. Rows with a null ID also never match and are kept. Rows with the same
    ID count as one document, which can match on any of their texts. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long").alias("id"), "text")
    shingle_size = similarity.shingle_words
    num_trees = similarity.trees

    def compute_signature_columns(texts: pa.Array) -> tuple:
        shingle_sets = compute_shingle_sets(texts, shingle_size)
        return (
            np.diff(shingle_sets[1]),
            compute_fingerprints(*shingle_sets),
            compute_signatures(*shingle_sets, num_trees),
        )

    schema = "size long, fingerprint string, signature binary"
    signatures = materialize(
        map_texts(docs, compute_signature_columns, schema, ["id"]), "signatures"
    )
    valid_signatures = signatures.dropna(subset=["id", "fingerprint"])
    distinct_signatures = materialize(
        valid_signatures.groupBy("fingerprint", "size", "signature").agg(
            F.min("id").alias("id"), expr("min(id) < max(id) AS copied")
        ),
        "distinct-sets",
    )
    canonical_ids = distinct_signatures.filter("copied").selectExpr(
        "fingerprint", "id AS partner"
    )
    duplicate_edges = (
        lookup(valid_signatures, "fingerprint", canonical_ids)
        .filter("partner < id")
        .select("id", "partner")
    )

    components = _cluster_near_duplicates(
        docs, distinct_signatures, duplicate_edges, similarity
    )
    return lookup(
        signatures.select("id", "size"), "id", components.toDF("id", "root")
    ).selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def join_shingle_sets(pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Join each distinct (`id`, `partner`) pair to its two shingle sets, as `own` and `other`.

    All near-duplicates of a text can have the same partner, which skews the join. Hot keys are
    salted by a hash of the pair, and their shingle sets are replicated to every salt bucket.
    """
    pairs = materialize(pairs.distinct(), "pairs")
    hot_keys = find_hot_keys(pairs, ["id", "partner"])
    for join_key, alias in (("id", "own"), ("partner", "other")):
        num_buckets = salt_buckets_for_key(
            join_key,
            {value: hot_key.slices for value, hot_key in hot_keys[join_key].items()},
        )
        replicated_sets = shingle_sets.selectExpr(
            f"id AS {join_key}", f"shingles AS {alias}"
        )
        replicated_sets = replicated_sets.withColumn(
            "slice", explode(sequence(lit(0), num_buckets - 1))
        )
        salted_pairs = pairs.withColumn(
            "slice", pmod(xxhash64("id", "partner"), num_buckets).cast("int")
        )
        pairs = salted_pairs.join(shuffled(replicated_sets), [join_key, "slice"])
    return pairs.select("id", "partner", "own", "other")


def _cluster_near_duplicates(
    docs: DataFrame,
    distinct_signatures: DataFrame,
    duplicate_edges: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the connected components of verified near-duplicate pairs and `duplicate_edges`."""
    candidates = materialize(
        find_candidate_pairs(distinct_signatures, similarity), "candidates"
    )
    pairs = candidates.filter("partner IS NOT NULL")
    candidate_nodes = materialize(
        candidates.selectExpr(
            "explode(array(id, partner)) AS id", "partner IS NULL AS crowded"
        )
        .dropna()
        .groupBy("id")
        .agg(bool_or("crowded").alias("crowded")),
        "involved",
    )
    shingle_sets = _materialize_shingle_sets(
        docs.join(apply_join_strategy(candidate_nodes), "id"), similarity.shingle_words
    )
    prefix_index = crowds.build_prefix_index(
        shingle_sets.filter("crowded"), similarity.percent
    )

    initial_pairs = pairs.groupBy("id").agg(F.min("partner").alias("partner"))
    initial_components = _find_connected_components(
        _verify_candidate_pairs(
            initial_pairs.union(crowds.find_hub_pairs(prefix_index)),
            shingle_sets,
            similarity,
        )
    )

    node_states = lookup(candidate_nodes, "id", initial_components.toDF("id", "root"))
    node_states = materialize(
        node_states.withColumn("root", coalesce("root", "id")), "states"
    )
    partner_states = node_states.toDF("partner", "partner_crowded", "partner_root")
    # If both documents are in oversized buckets, defer to the exact search, which prunes most pairs.
    cross_component_pairs = lookup_by_keys(
        pairs, {"id": [node_states], "partner": [partner_states]}
    ).filter("root <> partner_root AND NOT (crowded AND partner_crowded)")
    remaining_pairs = cross_component_pairs.select("id", "partner").union(
        crowds.find_cross_component_pairs(prefix_index, initial_components)
    )
    return _find_connected_components(
        _verify_candidate_pairs(remaining_pairs, shingle_sets, similarity)
        .union(initial_components)
        .union(duplicate_edges)
    )


def _materialize_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    def compute_shingle_columns(texts: pa.Array) -> tuple:
        shingles, bounds = compute_shingle_sets(texts, shingle_size)
        shingle_lists = pa.ListArray.from_arrays(bounds, shingles.view(np.int64))
        return np.diff(bounds), compute_fingerprints(shingles, bounds), shingle_lists

    schema = "size long, fingerprint string, shingles array<long>"
    shingle_sets = map_texts(
        docs, compute_shingle_columns, schema, ["id", "crowded"]
    ).filter("size > 0")
    return materialize(
        shingle_sets.dropDuplicates(["id", "fingerprint"]), "shingle-sets"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    # The union size is |A| + |B| minus the intersection size, so only one set operation is needed.
    intersection_size = "size(array_intersect(own, other))"
    percent = similarity.percent
    return (
        join_shingle_sets(pairs, shingle_sets)
        .filter(
            f"{100 + percent}L * {intersection_size} >= {percent}L * (size(own) + size(other))"
        )
        .select("id", "partner")
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Run `find_connected_components` after per-partition star contraction to save iterations."""
    edges = materialize(edges, "links")
    num_partitions = math.ceil(max(edges.count(), 1) / _EDGES_PER_TASK)
    star_edges = edges.coalesce(num_partitions).mapInArrow(
        _contract_edges, "id long, partner long"
    )
    return find_connected_components(star_edges, "id", "partner")


def _contract_edges(batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= _EDGES_PER_TASK:
            yield _build_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch([nodes, nodes[root]], names=["id", "partner"])
