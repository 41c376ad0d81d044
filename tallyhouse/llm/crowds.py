"""Exact similarity search for documents in LSH forest buckets too large to enumerate.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008). With each set's shingles sorted rarest first,
the overlap of two sets is bounded by the shingles remaining from their first common one. Documents
that only quote the same passage have too many unshared shingles before it and are pruned. Members
of the same connected component are never paired, so large near-duplicate clusters stay cheap too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, row_number

from tallyhouse.operators.lookup import lookup_by_keys
from tallyhouse.operators.sizing import shuffled, apply_join_strategy
from tallyhouse.runtime import materialize


def build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Index each set's `id` and `size` by every `shingle` it could first share with a match.

    `reach` is the maximum size of such a match. `hub` is the set with the most slack
    (`reach - size`) at that shingle, and `crowd` is the number of sets indexed under it.
    """
    occurrences = shingle_sets.selectExpr(
        "id", "xxhash64(fingerprint) AS version", "size", "explode(shingles) AS shingle"
    )
    shared_shingles = materialize(
        occurrences.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    frequency_window = Window.partitionBy("id", "version").orderBy(
        desc("count"), "shingle"
    )
    postings = materialize(
        occurrences.join(apply_join_strategy(shared_shingles), "shingle")
        .withColumn("overlap", row_number().over(frequency_window))
        .filter(f"100L * overlap >= {percent} * size")
        .selectExpr(
            "shingle",
            "id",
            "size",
            f"{100 + percent}L * overlap DIV {percent} - size AS reach",
        ),
        "meeting-points",
    )
    hubs = postings.groupBy("shingle").agg(
        expr("min(struct(size - reach AS need, id, size, reach)) AS best"),
        expr("count(*) AS crowd"),
    )
    hubs = hubs.filter("crowd > 1").selectExpr(
        "shingle",
        "crowd",
        "best.id AS hub",
        "best.size AS hub_size",
        "best.reach AS hub_reach",
    )
    return postings.join(apply_join_strategy(materialize(hubs, "hubs")), "shingle")


def find_hub_pairs(prefix_index: DataFrame) -> DataFrame:
    """Pair each `id` with one `partner`: the size-compatible hub with the largest posting list.

    Near-duplicates are most similar to their common source, so this links most of them in one pass.
    """
    return (
        prefix_index.filter("id <> hub AND size <= hub_reach AND hub_size <= reach")
        .groupBy("id")
        .agg(expr("max(struct(crowd, hub)).hub AS hub"))
        .selectExpr("greatest(id, hub) AS id", "least(id, hub) AS partner")
    )


def find_cross_component_pairs(
    prefix_index: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all candidate (`id`, `partner`) pairs not yet in the same connected component.

    At least one set in each pair is outside the component of the shingle's hub. It is first joined
    to the distinct set sizes for that shingle, so it is never compared with sets that are too large
    to match.
    """
    root_lookups = {
        "id": [components.toDF("id", "root")],
        "hub": [components.toDF("hub", "hub_root")],
    }
    labeled_postings = lookup_by_keys(prefix_index, root_lookups).withColumn(
        "root", coalesce("root", "id")
    )
    probe_postings = labeled_postings.filter(
        "root <> coalesce(hub_root, hub)"
    ).selectExpr(
        "shingle",
        "id AS own_id",
        "root AS own_root",
        "size AS own_size",
        "reach AS own_reach",
    )
    size_bounds = prefix_index.groupBy("shingle", "size").agg(
        F.max("reach").alias("best_reach")
    )
    return (
        probe_postings.join(shuffled(size_bounds), "shingle")
        .filter("size <= own_reach AND own_size <= best_reach")
        .join(shuffled(labeled_postings), ["shingle", "size"])
        .filter("own_size <= reach AND own_root <> root")
        .selectExpr("greatest(id, own_id) AS id", "least(id, own_id) AS partner")
    )
