"""Pack document pieces into few training sequences with hierarchical best-fit bin packing.

Each task runs best-fit decreasing on its own partition. Nearly full bins are finalized. The rest
become the items of the next level, which uses fewer tasks, until a single task packs all remaining
items. Packing uses only item ids and lengths; token ids are not shuffled between levels.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from tallyhouse.llm.tasks import Batches, get_passthrough_columns, named
from tallyhouse.operators.lookup import lookup
from tallyhouse.runtime import materialize


def pack(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    items_per_task: int = 20_000,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Pack pieces by `length`, assigning each a `sequence_id` and a contiguous, 0-based `offset`.

    All columns are kept by default. Duplicate rows are packed separately, and ties in length follow
    input order. A null length is treated as 0; a length outside 0 to `capacity` raises ValueError.
    A bin is finalized once its fill ratio reaches `fill_threshold`.
    """
    passthrough_cols = get_passthrough_columns(
        pieces.columns if keep is None else keep, ("sequence_id", "offset")
    )
    temp_cols = [f"kept_{i}" for i in range(len(passthrough_cols))]
    length = zeroifnull("length").cast("long")
    indexed = pieces.select(
        monotonically_increasing_id(), length, *map(named, passthrough_cols)
    )
    indexed = materialize(indexed.toDF("item", "length", *temp_cols), "pieces")
    num_items, num_invalid = indexed.agg(
        count("*"), count_if(~length.between(0, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")

    items = indexed.select("item", "length")
    levels = []
    while True:
        num_tasks = math.ceil(max(num_items, 1) / max(items_per_task, 2))
        sorted_items = items.repartition(num_tasks, "item").sortWithinPartitions(
            desc("length"), "item"
        )
        schema = "item long, length long, bin long, offset long"
        placements = sorted_items.mapInArrow(
            partial(_pack_best_fit, capacity=capacity), schema
        )
        levels.append(materialize(placements, "bins"))
        if num_tasks == 1:
            break
        items, num_items = _select_underfull_bins(
            levels[-1], num_items, capacity, fill_threshold
        )

    final_placements = reduce(_resolve_placements, reversed(levels)).select(
        "item", "bin", "offset"
    )
    packed = lookup(indexed, "item", final_placements).select(
        *temp_cols, "bin", "offset"
    )
    return packed.toDF(*passthrough_cols, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, `ids`, and ordered `doc_ids` and `offsets`.

    Each aggregation group holds at most one sequence's tokens.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _pack_best_fit(batches: Batches, capacity: int) -> Batches:
    """Best-fit pack items in input order. A bin takes its first item's id, so bin ids are unique."""
    bins: list[tuple[int, int]] = []
    for batch in batches:
        bin_ids, offsets = [], []
        for item, length in zip(*batch.to_pydict().values(), strict=True):
            best_idx = bisect_left(bins, (length,))
            remaining, bin_id = (
                bins.pop(best_idx) if best_idx < len(bins) else (capacity, item)
            )
            insort(bins, (remaining - length, bin_id))
            bin_ids.append(bin_id)
            offsets.append(capacity - remaining)
        placement_arrays = [
            pa.array(values, pa.int64()) for values in (bin_ids, offsets)
        ]
        yield pa.record_batch(
            [*batch.columns, *placement_arrays], ["item", "length", "bin", "offset"]
        )


def _select_underfull_bins(
    placements: DataFrame, num_items: int, capacity: int, fill_threshold: float
) -> tuple[DataFrame, int]:
    """Return the bins to repack as items at the next level, and their count.

    If underfull bins outnumber half of `num_items`, few items are small enough to fill them. In
    that case, return only bins that are at most half full; each task produces at most one of those.
    """
    bins = placements.groupBy(col("bin").alias("item")).agg(
        F.sum("length").alias("length")
    )
    is_underfull = col("length") < fill_threshold * capacity
    is_sparse = 2 * col("length") <= capacity
    num_underfull, num_sparse = bins.agg(
        count_if(is_underfull), count_if(is_sparse)
    ).first()
    return (
        (bins.filter(is_underfull), num_underfull)
        if 2 * num_underfull <= num_items
        else (bins.filter(is_sparse), num_sparse)
    )


def _resolve_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Resolve the final bin and offset of `lower`-level items from the `upper`-level placements."""
    repacked_bins = upper.selectExpr(
        "item AS bin", "bin AS final_bin", "offset AS shift"
    )
    placements = lookup(lower, "bin", repacked_bins).selectExpr(
        "item",
        "coalesce(final_bin, bin) AS bin",
        "offset + zeroifnull(shift) AS offset",
    )
    return materialize(placements, "places")
