"""Balanced sharding by range partitioning on a key, using sampled range boundaries.

Rows are sampled with probability proportional to size, and the sample quantiles become the range
boundaries. Range sizes are then measured exactly, and oversized ranges are resampled and split.
Each shard spans several ranges so that every range fits in a task; ranges that cross a shard
boundary are split at row level.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.functions.planning import with_pushdown_barrier
from tallyhouse.llm.tasks import get_passthrough_columns, named
from tallyhouse.operators.spread import get_shuffle_partitions
from tallyhouse.runtime import materialize

_RANGES_PER_TASK = 4
_MAX_SKEW_FACTOR = 2
_SAMPLING_BITS = 52


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size: Column,
    key: Sequence[Column],
    samples_per_range: int = 16,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each row a `shard` in [0, num_shards) and a consecutive, 0-based `slot` within it.

    Both are ordered by `key`, a sequence of integer columns such as hashes or timestamps, with
    nulls first. Rows with equal keys, including duplicates, keep their input order and may span
    shards. A shard's total `size` differs from the mean by at most the size of the largest row;
    sizes that are null or below 1 count as 1. Sampling affects only how the work is partitioned.
    All columns are kept by default.
    """
    if num_shards < 1:
        raise ValueError("there must be a shard")
    passthrough_cols = get_passthrough_columns(
        rows.columns if keep is None else keep, ("shard", "slot")
    )
    temp_cols = [f"kept_{i}" for i in range(len(passthrough_cols))]
    key_cols = (coalesce(key_col.cast("long"), lit(-(2**63))) for key_col in key)
    position = array(*key_cols, monotonically_increasing_id())
    records_df = rows.select(
        position, greatest(size.cast("long"), lit(1)), *map(named, passthrough_cols)
    )
    records_df = materialize(records_df.toDF("position", "size", *temp_cols), "records")

    num_ranges = _RANGES_PER_TASK * max(
        num_shards, get_shuffle_partitions(rows.sparkSession)
    )
    ranged_df, sizes, counts = _build_balanced_ranges(
        records_df, num_ranges, samples_per_range
    )
    range_window = (
        "OVER (PARTITION BY range ORDER BY position ROWS UNBOUNDED PRECEDING)"
    )
    end_offset = _range_offset(sizes) + expr(f"sum(size) {range_window}")
    # Assign each row to the shard that contains its midpoint.
    shard = floor((end_offset - col("size") / 2) * (num_shards / max(sum(sizes), 1)))
    sharded_df = ranged_df.select(
        *temp_cols,
        least(shard, lit(num_shards - 1)).cast("int").alias("shard"),
        (_range_offset(counts) + expr(f"count(*) {range_window}")).alias("rank"),
    )
    sharded_df = materialize(sharded_df, "shards")
    # Safe to broadcast: there is only one row per shard.
    min_ranks_df = broadcast(
        sharded_df.groupBy("shard").agg(F.min("rank").alias("first"))
    )
    slots_df = sharded_df.join(min_ranks_df, "shard").selectExpr(
        *temp_cols, "shard", "rank - first"
    )
    return slots_df.toDF(*passthrough_cols, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot, under a new directory."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_balanced_ranges(
    rows: DataFrame, num_ranges: int, samples_per_range: int
) -> tuple[DataFrame, list[int], list[int]]:
    """Return the rows with a `range` column, plus the total size and row count of each range.

    Starts from a single range. Only sampled rows are collected, and their number is determined by
    `num_ranges`. The skew check excludes a range's largest row, since a row cannot be split.
    """
    boundaries: list[list[int]] = []
    for attempt in count():
        ranged_df = rows.withColumn(
            "range", with_pushdown_barrier(_find_range_index(boundaries))
        )
        stats_df = ranged_df.groupBy("range").agg(
            F.sum("size"), F.count("*"), F.max("size")
        )
        stats_by_range = {range_id: stats for range_id, *stats in stats_df.collect()}
        ordered_stats = [
            stats_by_range.get(range_id, (0, 0, 0))
            for range_id in range(len(boundaries) + 1)
        ]
        sizes, counts, max_row_sizes = zip(*ordered_stats, strict=True)
        target_size = sum(sizes) / num_ranges
        oversized = [
            i
            for i, size in enumerate(sizes)
            if size - max_row_sizes[i] > _MAX_SKEW_FACTOR * target_size
        ]
        if not oversized:
            return ranged_df, list(sizes), list(counts)

        size_per_sample = target_size / samples_per_range
        sample_hash = shiftrightunsigned(
            xxhash64("position", lit(attempt)), 64 - _SAMPLING_BITS
        )
        is_sampled = sample_hash * (size_per_sample / 2**_SAMPLING_BITS) < col("size")
        sample_df = ranged_df.filter(is_sampled & col("range").isin(oversized)).select(
            "position", "size"
        )
        new_boundaries = _quantiles(
            sorted(sample_df.collect()), size_per_sample, target_size
        )
        boundaries = sorted(map(list, {*map(tuple, boundaries), *new_boundaries}))


def _quantiles(
    sample: Iterable[tuple], min_weight: float, target_size: float
) -> Iterator[tuple]:
    """Yield a boundary every `target_size`, weighting rows by size with a floor of `min_weight`."""
    cumulative_size = 0.0
    for position, size in sample:
        cumulative_size += max(size, min_weight)
        if cumulative_size >= target_size:
            yield tuple(position)
            cumulative_size = 0.0


def _find_range_index(boundaries: list[list[int]]) -> Column:
    """Return the number of boundaries below each row's position, using binary search."""
    boundary_array = _array_literal(boundaries, "array<array<long>>")
    steps = _array_literal(
        [2**n for n in reversed(range(len(boundaries).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        is_below = get(boundary_array, index + step - 1) < col("position")
        return when(is_below, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _range_offset(range_totals: list[int]) -> Column:
    return _array_literal([0, *accumulate(range_totals)], "array<long>")[col("range")]


def _array_literal(values: list, data_type: str) -> Column:
    """Encode a large list as a single literal; `lit` would create one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)
