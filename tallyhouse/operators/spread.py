"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, when

from tallyhouse.operators.profile import row_count

# Any key outside the top 200 has under 1/200 of the rows; adaptive query execution splits those.
_MAX_HOT_KEYS = 200
_SKETCH_ENTRIES = 1_000
_MAX_SKETCHES = 10_000
# Sample one in `_SAMPLE_STRIDE` rows, and ignore keys seen fewer than `_MIN_SAMPLE_COUNT` times.
_SAMPLE_STRIDE = 100
_MIN_SAMPLE_COUNT = 10
# Buckets hash to arbitrary tasks, so make each this many times smaller than an average task.
_SALT_BUCKETS_PER_TASK = 4
_COPIES_PER_ARRAY = 10_000


class HotKey(NamedTuple):
    """A hot key's estimated row count and the number of salt buckets it needs."""

    rows: int
    slices: int


def find_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> dict[str, dict[object, HotKey]]:
    """Find the hot values of each key column, including null, in one pass without shuffling rows.

    A value is hot if it accounts for at least half of an average task's rows. The result affects
    only how a join is partitioned, never which rows are joined.
    """
    if not keys:
        return {}
    sketches = [
        expr(f"approx_top_k(`{key}`, {_MAX_HOT_KEYS}, {_SKETCH_ENTRIES})")
        for key in keys
    ]
    sample_df = (
        df.select(*keys).sample(1 / _SAMPLE_STRIDE, seed=0).coalesce(_MAX_SKETCHES)
    )
    sample_size, *top_values_by_key = sample_df.agg(row_count(), *sketches).first()
    num_tasks = get_salt_bucket_count(df.sparkSession)
    min_count = max(sample_size / num_tasks / 2, _MIN_SAMPLE_COUNT)

    def build_hot_key(count: int) -> HotKey:
        return HotKey(
            count * _SAMPLE_STRIDE,
            min(
                num_tasks,
                math.ceil(_SALT_BUCKETS_PER_TASK * num_tasks * count / sample_size),
            ),
        )

    return {
        key: {
            value: build_hot_key(count)
            for value, count in top_values
            if count >= min_count
        }
        for key, top_values in zip(keys, top_values_by_key, strict=True)
    }


def estimate_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Estimate `rows` per key value from a sample, for planning. Rare values may be missing."""
    sample_df = df.select(key).sample(1 / _SAMPLE_STRIDE, seed=0)
    return sample_df.groupBy(key).agg((F.count("*") * _SAMPLE_STRIDE).alias("rows"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions for a join or aggregation."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a skewed group: one per shuffle task."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def salt_buckets_for_key(key: str, bucket_counts: Mapping[object, int]) -> Column:
    """Return the salt bucket count for each row's key, or 1 if it is not in `bucket_counts`."""
    cases = (
        when(col(key).eqNullSafe(value), count)
        for value, count in bucket_counts.items()
    )
    return coalesce(*cases, lit(1))


def partition_salt(spark: SparkSession) -> Column:
    """Return a salt below `get_salt_bucket_count`, derived from the row's input partition ID.

    Unlike a hash, it separates duplicate rows and needs no input column. Unlike a random salt, it
    is stable across task retries, so a retry cannot drop or duplicate rows.
    """
    return spark_partition_id() % get_salt_bucket_count(spark)


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in its `copies` column, which must be positive; null means 1.

    Rows are exploded in chunks so that a high count never builds a large array.
    """
    chunk_size = _COPIES_PER_ARRAY
    remaining = f"`{copies}` - _done"
    chunk_offsets = f"sequence(0, `{copies}` - 1, {chunk_size})"
    copy_indices = (
        f"sequence(1, if({remaining} > {chunk_size}, {chunk_size}, {remaining}))"
    )
    return (
        rows.selectExpr("*", f"explode_outer({chunk_offsets}) AS _done")
        .selectExpr("*", f"explode_outer({copy_indices}) AS _copy")
        .drop(copies, "_done", "_copy")
    )
