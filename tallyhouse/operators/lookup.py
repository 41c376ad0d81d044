"""Left joins that adapt to table size and key skew."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallyhouse.operators.sizing import fits_broadcast, shuffled, apply_join_strategy
from tallyhouse.operators.spread import HotKey, find_hot_keys, salt_buckets_for_key
from tallyhouse.runtime import run_in_parallel


def lookup(
    rows: DataFrame, key: str, *tables: DataFrame, typical_rows: DataFrame | None = None
) -> DataFrame:
    """Left-join each of `tables` to `rows` on `key`: one row per match, or nulls if unmatched.

    If the tables' measured size fits `spark.tallyhouse.joinMemoryBytes`, they are broadcast and
    `rows` is not shuffled. Otherwise all inputs are shuffled once, with hot keys salted. Hot key
    detection scans `rows`; if that is expensive, pass a cheaper `typical_rows` with a similar key
    distribution.
    """
    return lookup_by_keys(rows, {key: tables}, typical_rows)


def attach(aggregated_df: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """Run `lookup` without left-side skew detection, for input aggregated to a few rows per key."""
    return lookup(aggregated_df, key, table, typical_rows=aggregated_df.limit(0))


def lookup_by_keys(
    rows: DataFrame,
    tables_by_key: Mapping[str, Sequence[DataFrame]],
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Run one `lookup` per join key, in order. One pass detects hot keys for all shuffle joins."""
    broadcast_flags = run_in_parallel(
        rows.sparkSession,
        [partial(fits_broadcast, *dfs) for dfs in tables_by_key.values()],
    )
    shuffle_keys = [
        key
        for key, can_broadcast in zip(tables_by_key, broadcast_flags, strict=True)
        if not can_broadcast
    ]
    hot_keys = find_hot_keys(
        rows if typical_rows is None else typical_rows, shuffle_keys
    )
    for key, tables in tables_by_key.items():
        if key in shuffle_keys:
            rows = _shuffle_join_tables(rows, key, tables, hot_keys[key])
        else:
            rows = _left_join_tables(
                rows, key, (broadcast(df.dropna(subset=key)) for df in tables)
            )
    return rows


def lookup_with_partitioning(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    partition_id: Column,
    num_partitions: int,
) -> DataFrame:
    """Run one `lookup` per join key, shuffling each of `rows` only once, to its `partition_id`.

    `partition_id` must be an integer below `num_partitions` that depends only on the row's values.
    If a table is too large to broadcast, each partition receives just the entries for its keys.
    """
    broadcast_flags = run_in_parallel(
        rows.sparkSession, [partial(fits_broadcast, df) for df in tables.values()]
    )
    # With a nullable join key, Spark would infer a filter that duplicates the key's expressions.
    assigned_df = rows.withColumn("_task", zeroifnull(partition_id))
    joined_df, shuffle_keys = assigned_df, []
    for (key, table), can_broadcast in zip(
        tables.items(), broadcast_flags, strict=True
    ):
        if can_broadcast:
            joined_df = joined_df.join(broadcast(table.dropna(subset=key)), key, "left")
        else:
            shuffle_keys.append(key)
    joined_df = joined_df.repartitionById(num_partitions, "_task")
    for key in shuffle_keys:
        required_keys_df = (
            assigned_df.select(key, "_task").dropna(subset=key).distinct()
        )
        lookup_df = attach(required_keys_df, key, tables[key]).repartitionById(
            num_partitions, "_task"
        )
        joined_df = joined_df.join(shuffled(lookup_df), [key, "_task"], "left")
    return joined_df.drop("_task")


def among(rows: DataFrame, right_df: DataFrame, *keys: str) -> DataFrame:
    """Semi-join `rows` to `right_df`. `rows` is not shuffled if the keys can be broadcast."""
    return rows.join(
        apply_join_strategy(right_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def anti_join(rows: DataFrame, right_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows with no match in `right_df`, including all rows with a null key."""
    return rows.join(
        apply_join_strategy(right_df.select(*keys).distinct()), list(keys), "left_anti"
    )


def salted_left_join(
    rows: DataFrame,
    key: str,
    tables: Sequence[DataFrame],
    salt_buckets: Sequence[Mapping[object, int]],
) -> DataFrame:
    """Left-join with a shuffle, salting hot keys to distribute them across tasks.

    `salt_buckets` has one mapping for `rows`, followed by one per table. Each maps key values that
    occur in that input to a bucket count; a value may be salted in only one input. Its rows in the
    other inputs are replicated to every bucket, so each combination of matches appears exactly
    once.
    """
    if not any(salt_buckets):
        return _left_join_tables(rows, key, map(shuffled, tables))

    def add_salt(df: DataFrame, bucket_counts: Mapping[object, int]) -> DataFrame:
        replica_counts = {
            value: n
            for counts in salt_buckets
            for value, n in counts.items()
            if value not in bucket_counts
        }
        # Salt by partition ID, which separates duplicate rows and is stable across task retries.
        df = df.withColumn(
            "_slice", spark_partition_id() % salt_buckets_for_key(key, bucket_counts)
        )
        salts = sequence(
            "_slice", col("_slice") + salt_buckets_for_key(key, replica_counts) - 1
        )
        return df.withColumn("_slice", explode(salts)) if replica_counts else df

    joined_df = add_salt(rows, salt_buckets[0])
    for table, bucket_counts in zip(tables, salt_buckets[1:], strict=True):
        lookup_df = add_salt(table.dropna(subset=key), bucket_counts).withColumn(
            "_found", lit(True)
        )
        # Drop replicas sent to an empty bucket: their key has matches in another bucket.
        joined_df = (
            joined_df.join(shuffled(lookup_df), [key, "_slice"], "left")
            .filter(col("_found") | ~_null_safe_isin(key, bucket_counts))
            .drop("_found")
        )
    return joined_df.drop("_slice")


def _shuffle_join_tables(
    rows: DataFrame,
    key: str,
    tables: Sequence[DataFrame],
    left_hot_keys: Mapping[object, HotKey],
) -> DataFrame:
    tables = [table.dropna(subset=key) for table in tables]
    hot_keys_by_input = [
        left_hot_keys,
        *(find_hot_keys(table, [key])[key] for table in tables),
    ]
    # Avoid replicating unmatched lookup rows. All other replication is bounded by the output size.
    unmatched_keys = _find_missing_keys(
        rows, key, {value for hot_keys in hot_keys_by_input[1:] for value in hot_keys}
    )
    salt_buckets: list[dict] = [{} for _ in hot_keys_by_input]
    for value in {
        value for hot_keys in hot_keys_by_input for value in hot_keys
    } - unmatched_keys:
        hottest, input_index = max(
            (hot_keys[value], i)
            for i, hot_keys in enumerate(hot_keys_by_input)
            if value in hot_keys
        )
        salt_buckets[input_index][value] = hottest.slices
    filtered_tables = [
        table.filter(~_null_safe_isin(key, unmatched_keys)) for table in tables
    ]
    return salted_left_join(rows, key, filtered_tables, salt_buckets)


def _find_missing_keys(rows: DataFrame, key: str, values: set) -> set:
    if not values:
        return values
    return values - {
        row[0]
        for row in rows.filter(_null_safe_isin(key, values))[[key]].distinct().collect()
    }


def _left_join_tables(
    rows: DataFrame, key: str, tables: Iterable[DataFrame]
) -> DataFrame:
    return reduce(
        lambda joined_df, table: joined_df.join(table, key, "left"), tables, rows
    )


def _null_safe_isin(key: str, values: Collection) -> Column:
    """Return whether the key is in `values`, which may include null."""
    is_in_values = col(key).isin([value for value in values if value is not None])
    return when(isnull(key), None in values).otherwise(is_in_values)
