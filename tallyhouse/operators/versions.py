"""Window operators for versioned records: deduplication, next-version dates and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnotnull,
    last,
    lead,
    lit,
    when,
    xxhash64,
)

from tallyhouse.operators.spread import partition_salt


def deduplicate_by_key(
    df: DataFrame, key_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to `order_by`.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_next_version_date(
    versions_df: DataFrame,
    key_col: str,
    date_col: str,
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add the next version's date as `output_col`; `order_by` must sort by date first.

    A single window per key would send a hot key to one task, so each key and date is salted into
    buckets. A version with a successor in its bucket is superseded on the same date. Only the last
    version in each bucket enters the per-key window, so the number of dates bounds its size.
    """
    salted_window = Window.partitionBy(key_col, date_col, "_slice").orderBy(*order_by)
    has_successor = col("_followed")
    superseded_salt = when(has_successor, xxhash64(date_col, "_slice"))
    key_window = Window.partitionBy(key_col, superseded_salt).orderBy(*order_by)
    return (
        versions_df.withColumn("_slice", partition_salt(versions_df.sparkSession))
        .withColumn("_followed", isnotnull(lead("_slice").over(salted_window)))
        .withColumn(
            output_col,
            when(has_successor, col(date_col)).otherwise(
                lead(date_col).over(key_window)
            ),
        )
        .drop("_slice", "_followed")
    )


def with_value_as_of(
    events_df: DataFrame,
    changes_df: DataFrame,
    key_col: str,
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each event its key's latest non-null `value_col` on or before the event date.

    Both inputs must have at most one row per key and date, so the number of dates bounds each
    window. A union needs a single sort, whereas a range join would pair events with all changes.
    """
    timeline_df = changes_df.dropna(subset=[key_col, date_col]).unionByName(
        events_df.withColumn("_event", lit(True)), allowMissingColumns=True
    )
    as_of_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, asc_nulls_first("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_value = last(value_col, ignorenulls=True).over(as_of_window)
    return (
        timeline_df.withColumn(value_col, latest_value).filter("_event").drop("_event")
    )
