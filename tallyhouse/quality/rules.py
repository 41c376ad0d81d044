"""Generic data quality rules. Each check returns its violations, so valid data yields no rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from tallyhouse.functions.text import is_padded
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.profile import count_distinct_integers, row_count
from tallyhouse.operators.spread import repeat_rows
from tallyhouse.runtime import run_in_parallel, materialize


def find_duplicate_keys(table: DataFrame, key: str) -> DataFrame:
    """Return each duplicate `key_value` with its `row_count`, treating nulls as equal."""
    return _count_rows_per_key(table, key).filter("row_count > 1")


def find_primary_key_violations(table: DataFrame, key: str) -> DataFrame:
    """Return duplicate or null keys. Unlike `find_duplicate_keys`, a single null is a violation."""
    return _count_rows_per_key(table, key).filter("row_count > 1 OR key_value IS NULL")


def padded_values(table: DataFrame, column: str) -> DataFrame:
    """Return each `column_value` that has leading or trailing spaces, with its `row_count`."""
    return _count_rows_per_key(table.filter(is_padded(column)), column).toDF(
        "column_value", "row_count"
    )


def distinct_values(table: DataFrame, column: str) -> DataFrame:
    """Return each distinct `column_value` for manual review."""
    return table.select(col(column).alias("column_value")).distinct()


def find_unmatched_rows(
    table: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return rows with an integer foreign key that is null or missing from its parent table.

    `parents` maps each foreign key column to its parent table. Surrogate keys are normally
    contiguous. When that is confirmed, a range check replaces the join.
    """
    flagged_df, is_unmatched = _mark_unmatched(table, parents)
    return flagged_df.filter(is_unmatched).select(*table.columns)


def find_unmatched_rows_with_total(
    table: DataFrame, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the `find_unmatched_rows` result and the table's total `row_count` in a single scan.

    All matched rows share one group, which partial aggregation reduces before the shuffle.
    """
    flagged_df, is_unmatched = _mark_unmatched(table, parents)
    unmatched_row = when(is_unmatched, struct(*table.columns)).alias("offender")
    counts_df = materialize(
        flagged_df.groupBy(unmatched_row).agg(row_count()), "references"
    )
    unmatched_df = repeat_rows(
        counts_df.filter("offender IS NOT NULL"), "row_count"
    ).select("offender.*")
    return unmatched_df, counts_df.agg(
        zeroifnull(F.sum("row_count")).alias("row_count")
    )


def _mark_unmatched(
    table: DataFrame, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, Column]:
    """Return the table with any helper columns added, and a predicate for unmatched rows."""
    range_tasks = [
        partial(_get_contiguous_key_range, parent, key)
        for key, parent in parents.items()
    ]
    flagged_df, is_matched = table, lit(True)
    for key, bounds in zip(
        parents, run_in_parallel(table.sparkSession, range_tasks), strict=True
    ):
        if bounds:
            is_matched &= col(key).between(*bounds)
        else:
            parent_keys_df = (
                parents[key].select(key, lit(True).alias(f"_has_{key}")).distinct()
            )
            flagged_df = lookup(flagged_df, key, parent_keys_df, typical_rows=table)
            is_matched &= col(f"_has_{key}")
    return flagged_df, ~is_matched.eqNullSafe(True)


def _get_contiguous_key_range(table: DataFrame, key: str) -> tuple[int, int] | None:
    """Return the minimum and maximum key if the keys are contiguous, otherwise None."""
    bounds_df = table.agg(F.min(key).alias("low"), F.max(key).alias("high"))
    low, high, distinct_count = bounds_df.select(
        "low", "high", count_distinct_integers(table, key)
    ).first()
    return (low, high) if distinct_count and distinct_count == high - low + 1 else None


def _count_rows_per_key(table: DataFrame, key: str) -> DataFrame:
    return table.groupBy(col(key).alias("key_value")).agg(row_count())
