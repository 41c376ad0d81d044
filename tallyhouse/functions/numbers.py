"""Exact arithmetic on integer amounts. Halves are rounded away from zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    equal_null,
    isnotnull,
    lit,
    try_divide,
    try_multiply,
    when,
)


def exact_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two integers to 18 decimal places, returning null if the divisor is null or 0.

    Doubles would round values such as 1.005 incorrectly and lose precision beyond 2**53.
    """
    return try_divide(dividend.cast("decimal(20,0)"), divisor.cast("decimal(20,0)"))


def round_to_two_decimals(value: Column) -> Column:
    """Round `value` by casting it to decimal(18,2)."""
    return value.cast("decimal(18,2)")


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is null or 0."""
    return try_divide(part * 100.0, total)


def bucketize(
    value: Column, buckets: Sequence[tuple[int, str]], default: str
) -> Column:
    """Label `value` by the first matching inclusive upper bound; `default` if null or unmatched."""
    labels = [when(value <= upper_bound, label) for upper_bound, label in buckets]
    return coalesce(*labels, lit(default))


def differs_from_product(total_col: str, left_col: str, right_col: str) -> Column:
    """Flag rows where no input is null and `total_col != left_col * right_col`; overflow-safe."""
    all_non_null = isnotnull(total_col) & isnotnull(left_col) & isnotnull(right_col)
    return all_non_null & ~equal_null(total_col, try_multiply(left_col, right_col))
