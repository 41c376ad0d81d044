"""Table profiling aggregates for load logs and size checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr, shiftright, zeroifnull


def row_count() -> Column:
    """Count all rows."""
    return expr("count(*) AS row_count")


def null_cells(table: DataFrame) -> Column:
    """Count null values across all columns."""
    return _sum_expressions(
        f"count(*) - count(`{name}`)" for name in table.columns
    ).alias("null_cells")


def text_char_count(table: DataFrame) -> Column:
    """Count code points across all string columns."""
    return _sum_column_sizes(table, "char_length", "string").alias("text_chars")


def sum_first_available(table: DataFrame, candidate_cols: Iterable[str]) -> Column:
    """Sum the first of `candidate_cols` that exists in the table, or return null if none does."""
    name = next((name for name in candidate_cols if name in table.columns), None)
    return F.sum(name) if name else expr("CAST(NULL AS BIGINT)")


def count_distinct_integers(table: DataFrame, column: str) -> Column:
    """Return the exact distinct count of an integer column as a scalar subquery.

    Every 64 consecutive values share one bitmap, which keeps the shuffle small for dense keys.
    """
    bitmaps_df = table.groupBy(shiftright(column, 6)).agg(
        expr(f"bit_or(shiftleft(1L, int(`{column}` & 63))) AS mask")
    )
    return bitmaps_df.agg(zeroifnull(F.sum(bit_count("mask")))).scalar()


def memory_bytes(table: DataFrame) -> Column:
    """Compute the table's in-memory size in bytes. Nested columns are not supported."""
    if nested_cols := [name for name, dtype in table.dtypes if "<" in dtype]:
        raise ValueError(f"nested columns cannot be measured: {', '.join(nested_cols)}")
    fixed_bytes = expr(f"count(*) * {8 * (len(table.columns) + 1)}")
    return (
        fixed_bytes + _sum_column_sizes(table, "octet_length", "string", "binary")
    ).alias("memory_bytes")


def _sum_column_sizes(table: DataFrame, length_fn: str, *dtypes: str) -> Column:
    columns = [name for name, dtype in table.dtypes if dtype in dtypes]
    return _sum_expressions(
        f"coalesce(sum({length_fn}(`{name}`)), 0)" for name in columns
    )


def _sum_expressions(exprs: Iterable[str]) -> Column:
    return expr(" + ".join(["0L", *exprs]))
