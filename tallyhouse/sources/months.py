"""Read and write the fact table partitioned by order month, such as `order_month=202503`.

Rows without an order date go to month 0. The partition column is not part of the fact schema; it
exists only to enable partition pruning for date range queries.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse import files, schemas
from tallyhouse.operators.spread import estimate_rows_per_key
from tallyhouse.runtime import write_parquet

TABLE = "fact_sales"
MONTH_COLUMN = "order_month"
# Small enough for a task to sort in memory.
_ROWS_PER_TASK = 1_000_000


def assign_write_partitions(sales_df: DataFrame) -> tuple[Column, int]:
    """Return a write partition ID expression for the order lines, and the number of partitions.

    Rows are split into equal-sized ranges in month order. Small months share a partition and large
    months are split by order hash, so the file count is roughly at most months plus partitions.
    """
    month = _month_number(col("order_date"))
    row_counts = dict(
        sorted(
            estimate_rows_per_key(
                sales_df.withColumn(MONTH_COLUMN, month), MONTH_COLUMN
            ).collect()
        )
    ) or {0: 1}
    *offsets, total_rows = accumulate(row_counts.values(), initial=0)
    num_partitions = max(
        sales_df.sparkSession.sparkContext.defaultParallelism,
        total_rows // _ROWS_PER_TASK + 1,
    )

    def lookup_by_month(values: Iterable[int], default: int) -> Column:
        entries = (
            f"{month_key}, {value}L"
            for month_key, value in zip(row_counts, values, strict=True)
        )
        return coalesce(expr(f"map({', '.join(entries)})")[month], lit(default))

    order_hash = xxhash64("order_number", "order_date", "customer_id")
    position = lookup_by_month(offsets, 0) + pmod(
        order_hash, lookup_by_month(row_counts.values(), 1)
    )
    return (position / (total_rows // num_partitions + 1)).cast("int"), num_partitions


def write_by_month(
    sales_df: DataFrame, folder: str, prepartitioned: bool = False
) -> None:
    """Write fact rows to a new folder, partitioned by month and sorted by date within each file.

    Spark rebalances the rows and splits large months. Set `prepartitioned` to skip that shuffle
    when each input partition already holds only a few months.
    """
    with_month_df = sales_df.withColumn(MONTH_COLUMN, _month_number(col("order_date")))
    balanced_df = (
        with_month_df
        if prepartitioned
        else with_month_df.hint("rebalance", MONTH_COLUMN)
    )
    write_parquet(
        balanced_df.sortWithinPartitions(MONTH_COLUMN, "order_date", "order_number"),
        folder,
        MONTH_COLUMN,
    )


def read_months(
    spark: SparkSession, folder: str, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Read the fact rows under a folder, optionally filtered to an inclusive order date range."""
    storage_schema = StructType([*schemas.GOLD[TABLE]]).add(MONTH_COLUMN, "integer")
    sales_df = spark.read.schema(storage_schema).parquet(folder)
    if date_range:
        start, end = map(lit, date_range)
        # Files outside a month partition cannot be pruned and must always be scanned.
        partition_filter = col(MONTH_COLUMN).between(
            _month_number(start), _month_number(end)
        ) | isnull(MONTH_COLUMN)
        sales_df = sales_df.filter(
            partition_filter & col("order_date").between(start, end)
        )
    return sales_df.drop(MONTH_COLUMN)


def list_month_partitions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each month of a load to its partition path. An unpartitioned load maps to month 0."""
    names = (
        name
        for name in files.list_folder(spark, folder)
        if name.startswith(f"{MONTH_COLUMN}=")
    )
    return {int(name.partition("=")[2]): f"{folder}/{name}" for name in names} or {
        0: folder
    }


def _month_number(date_col: Column) -> Column:
    return zeroifnull(year(date_col) * 100 + F.month(date_col))
