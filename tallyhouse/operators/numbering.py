"""Consecutive row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from tallyhouse.operators.spread import partition_salt
from tallyhouse.runtime import materialize


def with_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Number the rows 1 to n by the `order_by` columns, ascending with nulls last.

    Each range partition is sorted and numbered locally, then offset by the row counts of the
    preceding partitions. Range boundaries are sampled, so the partitions are materialized before
    counting to ensure that every later read sees the same row numbers.
    """
    sort_cols = [asc_nulls_last(column) for column in order_by]
    partitioned_df = materialize(
        # Salting lets a long run of equal sort keys span several partitions.
        df.withColumn("_slice", partition_salt(df.sparkSession))
        .repartitionByRange(*sort_cols, "_slice")
        .drop("_slice")
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        ),
        output_col,
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_id"), count("_id")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, num_rows in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += num_rows
    offsets_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    return partitioned_df.selectExpr(
        f"_id + {offsets_sql}[_range] AS `{output_col}`", "*"
    ).drop("_range", "_id")
