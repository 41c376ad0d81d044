"""Exact column profiling for comparing data across warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from tallyhouse import schemas
from tallyhouse.runtime import run_in_parallel, materialize, union_all
from tallyhouse.sources.warehouse import Warehouse


def profile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run `profile_tables` on bronze, silver and the star schema, excluding the load timestamp."""
    readers = {layer: warehouse.layer(layer) for layer in schemas.LAYERS}
    tables = {
        (layer, name): readers[layer](name).drop(schemas.LOAD_TIMESTAMP_COLUMN)
        for layer, names in schemas.LAYERS.items()
        for name in names
        if not name.startswith("report_")
    }
    return profile_tables(warehouse.spark, tables)


def profile_tables(
    spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    """Compute row, null and distinct counts, min, max and mode per layer, table and column.

    Each column is scanned once and aggregated in its native type, with partial aggregation before
    the shuffle. Ties for the mode resolve to the smallest value.
    """

    def profile_table(layer: str, name: str) -> DataFrame:
        df = tables[layer, name]
        profiles_df = union_all(_profile_column(df, column) for column in df.columns)
        id_columns = (lit(layer).alias("layer"), lit(name).alias("object_name"))
        return materialize(profiles_df.select(*id_columns, "*").coalesce(1), "profile")

    return union_all(
        run_in_parallel(
            spark, [partial(profile_table, *table_id) for table_id in tables]
        )
    )


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value, count = col("value"), col("count")
    is_not_null = isnotnull(value)
    data_type = df.schema[column].dataType
    top_value = F.min(when(is_not_null, struct(-count, value)))["value"]
    value_counts_df = df.groupBy(col(column).alias("value")).count()
    return value_counts_df.agg(
        lit(column).alias("column_name"),
        zeroifnull(F.sum(count)).alias("row_count"),
        zeroifnull(F.sum(when(~is_not_null, count))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        _cast_to_string(F.min(value), data_type).alias("min_value"),
        _cast_to_string(F.max(value), data_type).alias("max_value"),
        _cast_to_string(top_value, data_type).alias("top_value"),
        zeroifnull(F.max(when(is_not_null, count))).alias("top_count"),
    )


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    text = value.cast("string")
    return substring_index(text, ".", 1) if data_type == schemas.TIMESTAMP else text
