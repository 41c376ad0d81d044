"""Export full results as sorted CSV files for users and tools outside the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    count,
    desc_nulls_first,
    expr,
)

from tallyhouse.analytics import exploration, trends
from tallyhouse.plans.star import StoredStar
from tallyhouse.runtime import materialize
from tallyhouse.sources.folder import LayerReader
from tallyhouse.sources.landing import read_csv, write_extract
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse


class ExportSpec(NamedTuple):
    """A gold layer query and its sort columns; a leading minus sign means descending."""

    rows: Callable[[LayerReader], DataFrame]
    order: tuple[str, ...]


EXPORTS = {
    "report_customers": ExportSpec(
        lambda gold: gold("report_customers"), ("-total_sales", "customer_key")
    ),
    "report_products": ExportSpec(
        lambda gold: gold("report_products"), ("-total_sales", "product_key")
    ),
    "eda_product_hierarchy": ExportSpec(
        lambda gold: exploration.product_hierarchy(StoredStar(gold)),
        ("category", "subcategory", "product_name"),
    ),
    "performance_yoy": ExportSpec(
        lambda gold: trends.yearly_performance(StoredStar(gold)),
        ("product_name", "order_year"),
    ),
    "trend_monthly": ExportSpec(
        lambda gold: trends.monthly_trend(StoredStar(gold)), ("order_month",)
    ),
}


def export_result(warehouse: Warehouse, name: str, output_path: str) -> DataFrame:
    """Replace an export in the `TableStore` at `output_path` and return the written rows.

    Each file has a header, and rows are globally sorted when the files are read in name order.
    Nulls sort as the largest value. The files are in the store's `current_folder`.
    """
    spec = EXPORTS[name]
    load = TableStore(warehouse.spark, output_path).begin()
    result_df = spec.rows(warehouse.layer("gold"))
    write_extract(
        result_df.orderBy(*map(_parse_sort_order, spec.order)), load.folder(name)
    )
    load.publish()
    return read_csv(
        warehouse.spark, [load.folder(name)], result_df.schema, multi_line=True
    )


def add_export_row_numbers(export_df: DataFrame) -> DataFrame:
    """Add a 1-based `row_num` that is consecutive across all files of an export.

    The records are already sorted, so they are not shuffled. Each row number is the record's
    position within its block, offset by the row counts of the preceding files and blocks.
    """
    position_exprs = (
        "_metadata.file_name AS _file",
        "_metadata.file_block_start AS _start",
        "monotonically_increasing_id() AS _record",
    )
    indexed_df = materialize(export_df.selectExpr("*", *position_exprs), "exported")
    cumulative_count = "sum(_records) OVER (ORDER BY _file, _start)"
    offsets_df = (
        indexed_df.groupBy("_file", "_start")
        .agg(count("*").alias("_records"), F.max("_record").alias("_last"))
        .selectExpr("_file", "_start", f"{cumulative_count} - _last AS _shift")
    )
    joined_df = indexed_df.join(broadcast(offsets_df), ["_file", "_start"])
    return joined_df.select(expr("_record + _shift AS row_num"), *export_df.columns)


def _parse_sort_order(sort_key: str) -> Column:
    return (
        desc_nulls_first(sort_key[1:])
        if sort_key[0] == "-"
        else asc_nulls_last(sort_key)
    )
