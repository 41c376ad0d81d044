"""The sales fact table: every cleaned order line, repeated for each match in the two dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.operators.lookup import lookup_by_keys, lookup_with_partitioning
from tallyhouse.operators.spread import repeat_rows
from tallyhouse.plans.dimensions import DIMENSIONS, DimensionSpec
from tallyhouse.sources.folder import LayerReader
from tallyhouse.sources.months import assign_write_partitions

FACT_TABLE = "fact_sales"
FACT_COLUMNS = tuple(schemas.GOLD[FACT_TABLE].names)


def build_order_lines(clean_sales_df: DataFrame) -> DataFrame:
    """Rename cleaned sales columns to the fact table's names, retaining the business keys."""
    return clean_sales_df.withColumnsRenamed(
        {
            "sls_ord_num": "order_number",
            "sls_prd_key": "product_number",
            "sls_cust_id": "customer_id",
            "sls_order_dt": "order_date",
            "sls_ship_dt": "shipping_date",
            "sls_due_dt": "due_date",
            "sls_sales": "sales_amount",
            "sls_quantity": "quantity",
            "sls_price": "price",
        }
    )


def build_fact_rows(
    lines_df: DataFrame, gold: LayerReader, skew_sample_df: DataFrame | None = None
) -> DataFrame:
    """Build fact rows from `build_order_lines` output, looking up surrogate keys in `gold`."""
    return join_dimensions(
        lines_df, _get_key_mappings(gold), skew_sample_df
    ).selectExpr(*FACT_COLUMNS)


def build_fact_rows_by_month(lines_df: DataFrame, gold: LayerReader) -> DataFrame:
    """Build the same rows as `build_fact_rows`, partitioned for writing.

    The write partitioning shares a shuffle with the joins to large dimensions.
    """
    lookup_tables = {
        spec.business_key: keys_df for spec, keys_df in _get_key_mappings(gold).items()
    }
    return lookup_with_partitioning(
        lines_df, lookup_tables, *assign_write_partitions(lines_df)
    ).selectExpr(*FACT_COLUMNS)


def join_dimensions(
    lines_df: DataFrame,
    dimensions: Mapping[DimensionSpec, DataFrame],
    skew_sample_df: DataFrame | None = None,
) -> DataFrame:
    """Join dimensions to order lines, repeating a match `copies` times if that column is present.

    For streaming input, `skew_sample_df` is used to detect hot keys.
    """
    renamed_dims = {
        spec: dimensions[spec].withColumnRenamed("copies", spec.table)
        for spec in dimensions
    }
    lookups_by_key = {
        spec.business_key: [dim_df] for spec, dim_df in renamed_dims.items()
    }
    repeat_count_cols = [
        spec.table for spec, dim_df in dimensions.items() if "copies" in dim_df.columns
    ]
    return reduce(
        repeat_rows,
        repeat_count_cols,
        lookup_by_keys(lines_df, lookups_by_key, skew_sample_df),
    )


def _get_key_mappings(gold: LayerReader) -> dict[DimensionSpec, DataFrame]:
    return {
        spec: gold(spec.table).select(spec.business_key, spec.key)
        for spec in DIMENSIONS
    }
