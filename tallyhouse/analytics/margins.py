"""Margins at the cost as of each order date. Reads silver, as gold keeps only current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, trunc

from tallyhouse.analytics.trends import order_year
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.versions import with_value_as_of
from tallyhouse.plans.fact import build_order_lines
from tallyhouse.runtime import materialize
from tallyhouse.sources.folder import LayerReader


def cost_changes(product_versions_df: DataFrame) -> DataFrame:
    """Return the `cost` history per `product_number`, with `order_date` as the effective date.

    Versions of a raw key are contiguous and the last is open-ended, so the most recently started
    version is always the valid one, unless it was superseded on its start date. If versions of
    two raw keys share a start date, the higher cost is used.
    """
    return (
        product_versions_df.filter("prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt")
        .groupBy("prd_key", "prd_start_dt")
        .max("prd_cost")
        .toDF("product_number", "order_date", "cost")
    )


def margin_at_historic_cost(read_silver: LayerReader) -> DataFrame:
    """Compute sales, cost and margin per product number and year, for lines that have a cost."""
    cost_changes_df = materialize(
        cost_changes(read_silver("crm_prd_info")), "cost-changes"
    )
    lines_df = build_order_lines(read_silver("crm_sales_details"))
    daily_df = _aggregate_daily_sales(
        lines_df.dropna(subset=["order_date", "sales_amount", "quantity"]),
        cost_changes_df,
    )
    return (
        with_value_as_of(
            daily_df, cost_changes_df, "product_number", "order_date", "cost"
        )
        .groupBy("product_number", order_year())
        .agg(
            expr("sum(lines) AS order_lines"),
            expr("sum(nvl2(cost, lines, 0)) AS costed_lines"),
            expr("sum(nvl2(cost, sales, NULL)) AS costed_sales"),
            expr("sum(units * cost) AS total_cost"),
        )
        .selectExpr("*", "costed_sales - total_cost AS margin")
    )


def _aggregate_daily_sales(
    lines_df: DataFrame, cost_changes_df: DataFrame
) -> DataFrame:
    """Aggregate sales per product and day, or per year for dates after the last cost change.

    Those dates share one cost and cover most order lines, so this greatly reduces the rows to sort.
    """
    last_changes_df = cost_changes_df.groupBy("product_number").agg(
        F.max("order_date").alias("last_change")
    )
    bucket_date = least(
        "order_date", greatest("last_change", trunc("order_date", "year"))
    )
    return (
        lookup(lines_df, "product_number", last_changes_df)
        .groupBy("product_number", bucket_date.alias("order_date"))
        .agg(
            count("*").alias("lines"),
            F.sum("sales_amount").alias("sales"),
            F.sum("quantity").alias("units"),
        )
    )
