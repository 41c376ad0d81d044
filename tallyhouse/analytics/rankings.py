"""Top-N and bottom-N product and customer rankings, with and without ties.

Inputs are the aggregates from `totals`. Products are ranked by name, so those sharing a name are
combined. Customers are ranked by key, so those sharing a name remain separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, row_number

from tallyhouse.operators.ranking import (
    score_sort_order,
    get_top_n_rows,
    filter_top_ranks,
)


def best_products(product_revenue_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` product names by revenue, with no extra rows for ties."""
    return get_top_n_rows(
        _sum_revenue_by_name(product_revenue_df), "total_revenue", "product_name", count
    )


def worst_products(product_revenue_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the bottom `count` sold product names by revenue, with no extra rows for ties."""
    revenue_by_name_df = _sum_revenue_by_name(product_revenue_df)
    return get_top_n_rows(
        revenue_by_name_df, "total_revenue", "product_name", count, lowest=True
    )


def best_products_with_ties(
    product_revenue_df: DataFrame, max_rank: int = 5
) -> DataFrame:
    """Return product names in the top revenue ranks, grouping unknown products under null."""
    return filter_top_ranks(
        _sum_revenue_by_name(product_revenue_df),
        "total_revenue",
        max_rank,
        "rank_products",
    )


def best_known_products(product_revenue_df: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return the names of known products in the top revenue ranks."""
    return filter_top_ranks(
        _sum_known_revenue_by_name(product_revenue_df),
        "total_sales",
        max_rank,
        "sales_rank",
    )


def worst_known_products(product_revenue_df: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return the names of known, sold products in the bottom revenue ranks."""
    revenue_by_name_df = _sum_known_revenue_by_name(product_revenue_df)
    return filter_top_ranks(
        revenue_by_name_df, "total_sales", max_rank, "rank", lowest=True
    ).drop("rank")


def best_customers(customer_revenue_df: DataFrame, count: int = 10) -> DataFrame:
    """Return exactly the top `count` customers by revenue; unknown customers share a null key."""
    return get_top_n_rows(customer_revenue_df, "total_revenue", "customer_key", count)


def best_customer_levels(
    customer_revenue_df: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return all known customers in the top `max_rank` dense ranks by revenue."""
    known_customers_df = _filter_known_customers(
        customer_revenue_df
    ).withColumnsRenamed({"full_name": "customer_name", "total_revenue": "total_sales"})
    return filter_top_ranks(
        known_customers_df, "total_sales", max_rank, "sales_rank", dense=True
    )


def customers_with_fewest_orders(
    order_counts_df: DataFrame, count: int = 3
) -> DataFrame:
    """Return exactly the bottom `count` known, purchasing customers by order count."""
    return get_top_n_rows(
        _filter_known_customers(order_counts_df),
        "total_orders",
        "customer_key",
        count,
        lowest=True,
    )


def lowest_order_levels(order_counts_df: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return all known customers in the bottom `max_rank` dense ranks by order count.

    Because of ties, the result may include most customers.
    """
    return filter_top_ranks(
        _filter_known_customers(order_counts_df),
        "total_orders",
        max_rank,
        "order_level",
        lowest=True,
        dense=True,
    )


def order_count_histogram(order_counts_df: DataFrame) -> DataFrame:
    """Count customers by number of orders, treating all unknown customers as one."""
    return order_counts_df.groupBy("total_orders").agg(F.count("*").alias("customers"))


def rank_functions_compared(order_counts_df: DataFrame, count: int = 20) -> DataFrame:
    """Compare `row_number`, `rank` and `dense_rank` for the top `count` known customers by orders.

    A rank depends only on preceding rows, so ranking just the top rows gives their global ranks.
    """
    orders_window = Window.orderBy(score_sort_order("total_orders"))
    rank_columns = {
        "row_num": row_number().over(
            Window.orderBy(score_sort_order("total_orders"), "customer_key")
        ),
        "rnk": F.rank().over(orders_window),
        "dense_rnk": dense_rank().over(orders_window),
    }
    top_customers_df = get_top_n_rows(
        _filter_known_customers(order_counts_df), "total_orders", "customer_key", count
    )
    return top_customers_df.withColumns(
        {name: rank.cast("long") for name, rank in rank_columns.items()}
    )


def _sum_revenue_by_name(
    product_revenue_df: DataFrame, output_column: str = "total_revenue"
) -> DataFrame:
    return product_revenue_df.groupBy("product_name").agg(
        F.sum("total_revenue").alias(output_column)
    )


def _sum_known_revenue_by_name(product_revenue_df: DataFrame) -> DataFrame:
    return _sum_revenue_by_name(product_revenue_df.filter("known"), "total_sales")


def _filter_known_customers(customer_totals_df: DataFrame) -> DataFrame:
    return customer_totals_df.filter("customer_key IS NOT NULL")
