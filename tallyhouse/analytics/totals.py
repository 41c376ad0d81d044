"""Shared fact table aggregates used by most analyses.

Analyses take these as arguments, so a job that runs many of them scans the fact table once per
aggregate rather than once per analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import exact_ratio
from tallyhouse.functions.text import full_name
from tallyhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from tallyhouse.plans.star import HAS_ORDER_DATE, Star, make_aggregator

_CUSTOMER_COLUMNS = ("customer_key", "first_name", "last_name")
_REVENUE = make_aggregator("sum(sales_amount) AS total_revenue")
_ORDERS = make_aggregator("count(DISTINCT order_number) AS total_orders")


def product_revenue(star: Star) -> DataFrame:
    """Return `total_revenue` for each sold product, with its name, category and `known` flag."""
    revenue_df = star.per(PRODUCTS, _REVENUE, "product_name", "category")
    return revenue_df.select("known", "product_name", "category", "total_revenue")


def customer_revenue(star: Star) -> DataFrame:
    """Return `full_name` and `total_revenue` per customer; unknown customers share a null key."""
    return (
        star.per(CUSTOMERS, _REVENUE, *_CUSTOMER_COLUMNS)
        .groupBy("customer_key", full_name().alias("full_name"))
        .agg(F.sum("total_revenue").alias("total_revenue"))
    )


def customer_orders(star: Star) -> DataFrame:
    """Return `full_name` and `total_orders` per customer; unknown customers share a null key."""
    order_counts_df = star.per(
        CUSTOMERS, _ORDERS, *_CUSTOMER_COLUMNS, repeats_matter=False
    )
    return order_counts_df.select(
        "customer_key", full_name().alias("full_name"), "total_orders"
    )


def count_orders_by_customer_key(star: Star) -> DataFrame:
    """Return `total_orders` per fact table `customer_key`; unknown customers share a null key."""
    return _ORDERS(star.sales("customer_key"), "customer_key")


def monthly_sales(star: Star) -> DataFrame:
    """Return `monthly_sales` and `mean_price` for each `order_month` that has sales."""
    grouped_sales = (
        star.sales()
        .filter(HAS_ORDER_DATE)
        .groupBy(month_start("order_date").alias("order_month"))
    )
    return grouped_sales.agg(
        F.sum("sales_amount").alias("monthly_sales"),
        exact_ratio(F.sum("price"), count("price")).alias("mean_price"),
    )
