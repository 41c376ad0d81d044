"""Product, customer and sales segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit, when, zeroifnull

from tallyhouse.analytics.exploration import revenue_by_category
from tallyhouse.functions.dates import month_start, calendar_years_between
from tallyhouse.functions.numbers import bucketize, exact_ratio, round_to_two_decimals
from tallyhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from tallyhouse.plans.reports import VIP_SPENDING_THRESHOLD, age_group, customer_segment
from tallyhouse.plans.star import HAS_ORDER_DATE, Star, make_aggregator
from tallyhouse.runtime import materialize, union_all

# Cost ranges as (inclusive upper bound, label), and the label for costs above the last bound.
COST_RANGES = ((99, "Below 100"), (500, "100-500"), (1000, "501-1000"))
TOP_COST_RANGE = "Above 1000"


def products_by_cost(star: Star) -> DataFrame:
    """Count products per cost range."""
    cost_range = bucketize(col("cost"), COST_RANGES, TOP_COST_RANGE).alias("cost_range")
    grouped_products = star.dimension(PRODUCTS, "cost").groupBy(cost_range)
    return grouped_products.agg(count("*").alias("total_products"))


def customers_by_spend(
    star: Star, vip_spending: int = VIP_SPENDING_THRESHOLD
) -> DataFrame:
    """Count known customers in each segment of the customer report.

    As in the report, unknown customers are assigned a segment as one group. They add 0 to its count.
    """
    history_aggregator = make_aggregator(
        "sum(sales_amount) AS total_sales",
        "min(order_date) AS first_day",
        "max(order_date) AS last_day",
        where=HAS_ORDER_DATE,
    )
    segment = customer_segment(vip_spending)
    return (
        star.per(CUSTOMERS, history_aggregator)
        .groupBy(when(col("known"), segment).alias("known_segment"))
        .agg(
            expr("sum(total_sales) AS total_sales"),
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
            expr("count_if(known) AS customers"),
        )
        .groupBy(coalesce("known_segment", segment).alias("customer_segment"))
        .agg(F.sum("customers").alias("total_customers"))
    )


def segment_migration(
    star: Star, vip_spending: int = VIP_SPENDING_THRESHOLD
) -> DataFrame:
    """Aggregate known customers and their sales by month, starting segment and ending segment.

    A customer's segment only changes in months with orders, so only those are computed per customer.
    Inactive customer counts are derived from running totals of transitions, a few rows per month.
    """
    monthly_aggregator = make_aggregator(
        "sum(sales_amount) AS sales",
        by=[month_start("order_date").alias("order_month")],
        where=HAS_ORDER_DATE,
    )
    customer_window = Window.partitionBy("customer_key").orderBy("order_month")
    cumulative_columns = {
        "total_sales": F.sum("sales").over(customer_window),
        "first_day": F.min("order_month").over(customer_window),
        "last_day": col("order_month"),
    }
    group_keys = ("order_month", "from_segment", "to_segment")
    transitions_df = materialize(
        star.per(CUSTOMERS, monthly_aggregator, "customer_key")
        .filter("known")
        .withColumns(cumulative_columns)
        .withColumn("to_segment", customer_segment(vip_spending))
        .withColumn("from_segment", lag("to_segment").over(customer_window))
        .groupBy(*group_keys)
        .agg(count("*").alias("customers"), F.sum("sales").alias("sales")),
        "segment-moves",
    )
    segment_size_sql = (
        "sum(arrived - departed) OVER (PARTITION BY segment ORDER BY order_month)"
    )
    inactive_df = (
        transitions_df.selectExpr(
            "*", "explode(array('New', 'Regular', 'VIP')) AS segment"
        )
        .groupBy("order_month", "segment")
        .agg(
            expr("sum(if(to_segment = segment, customers, 0)) AS arrived"),
            expr("sum(if(from_segment = segment, customers, 0)) AS departed"),
        )
        .selectExpr(
            "order_month", "segment", "segment", f"{segment_size_sql} - arrived"
        )
        .toDF(*group_keys, "customers")
    )
    return (
        union_all([transitions_df, inactive_df.filter("customers > 0")])
        .groupBy(*group_keys)
        .agg(
            F.sum("customers").alias("total_customers"),
            zeroifnull(F.sum("sales")).alias("month_sales"),
        )
    )


def sales_by_demographics(star: Star, today: date) -> DataFrame:
    """Aggregate known customers, dated orders and sales by the report's age groups and gender."""
    history_aggregator = make_aggregator(
        "count(DISTINCT order_number) AS orders",
        "sum(sales_amount) AS sales",
        where=HAS_ORDER_DATE,
    )
    return (
        star.per(CUSTOMERS, history_aggregator, "birthdate", "gender")
        .filter("known")
        .groupBy(
            age_group(calendar_years_between("birthdate", lit(today))).alias(
                "age_group"
            ),
            "gender",
        )
        .agg(
            count("*").alias("total_customers"),
            F.sum("orders").alias("total_orders"),
            F.sum("sales").alias("total_sales"),
        )
    )


def category_shares(product_revenue_df: DataFrame) -> DataFrame:
    """Compute each category's sales as a percentage of total sales."""
    category_sales_df = revenue_by_category(product_revenue_df).toDF(
        "category", "total_sales"
    )
    pct_numerator = col("total_sales").cast("decimal(20,0)") * 100
    return (
        category_sales_df.withColumn(
            "overall_sales", category_sales_df.agg(F.sum("total_sales")).scalar()
        )
        .withColumn(
            "pct_of_total",
            round_to_two_decimals(exact_ratio(pct_numerator, col("overall_sales"))),
        )
        .withColumn(
            "pct_of_total_label", expr("concat(CAST(pct_of_total AS STRING), '%')")
        )
    )
