"""Sales by year and customer country, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, rank

from tallyhouse.analytics.trends import order_year
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.subtotals import compute_subtotals
from tallyhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from tallyhouse.plans.star import HAS_ORDER_DATE, Star, make_aggregator


def sales_cube(star: Star) -> DataFrame:
    """Compute sales, units, orders and customers by year, country and category, with all subtotals."""
    return compute_subtotals(
        star.sales("customer_key", "country", "category").select("*", order_year()),
        attributes={"year": "order_year", "country": "country", "category": "category"},
        sums={"total_sales": "sales_amount", "total_quantity": "quantity"},
        distinct_counts={
            "total_orders": "order_number",
            "total_customers": "customer_key",
        },
    )


def top_products_per_market(star: Star, max_rank: int = 5) -> DataFrame:
    """Return the best-selling known products per country and year, with ties and market shares."""
    market_aggregator = make_aggregator(
        "sum(sales_amount) AS total_sales",
        by=["country", order_year()],
        where=f"{HAS_ORDER_DATE} AND sales_amount IS NOT NULL",
    )
    columns = ("country", "product_key", "product_name")
    product_sales_df = star.per(PRODUCTS, market_aggregator, *columns).filter("known")
    # Compute totals separately from the ranking: a window sum would shuffle each whole market to
    # one task, whereas a rank filter on its own is also applied before the shuffle.
    market_totals_df = (
        product_sales_df.groupBy("country", "order_year")
        .sum("total_sales")
        .toDF("market_country", "market_year", "market_sales")
    )
    market_window = Window.partitionBy("country", "order_year").orderBy(
        desc("total_sales")
    )
    ranked_df = product_sales_df.withColumn("sales_rank", rank().over(market_window))
    return (
        ranked_df.filter(col("sales_rank") <= max_rank)
        .join(
            market_totals_df,
            expr("country <=> market_country AND order_year <=> market_year"),
        )
        .select(
            "country",
            "order_year",
            "product_key",
            "product_name",
            "total_sales",
            col("sales_rank").cast("long"),
            percent(col("total_sales"), col("market_sales")).alias("pct_of_market"),
        )
    )


def shipping_times(star: Star) -> DataFrame:
    """Summarize shipping times per country and year, excluding lines with null or invalid dates."""
    shipping_aggregator = make_aggregator(
        "count(*) AS lines",
        "sum(datediff(shipping_date, order_date)) AS days",
        "max(datediff(shipping_date, order_date)) AS longest",
        "count_if(shipping_date > due_date) AS late",
        by=[order_year()],
        where="shipping_date >= order_date",
    )
    return (
        star.per(CUSTOMERS, shipping_aggregator, "country")
        .groupBy("country", "order_year")
        .agg(
            expr("sum(lines) AS shipped_lines"),
            expr("sum(days) / sum(lines) AS avg_days_to_ship"),
            expr("bigint(max(longest)) AS max_days_to_ship"),
            expr("sum(late) AS shipped_after_due"),
        )
    )
