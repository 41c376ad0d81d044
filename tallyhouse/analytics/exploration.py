"""Exploratory analysis of the star schema: dimension values, date ranges, KPIs and breakdowns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from tallyhouse.functions.dates import calendar_months_between, calendar_years_between
from tallyhouse.functions.numbers import exact_ratio, round_to_two_decimals
from tallyhouse.plans.dimensions import CUSTOMERS, PRODUCTS, DimensionSpec
from tallyhouse.plans.star import Star, make_aggregator

# Measures included in the KPI report, mapped to their display labels.
KPI_LABELS = {
    "total_sales": "Total Sales",
    "total_quantity": "Total Quantity",
    "avg_price": "Average Price",
    "total_orders": "Total Orders",
    "total_products": "Total Products",
    "total_customers": "Total Customers",
    "total_ordering_customers": "Ordering Customers",
}


def product_hierarchy(star: Star) -> DataFrame:
    """Return the distinct category, subcategory and name combinations of current products."""
    return star.dimension(
        PRODUCTS, "category", "subcategory", "product_name"
    ).distinct()


def order_date_range(star: Star) -> DataFrame:
    """Return the first and last order dates and the calendar years and months between them."""
    first_date = F.min("order_date")
    last_date = F.max("order_date")
    return star.lines().agg(
        first_date.alias("first_order_date"),
        last_date.alias("last_order_date"),
        calendar_years_between(first_date, last_date).alias("order_range_years"),
        calendar_months_between(first_date, last_date).alias("order_range_months"),
    )


def customer_age_range(star: Star, today: date) -> DataFrame:
    """Return the birthdate and age, in calendar years, of the oldest and youngest customers."""
    min_birthdate = F.min("birthdate")
    max_birthdate = F.max("birthdate")
    return star.dimension(CUSTOMERS, "birthdate").agg(
        min_birthdate.alias("oldest_birthdate"),
        calendar_years_between(min_birthdate, lit(today)).alias("oldest_age"),
        max_birthdate.alias("youngest_birthdate"),
        calendar_years_between(max_birthdate, lit(today)).alias("youngest_age"),
    )


def exact_measures(star: Star) -> DataFrame:
    """Return the summary measures as a single row, with the average price as a decimal."""
    customer_aggregator = make_aggregator(
        "sum(sales_amount) AS sales",
        "sum(quantity) AS units",
        "sum(price) AS prices",
        "count(price) AS priced_lines",
        "count(order_number) AS numbered_lines",
    )
    sales_totals_df = star.per(CUSTOMERS, customer_aggregator).agg(
        F.sum("sales").alias("total_sales"),
        F.sum("units").alias("total_quantity"),
        exact_ratio(F.sum("prices"), F.sum("priced_lines")).alias("avg_price"),
        zeroifnull(F.sum("numbered_lines")).alias("total_order_lines"),
        count_if("known").alias("total_ordering_customers"),
    )
    return sales_totals_df.select(
        *sales_totals_df.columns[:-1],
        star.lines().agg(count_distinct("order_number")).scalar().alias("total_orders"),
        _count_dimension_rows(star, PRODUCTS).alias("total_products"),
        _count_dimension_rows(star, CUSTOMERS).alias("total_customers"),
        "total_ordering_customers",
    )


def measures(measures_df: DataFrame) -> DataFrame:
    """Return the `exact_measures` row with the average price cast to double."""
    return measures_df.withColumn("avg_price", col("avg_price").cast("double"))


def kpi_report(measures_df: DataFrame) -> DataFrame:
    """Unpivot the KPIs from `exact_measures` into name/value rows."""
    kpi_columns = [
        round_to_two_decimals(col(name)).alias(label)
        for name, label in KPI_LABELS.items()
    ]
    return measures_df.unpivot([], kpi_columns, "measure_name", "measure_value")


def customers_by(star: Star, attribute: str) -> DataFrame:
    """Count customer rows for each value of `attribute`."""
    grouped_customers = star.dimension(CUSTOMERS, attribute).groupBy(attribute)
    return grouped_customers.agg(count("*").alias("total_customers"))


def products_by_category(star: Star) -> DataFrame:
    """Return the product count and average cost per category."""
    grouped_products = star.dimension(PRODUCTS, "category", "cost").groupBy("category")
    avg_cost = round_to_two_decimals(exact_ratio(F.sum("cost"), count("cost")))
    return grouped_products.agg(
        count("*").alias("total_products"), avg_cost.alias("avg_cost")
    )


def revenue_by_category(product_revenue_df: DataFrame) -> DataFrame:
    """Sum revenue per category, grouping unknown and uncategorized products under null."""
    return product_revenue_df.groupBy("category").agg(
        F.sum("total_revenue").alias("total_revenue")
    )


def items_by_country(star: Star) -> DataFrame:
    """Sum units sold, net of returns, per customer country."""
    customer_units_df = star.per(
        CUSTOMERS, make_aggregator("sum(quantity) AS units"), "country"
    )
    return customer_units_df.groupBy("country").agg(
        F.sum("units").alias("total_sold_items")
    )


def _count_dimension_rows(star: Star, dimension: DimensionSpec) -> Column:
    """Return a dimension's row count as a scalar subquery. Each row has a unique key."""
    return star.dimension(dimension, dimension.business_key).agg(count("*")).scalar()
