"""Entry points that run each analytics query directly against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    baskets,
    cohorts,
    estimates,
    exploration,
    margins,
    markets,
    rankings,
    segments,
    totals,
    trends,
)
from tallyhouse.plans.queries import (
    get_reporting_date,
    get_silver_layer,
    get_star_schema,
)


def eda_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories, subcategories and names of current products."""
    return exploration.product_hierarchy(get_star_schema(spark, data_dir))


def eda_order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order dates and the span between them."""
    return exploration.order_date_range(get_star_schema(spark, data_dir))


def eda_customer_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the birthdate and age of the oldest and youngest customers."""
    return exploration.customer_age_range(
        get_star_schema(spark, data_dir), get_reporting_date(spark)
    )


def eda_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, units, average price, lines, orders, products and customers in one row."""
    return exploration.measures(
        exploration.exact_measures(get_star_schema(spark, data_dir))
    )


def eda_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven KPIs as name/value rows."""
    return exploration.kpi_report(
        exploration.exact_measures(get_star_schema(spark, data_dir))
    )


def eda_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per country."""
    return exploration.customers_by(get_star_schema(spark, data_dir), "country")


def eda_customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per gender."""
    return exploration.customers_by(get_star_schema(spark, data_dir), "gender")


def eda_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and average cost per category."""
    return exploration.products_by_category(get_star_schema(spark, data_dir))


def eda_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per category."""
    return exploration.revenue_by_category(_product_revenue(spark, data_dir))


def eda_revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per customer."""
    return totals.customer_revenue(get_star_schema(spark, data_dir))


def eda_items_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per customer country."""
    return exploration.items_by_country(get_star_schema(spark, data_dir))


def rank_best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by revenue, with no extra rows for ties."""
    return rankings.best_products(_product_revenue(spark, data_dir))


def rank_best_products_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names in the top five revenue ranks, including unmatched sales."""
    return rankings.best_products_with_ties(_product_revenue(spark, data_dir))


def rank_best_matched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known products in the top five revenue ranks."""
    return rankings.best_known_products(_product_revenue(spark, data_dir))


def rank_worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom five sold product names by revenue, with no extra rows for ties."""
    return rankings.worst_products(_product_revenue(spark, data_dir))


def rank_worst_matched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known products in the bottom five revenue ranks."""
    return rankings.worst_known_products(_product_revenue(spark, data_dir))


def rank_best_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue, with no extra rows for ties."""
    return rankings.best_customers(
        totals.customer_revenue(get_star_schema(spark, data_dir))
    )


def rank_best_customer_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known customers in the top ten dense ranks by revenue."""
    return rankings.best_customer_levels(
        totals.customer_revenue(get_star_schema(spark, data_dir))
    )


def rank_bottom3_customers_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three purchasing customers with the fewest orders, with no extra rows for ties."""
    return rankings.customers_with_fewest_orders(
        totals.customer_orders(get_star_schema(spark, data_dir))
    )


def rank_lowest3_order_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known customers in the bottom three dense ranks by order count."""
    return rankings.lowest_order_levels(
        totals.customer_orders(get_star_schema(spark, data_dir))
    )


def rank_order_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of orders."""
    return rankings.order_count_histogram(
        totals.count_orders_by_customer_key(get_star_schema(spark, data_dir))
    )


def rank_functions_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare `row_number`, `rank` and `dense_rank` for the top twenty customers by order count."""
    return rankings.rank_functions_compared(
        totals.customer_orders(get_star_schema(spark, data_dir))
    )


def trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, distinct customers and units per month."""
    return trends.monthly_trend(get_star_schema(spark, data_dir))


def trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, distinct customers and units per year."""
    return trends.yearly_trend(get_star_schema(spark, data_dir))


def trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly sales."""
    return trends.compute_sales_growth(
        totals.monthly_sales(get_star_schema(spark, data_dir))
    )


def cumulative_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running sales total and the three-month moving average price."""
    return trends.running_total(totals.monthly_sales(get_star_schema(spark, data_dir)))


def cumulative_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date sales per month."""
    return trends.year_to_date(totals.monthly_sales(get_star_schema(spark, data_dir)))


def performance_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly sales with its average and its previous year."""
    return trends.yearly_performance(get_star_schema(spark, data_dir))


def segment_products_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per cost range."""
    return segments.products_by_cost(get_star_schema(spark, data_dir))


def segment_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in the VIP, Regular and New segments."""
    return segments.customers_by_spend(get_star_schema(spark, data_dir))


def customer_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer transitions between New, Regular and VIP from one month end to the next."""
    return segments.segment_migration(get_star_schema(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are repeatedly ordered together, with confidence and lift."""
    return baskets.find_frequent_product_pairs(get_star_schema(spark, data_dir))


def part_to_whole_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of total sales."""
    return segments.category_shares(_product_revenue(spark, data_dir))


def sales_by_year_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, units, orders and customers by year, country and category, with all subtotals."""
    return markets.sales_cube(get_star_schema(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per country and year, with their market shares."""
    return markets.top_products_per_market(get_star_schema(spark, data_dir))


def shipping_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days to ship and the number of order lines shipped late, per country and year."""
    return markets.shipping_times(get_star_schema(spark, data_dir))


def sales_by_age_group_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchasing customers, orders and sales by age group and gender."""
    return segments.sales_by_demographics(
        get_star_schema(spark, data_dir), get_reporting_date(spark)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly customer cohort that orders in each later month."""
    return cohorts.cohort_retention(get_star_schema(spark, data_dir))


def margin_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly margin per product, using the cost as of each order date."""
    return margins.margin_at_historic_cost(get_silver_layer(spark, data_dir))


def approx_customers_and_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall."""
    return estimates.estimate_customers_and_orders(get_star_schema(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of customer spend per country."""
    return estimates.spend_quantiles(get_star_schema(spark, data_dir))


def _product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.product_revenue(get_star_schema(spark, data_dir))
