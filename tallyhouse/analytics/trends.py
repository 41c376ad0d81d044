"""Time-series sales analytics: trends, growth, running totals and yearly product performance.

Windows run over aggregates only. Cleaning restricts order dates to 1900 through 2050, so a window
over all months has at most 1,801 rows and a per-product yearly window at most 151, regardless of
the size of the fact table. Periods without sales have no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    nvl2,
    when,
    year,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import exact_ratio, percent, round_to_two_decimals
from tallyhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from tallyhouse.plans.star import HAS_ORDER_DATE, Star, make_aggregator


def monthly_trend(star: Star) -> DataFrame:
    """Return total sales, distinct customers and quantity per month."""
    return _aggregate_by_period(star, "order_month", month_start("order_date"))


def yearly_trend(star: Star) -> DataFrame:
    """Return total sales, distinct customers and quantity per year."""
    return _aggregate_by_period(star, "order_year", order_year())


def compute_sales_growth(monthly_sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth by calendar month."""
    sales = col("monthly_sales")
    month_window = Window.orderBy(expr("year(order_month) * 12 + month(order_month)"))
    prev_month_sales = F.max(sales).over(month_window.rangeBetween(-1, -1))
    prev_year_sales = F.max(sales).over(month_window.rangeBetween(-12, -12))
    return monthly_sales.select(
        "order_month",
        sales.alias("total_sales"),
        prev_month_sales.alias("prev_month_sales"),
        percent(sales - prev_month_sales, prev_month_sales).alias("mom_pct"),
        prev_year_sales.alias("prev_year_sales"),
        percent(sales - prev_year_sales, prev_year_sales).alias("yoy_pct"),
    )


def running_total(monthly_sales: DataFrame) -> DataFrame:
    """Compute cumulative sales and a moving average of mean price over three months with sales."""
    month_window = Window.orderBy("order_month")
    moving_avg = avg("mean_price").over(month_window.rowsBetween(-2, Window.currentRow))
    return monthly_sales.select(
        "order_month",
        "monthly_sales",
        F.sum("monthly_sales").over(month_window).alias("running_total_sales"),
        # Round to 15 places first to recover exact halves lost to truncated repeating decimals.
        round_to_two_decimals(F.round(moving_avg, 15)).alias("moving_avg_price_3m"),
    )


def year_to_date(monthly_sales: DataFrame) -> DataFrame:
    """Compute calendar year-to-date sales for each month."""
    ytd_window = Window.partitionBy(year("order_month")).orderBy("order_month")
    ytd_sales = F.sum("monthly_sales").over(ytd_window).alias("ytd_sales")
    return monthly_sales.select("order_month", "monthly_sales", ytd_sales)


def yearly_performance(star: Star) -> DataFrame:
    """Compare each product name's yearly sales to its average and its previous year with sales."""
    yearly_agg = make_aggregator(
        "sum(sales_amount) AS sales", by=[order_year()], where=HAS_ORDER_DATE
    )
    yearly_sales_df = (
        star.per(PRODUCTS, yearly_agg, "product_name")
        .groupBy("order_year", "product_name")
        .agg(F.sum("sales").alias("current_sales"))
    )
    sales = col("current_sales")
    product_window = Window.partitionBy("product_name")
    comparison_df = yearly_sales_df.withColumns(
        {
            "mean": exact_ratio(
                F.sum(sales).over(product_window), count(sales).over(product_window)
            ),
            "py_sales": lag(sales).over(product_window.orderBy("order_year")),
        }
    )
    avg_sales = col("mean")
    prev_sales = col("py_sales")
    diff_from_avg = sales - avg_sales
    diff_from_prev = sales - prev_sales
    change_label = _label_by_sign(diff_from_prev, "Increase", "Decrease", "No Change")
    return comparison_df.select(
        *yearly_sales_df.columns,
        round_to_two_decimals(avg_sales).alias("avg_sales"),
        diff_from_avg.cast("double").alias("diff_avg"),
        _label_by_sign(diff_from_avg, "Above Avg", "Below Avg", "Avg").alias(
            "avg_change"
        ),
        prev_sales,
        diff_from_prev.alias("diff_py"),
        nvl2(prev_sales, change_label, lit("No Prior Year")).alias("py_change"),
    )


def order_year() -> Column:
    """Return the year of `order_date`, aliased as `order_year`."""
    return expr("CAST(year(order_date) AS BIGINT) AS order_year")


def _aggregate_by_period(star: Star, alias: str, period: Column) -> DataFrame:
    agg_exprs = ("sum(sales_amount) AS sales", "sum(quantity) AS units")
    per_customer_df = star.per(
        CUSTOMERS,
        make_aggregator(*agg_exprs, by=[period.alias(alias)], where=HAS_ORDER_DATE),
    )
    return per_customer_df.groupBy(alias).agg(
        F.sum("sales").alias("total_sales"),
        count_if("known").alias("total_customers"),
        F.sum("units").alias("total_quantity"),
    )


def _label_by_sign(
    difference: Column, positive: str, negative: str, default: str
) -> Column:
    return (
        when(difference > 0, positive).when(difference < 0, negative).otherwise(default)
    )
