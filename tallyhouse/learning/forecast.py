"""Forecast monthly sales per category for one calendar year.

The annual total is the previous year's total plus a damped least-squares trend. It is allocated
to months by their historical seasonal shares, with recent years weighted more heavily. Outliers,
such as a bulk order, are capped first so that they are not predicted to recur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lit,
    median,
    regr_slope,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.plans.dimensions import PRODUCTS
from tallyhouse.plans.star import HAS_ORDER_DATE, Star, make_aggregator

HISTORY_YEARS = 4
# Growth tends to level off, so only this fraction of the trend is extrapolated.
TREND_DAMPING = 0.5
# Weight of a year's seasonal pattern relative to the following year's.
SEASON_DECAY = 0.6
# Cap monthly sales at this multiple of the larger of the year's and the calendar month's medians.
PEAK_FACTOR = 3


def forecast_sales(
    star: Star, year: int, history_years: int = HISTORY_YEARS
) -> DataFrame:
    """Return monthly forecast, flat baseline and actual sales for categories sold before `year`."""
    month = month_start("order_date").alias("order_month")
    aggregate_by_month = make_aggregator(
        "sum(sales_amount) AS sales", by=[month], where=HAS_ORDER_DATE
    )
    monthly_sales = (
        star.per(PRODUCTS, aggregate_by_month, "category")
        .groupBy("category", "order_month")
        .agg(F.sum("sales").alias("sales"))
    )
    return forecast_from_monthly_sales(monthly_sales, year, history_years)


def forecast_from_monthly_sales(
    monthly_sales: DataFrame, year: int, history_years: int = HISTORY_YEARS
) -> DataFrame:
    """Compute the `forecast_sales` result from `sales` per `category` and `order_month`.

    All categories are fitted at once, using window functions over a few dozen months each.
    """
    series = _fill_missing_months(monthly_sales, year, history_years).selectExpr(
        "*",
        f"{year} - year(order_month) AS years_ago",
        f"if(year(order_month) < {year}, sales, NULL) AS past_sales",
    )
    years_ago = col("years_ago")
    past_sales = col("past_sales")
    capped_sales = col("steady_sales")
    category_window = Window.partitionBy("category")
    year_window = Window.partitionBy("category", years_ago)
    month_window = Window.partitionBy("category", F.month("order_month"))
    typical_sales = greatest(
        median(past_sales).over(year_window), median(past_sales).over(month_window)
    )
    is_outlier = (typical_sales > 0) & (past_sales > PEAK_FACTOR * typical_sales)
    capped_sales_expr = when(is_outlier, PEAK_FACTOR * typical_sales).otherwise(
        past_sales
    )

    weighted_sales = greatest(capped_sales, lit(0)) * F.pow(SEASON_DECAY, years_ago)
    level = F.sum(when(years_ago == 1, capped_sales)).over(category_window)
    trend = zeroifnull(regr_slope("year_total", -years_ago).over(category_window))
    seasonal_share = try_divide(
        F.sum(weighted_sales).over(month_window),
        F.sum(weighted_sales).over(category_window),
    )
    forecast = greatest((level + TREND_DAMPING * trend) * seasonal_share, lit(0.0))
    return (
        series.withColumn("steady_sales", capped_sales_expr)
        .withColumn("year_total", F.sum(capped_sales).over(year_window))
        .select(
            "category",
            "order_month",
            col("sales").alias("actual_sales"),
            avg(past_sales).over(category_window).alias("baseline_sales"),
            forecast.alias("forecast_sales"),
        )
        .filter(F.year("order_month") == year)
    )


def _fill_missing_months(
    monthly_sales: DataFrame, year: int, history_years: int
) -> DataFrame:
    """Return every month of the history period and of `year`, filling missing sales with 0."""
    months_sql = f"sequence(DATE '{year - history_years}-01-01', DATE '{year}-12-01', INTERVAL 1 MONTH)"
    return (
        monthly_sales.groupBy("category")
        .agg(
            expr("min(year(order_month)) AS first_year"),
            expr(
                "map_from_entries(collect_list(struct(order_month, sales))) AS by_month"
            ),
        )
        .filter(col("first_year") < year)
        .selectExpr("category", "by_month", f"explode({months_sql}) AS order_month")
        .selectExpr(
            "category", "order_month", "zeroifnull(by_month[order_month]) AS sales"
        )
    )
