"""Customer retention by monthly cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.dates import month_start, calendar_months_between
from tallyhouse.functions.numbers import percent
from tallyhouse.plans.dimensions import CUSTOMERS
from tallyhouse.plans.star import HAS_ORDER_DATE, Star


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention of known customers, grouped into cohorts by first order month.

    Months in which a cohort placed no orders are omitted. Both windows run over monthly
    aggregates, so their partition sizes are bounded by the number of months.
    """
    activity_df = (
        star.per(CUSTOMERS, _aggregate_monthly_activity)
        .filter("known")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("sales").alias("total_sales"))
    )
    active_customers = col("active_customers")
    cohort_size = F.max(active_customers).over(Window.partitionBy("cohort_month"))
    return activity_df.withColumn(
        "retention_pct", percent(active_customers, cohort_size)
    )


def _aggregate_monthly_activity(sales: DataFrame, customer: str) -> DataFrame:
    return (
        sales.filter(HAS_ORDER_DATE)
        .groupBy(customer, month_start("order_date").alias("month"))
        .agg(F.sum("sales_amount").alias("sales"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(customer)))
    )
