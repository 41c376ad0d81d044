"""Approximate metrics from fixed-size sketches, for dashboards where exact ones are too costly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.plans.dimensions import CUSTOMERS
from tallyhouse.plans.star import HAS_ORDER_DATE, Star, make_aggregator

# 2**15 HyperLogLog registers give a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PERCENTILES = (25, 50, 75, 90, 99)


def estimate_customers_and_orders(star: Star) -> DataFrame:
    """Count order lines and estimate distinct customers and orders per month, per year and overall.

    Monthly HLL sketches are built in one pass over the fact table and merged for longer periods,
    so only sketches are shuffled and a customer active in several months is counted once.
    """
    sales_df = star.sales("customer_key").filter(HAS_ORDER_DATE)
    monthly_sketches_df = sales_df.groupBy(
        month_start("order_date").alias("month")
    ).agg(
        count("*").alias("lines"),
        _build_hll_sketch("customer_key"),
        _build_hll_sketch("order_number"),
    )
    periods_sql = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL)"
    return (
        monthly_sketches_df.selectExpr(
            "*", f"{periods_sql} AS (period_level, period_start)"
        )
        .groupBy("period_level", "period_start")
        .agg(
            F.sum("lines").alias("order_lines"),
            hll_sketch_estimate(hll_union_agg("customer_key")).alias(
                "approx_customers"
            ),
            hll_sketch_estimate(hll_union_agg("order_number")).alias("approx_orders"),
        )
    )


def spend_quantiles(star: Star, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """Estimate percentiles of total spend per known customer, by country."""
    spend_aggregator = make_aggregator(
        "sum(sales_amount) AS total_sales", where=HAS_ORDER_DATE
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        star.per(CUSTOMERS, spend_aggregator, "country")
        .filter("known AND total_sales IS NOT NULL")
        .groupBy("country")
        .agg(
            count("*").alias("customers"),
            percentile_approx("total_sales", probabilities, QUANTILE_ACCURACY).alias(
                "spend"
            ),
        )
    )
    percentile_array = (
        lit(list(percentiles)).cast("array<bigint>").alias("percentile_no")
    )
    exploded_df = quantiles_df.select(
        "country", "customers", inline(arrays_zip(percentile_array, "spend"))
    )
    return exploded_df.select("country", "percentile_no", "customers", "spend")


def _build_hll_sketch(column_name: str) -> Column:
    # Hash first, because the sketch would otherwise ignore empty strings.
    hashed_value = when(isnotnull(column_name), xxhash64(column_name))
    return hll_sketch_agg(hashed_value, HLL_LG_CONFIG_K).alias(column_name)
