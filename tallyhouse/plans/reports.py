"""The customer and product reports.

Each report aggregates the fact table by surrogate key before joining the dimension. This keeps
name columns out of the shuffle and gives the join one row per key regardless of order volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    isnotnull,
    lit,
    nullifzero,
    nvl2,
    when,
    zeroifnull,
)

from tallyhouse import schemas
from tallyhouse.functions.dates import calendar_months_between, calendar_years_between
from tallyhouse.functions.numbers import bucketize, exact_ratio, round_to_two_decimals
from tallyhouse.functions.text import full_name
from tallyhouse.operators.distinct import totals_by_pairs, totals_by_sets
from tallyhouse.operators.ranking import score_sort_order, get_top_n_rows
from tallyhouse.operators.sizing import shuffled
from tallyhouse.plans.dimensions import (
    CUSTOMERS,
    SURROGATE_KEYS,
    PRODUCTS,
    DimensionSpec,
)
from tallyhouse.plans.star import HAS_ORDER_DATE, Star, StoredStar, make_aggregator
from tallyhouse.runtime import union_all

CUSTOMER_ATTRIBUTES = ("customer_number", "first_name", "last_name", "birthdate")
PRODUCT_ATTRIBUTES = ("product_name", "category", "subcategory")
REPORT_COLUMNS = (*SURROGATE_KEYS, *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES)
REPORT_MEASURES = ("order_number", "order_date", "sales_amount", "quantity")

# Customers with a lifespan of at least this many months are established. Established customers
# who spend more than the threshold are VIPs.
MIN_ESTABLISHED_MONTHS = 12
VIP_SPENDING_THRESHOLD = 5000

# Buckets as (inclusive upper bound, label), plus the label for values above the last bound.
AGE_GROUPS = ((19, "Under 20"), (29, "20-29"), (39, "30-39"), (49, "40-49"))
OLDEST_AGE_GROUP = "50 and above"
PERFORMANCE_TIERS = ((90000, "Low Performance"), (130000, "Mid Performance"))
TOP_PERFORMANCE_TIER = "High Performance"

# The selling price report uses its own tiers. The lower bound is inclusive for mid-range and
# exclusive for high performers.
MID_RANGE_SALES = 10000
HIGH_PERFORMER_SALES = 50000


def customer_segment(vip_spending: int = VIP_SPENDING_THRESHOLD) -> Column:
    """Classify customers as VIP, Regular or New using `first_day`, `last_day` and `total_sales`."""
    is_established = (
        calendar_months_between("first_day", "last_day") >= MIN_ESTABLISHED_MONTHS
    )
    spending_segment = bucketize(col("total_sales"), [(vip_spending, "Regular")], "VIP")
    return when(is_established & isnotnull("total_sales"), spending_segment).otherwise(
        "New"
    )


def age_group(age: Column) -> Column:
    """Bucket an age into its age group, or Unknown if null."""
    return nvl2(age, bucketize(age, AGE_GROUPS, OLDEST_AGE_GROUP), lit("Unknown"))


def customer_report(
    star: Star, today: date, vip_spending: int = VIP_SPENDING_THRESHOLD
) -> DataFrame:
    """Return one row per customer with dated sales; unmatched customers share one null-key row."""
    history_df = _aggregate_sales_history(
        star, CUSTOMERS, CUSTOMER_ATTRIBUTES, today, total_products="product_key"
    )
    age = calendar_years_between("birthdate", lit(today))
    report_df = history_df.fillna("", ["first_name", "last_name"]).withColumns(
        {
            "customer_name": full_name(),
            "age": age,
            "age_group": age_group(age),
            "customer_segment": customer_segment(vip_spending),
            "last_order_date": col("last_day"),
            "avg_order_value": _avg_order_value(),
            "avg_monthly_spend": _monthly_average("total_sales"),
        }
    )
    return report_df.selectExpr(*schemas.GOLD["report_customers"].names)


def product_report(
    star: Star, today: date, tiers: Sequence[tuple[int, str]] = PERFORMANCE_TIERS
) -> DataFrame:
    """Return one row per product with dated sales, excluding unmatched products."""
    history_df = _aggregate_sales_history(
        star, PRODUCTS, PRODUCT_ATTRIBUTES, today, total_customers="customer_key"
    )
    report_df = history_df.filter("product_key IS NOT NULL").withColumns(
        {
            "product_segment": bucketize(
                col("total_sales"), tiers, TOP_PERFORMANCE_TIER
            ),
            "last_sale_date": col("last_day"),
            "avg_order_revenue": _avg_order_value(),
            "avg_monthly_orders": _monthly_average("total_orders"),
            "avg_monthly_sales": _monthly_average("total_sales"),
        }
    )
    return report_df.selectExpr(*schemas.GOLD["report_products"].names)


def build_selling_price_report(
    star: Star,
    mid_threshold: int = MID_RANGE_SALES,
    high_threshold: int = HIGH_PERFORMER_SALES,
) -> DataFrame:
    """Report each sold product's cost, average unit price across order lines, and sales tier."""
    aggregator = make_aggregator(
        "sum(sales_amount) AS total_sales",
        "avg(try_divide(sales_amount, quantity)) AS avg_selling_price",
        where=HAS_ORDER_DATE,
    )
    product_cols = ("product_key", "product_name", "cost")
    total_sales = col("total_sales")
    tier = (
        when(total_sales > high_threshold, "High-Performer")
        .when(total_sales >= mid_threshold, "Mid-Range")
        .otherwise("Low-Performer")
    )
    return (
        star.per(PRODUCTS, aggregator, *product_cols)
        .filter("known")
        .select(
            *product_cols,
            "total_sales",
            "avg_selling_price",
            tier.alias("product_segment"),
        )
    )


def normalize_report(report_df: DataFrame, entity: str) -> DataFrame:
    """Project the "customer" or "product" report onto a common schema."""
    return report_df.selectExpr(
        f"'report_{entity}s' AS report_name",
        f"{entity}_key AS entity_key",
        f"{entity}_name AS entity_name",
        f"{entity}_segment AS segment",
        "total_orders",
        "total_sales",
    )


def get_top_report_rows(
    customers_df: DataFrame, products_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` rows by total sales from each of the two reports."""
    rank_window = Window.orderBy(
        score_sort_order("total_sales"), asc_nulls_last("entity_key")
    )
    row_number = F.row_number().over(rank_window).cast("long").alias("row_num")
    return union_all(
        get_top_n_rows(report_df, "total_sales", "entity_key", limit).select(
            "report_name", row_number, *report_df.columns[1:]
        )
        for report_df in (
            normalize_report(customers_df, "customer"),
            normalize_report(products_df, "product"),
        )
    )


def _aggregate_sales_history(
    star: Star,
    spec: DimensionSpec,
    attributes: Sequence[str],
    today: date,
    **distinct_counts: str,
) -> DataFrame:
    """Aggregate the metrics shared by both reports per surrogate key, then join `attributes`.

    `distinct_counts` maps additional metric names to the columns whose distinct values they count.
    """
    star = star.prepared(*SURROGATE_KEYS, *attributes)
    agg_exprs = (
        "sum(sales_amount) AS total_sales",
        "sum(quantity) AS total_quantity",
        "min(order_date) AS first_day",
        "max(order_date) AS last_day",
    )
    duration_exprs = {
        "lifespan": calendar_months_between("first_day", "last_day"),
        "recency": calendar_months_between("last_day", lit(today)),
    }
    # Surrogate keys start at 1, so 0 is a safe sentinel for null join keys.
    sales_df = (
        star.sales(*SURROGATE_KEYS)
        .filter(HAS_ORDER_DATE)
        .withColumn("member", zeroifnull(spec.key))
    )
    dim_df = star.dimension(spec, spec.key, *attributes).withColumnRenamed(
        spec.key, "member"
    )
    # Unless the fact table is stored, every additional pass would recompute its dimension joins.
    compute_totals = totals_by_sets if isinstance(star, StoredStar) else totals_by_pairs
    return (
        compute_totals(
            sales_df,
            "member",
            agg_exprs,
            {"total_orders": "order_number", **distinct_counts},
        )
        .withColumns(duration_exprs)
        .join(shuffled(dim_df), "member", "left")
        .withColumn(spec.key, nullifzero("member"))
    )


def _avg_order_value() -> Column:
    total_orders = col("total_orders")
    return round_to_two_decimals(
        when(total_orders > 0, exact_ratio(col("total_sales"), total_orders)).otherwise(
            0
        )
    )


def _monthly_average(total_col: str) -> Column:
    """Divide `total_col` by the lifespan in months, using a minimum of one month."""
    return round_to_two_decimals(
        exact_ratio(col(total_col), greatest("lifespan", lit(1)))
    )
