"""Data quality checks for the star schema and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import differs_from_product
from tallyhouse.operators.profile import row_count
from tallyhouse.plans.dimensions import DIMENSIONS, SURROGATE_KEYS, DimensionSpec
from tallyhouse.plans.fact import FACT_COLUMNS, build_order_lines
from tallyhouse.plans.reports import normalize_report
from tallyhouse.plans.star import Star
from tallyhouse.quality import rules
from tallyhouse.runtime import union_all
from tallyhouse.sources.folder import LayerReader

UNIQUE_KEYS = {
    key: spec for spec in DIMENSIONS for key in (spec.key, spec.business_key)
}


def find_duplicate_dimension_keys(star: Star) -> DataFrame:
    """Return duplicate surrogate and business keys in the dimensions, which fan out sales joins."""
    star = star.prepared(*UNIQUE_KEYS)
    return union_all(
        rules.find_duplicate_keys(star.dimension(spec, key), key).selectExpr(
            f"'{key}' AS column_name",
            "CAST(key_value AS STRING) AS key_value",
            "row_count AS duplicate_count",
        )
        for key, spec in UNIQUE_KEYS.items()
    )


def find_unmatched_sales(star: Star) -> DataFrame:
    """Return fact rows with no matching customer or no matching product."""
    return rules.find_unmatched_rows(*get_fact_and_dimension_keys(star))


def get_fact_and_dimension_keys(star: Star) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the fact table and a mapping from each surrogate key to its dimension's key values."""
    star = star.prepared(*SURROGATE_KEYS)
    return star.fact(), {
        spec.key: star.dimension(spec, spec.key) for spec in DIMENSIONS
    }


def find_unknown_references(silver: LayerReader, star: Star) -> DataFrame:
    """Return the business keys behind `find_unmatched_sales`, which the fact table does not retain.

    Each key includes its order line count, total sales and latest order date to prioritize fixes.
    """
    order_lines_df = build_order_lines(silver("crm_sales_details"))
    metrics = {
        "order_lines": count("*"),
        "total_sales": F.sum("sales_amount"),
        "last_order_date": F.max("order_date"),
    }

    def find_unknown_keys(spec: DimensionSpec) -> DataFrame:
        key = spec.business_key
        return (
            order_lines_df.groupBy(key)
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .join(star.dimension(spec, key).distinct(), key, "anti")
            .selectExpr(
                f"'{key}' AS column_name", f"string({key}) AS key_value", *metrics
            )
        )

    return union_all(map(find_unknown_keys, DIMENSIONS))


def find_duplicate_order_lines(star: Star) -> DataFrame:
    """Return duplicate (order, product) pairs; `distinct_rows` is 1 for exact duplicates."""
    grain = ["order_number", "product_key"]
    return (
        star.fact()
        .dropna(subset=grain)
        .groupBy(*FACT_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*grain)
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS distinct_rows"),
            expr("sum(copies * sales_amount) AS total_sales"),
        )
        .filter("row_count > 1")
    )


def count_business_rule_violations(star: Star) -> DataFrame:
    """Count fact rows per month with missing or inconsistent amounts or dates."""
    amount_columns = ("sales_amount", "quantity", "price")
    date_columns = ("order_date", "shipping_date", "due_date")
    violations = {
        "amount_unknown": expr(
            " OR ".join(f"{name} IS NULL" for name in amount_columns)
        ),
        "amount_wrong": differs_from_product(*amount_columns),
        "date_unknown": expr(" OR ".join(f"{name} IS NULL" for name in date_columns)),
        "shipped_before_order": expr("shipping_date < order_date"),
        "shipped_after_due": expr("shipping_date > due_date"),
    }
    sales_by_month = star.sales().groupBy(
        month_start("order_date").alias("order_month")
    )
    return sales_by_month.agg(
        row_count(),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )


def summarize_report_segments(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Return the row count and total sales per segment for each report."""
    return (
        union_all(
            [
                normalize_report(customers, "customer"),
                normalize_report(products, "product"),
            ]
        )
        .groupBy("report_name", "segment")
        .agg(row_count(), F.sum("total_sales").alias("total_sales"))
    )
