"""Data quality check suites for the silver layer, the star schema and the reports.

A suite evaluates every check, even when others fail. It writes the pass/fail results to
`<suite>.verdicts`, alongside the violating rows and the lists that need manual review.
Violations are counted from the written output to avoid scanning the large tables twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame

from tallyhouse.analytics.exploration import customers_by
from tallyhouse.plans.dimensions import SURROGATE_KEYS
from tallyhouse.plans.silver import CRM_GENDERS, UNKNOWN
from tallyhouse.plans.star import HAS_ORDER_DATE, Star
from tallyhouse.quality import gold, rules
from tallyhouse.quality import silver as cleaned
from tallyhouse.runtime import union_all
from tallyhouse.sources.folder import LayerReader
from tallyhouse.sources.store import TableStore


def run_silver_checks(
    bronze: LayerReader, silver: LayerReader, today: date, store: TableStore
) -> DataFrame:
    """Check keys, trimming, costs, dates and amounts, writing one table of violations per check."""
    checks = {
        "cust_pk": lambda: cleaned.find_invalid_primary_keys(silver, ["crm_cust_info"]),
        "cust_key_spaces": lambda: cleaned.find_untrimmed_rows(silver, "crm_cust_info"),
        "prd_pk": lambda: cleaned.find_invalid_primary_keys(silver, ["crm_prd_info"]),
        "prd_name_spaces": lambda: cleaned.find_untrimmed_rows(silver, "crm_prd_info"),
        "prd_cost": lambda: cleaned.find_invalid_costs(silver),
        "prd_date_order": lambda: cleaned.find_invalid_version_ranges(silver),
        "sales_due_date": lambda: cleaned.find_invalid_raw_due_dates(bronze),
        "sales_date_order": lambda: cleaned.find_invalid_order_dates(silver),
        "sales_consistency": lambda: cleaned.find_inconsistent_amounts(silver),
        "birthdate_range": lambda: cleaned.find_implausible_birthdates(silver, today),
        "cat_spaces": lambda: cleaned.find_untrimmed_rows(silver, "erp_px_cat_g1v2"),
    }
    load = store.begin("silver_checks")
    outputs = load.write_all(
        {**checks, "value_lists": lambda: cleaned.get_distinct_code_values(silver)}
    )
    counts_df = union_all(
        outputs[check].selectExpr(f"'{check}' AS check_name", "count(*) AS violations")
        for check in checks
    )
    results_df = load.write(
        "verdicts", counts_df.selectExpr("*", "violations = 0 AS passed")
    )
    load.publish()
    return results_df


def run_gold_checks(silver: LayerReader, star: Star, store: TableStore) -> DataFrame:
    """Check key uniqueness, accepted gender values, fact row count and referential integrity."""
    star = star.prepared(*SURROGATE_KEYS, "gender")
    check_references = cache(
        lambda: rules.find_unmatched_rows_with_total(
            *gold.get_fact_and_dimension_keys(star)
        )
    )
    load = store.begin("gold_checks")
    outputs = load.write_all(
        {
            "duplicate_keys": lambda: gold.find_duplicate_dimension_keys(star),
            "unmatched_sales": lambda: check_references()[0],
            "customers_by_gender": lambda: customers_by(star, "gender"),
        }
    )
    _, fact_count_df = check_references()
    uniqueness_metrics = {
        f"{key}_unique": f"count_if(column_name = '{key}')" for key in gold.UNIQUE_KEYS
    }
    valid_genders = (*CRM_GENDERS.values(), UNKNOWN)
    comparison_df = _compare_metrics(
        expected=[_compute_metrics(silver("crm_sales_details"), fact_grain="count(*)")],
        actual=[
            _compute_metrics(outputs["duplicate_keys"], **uniqueness_metrics),
            _compute_metrics(
                outputs["customers_by_gender"],
                gender_values=f"sum(if(gender IN {valid_genders}, 0, total_customers))",
            ),
            _compute_metrics(fact_count_df, fact_grain="sum(row_count)"),
            _compute_metrics(
                outputs["unmatched_sales"],
                referential="count(*)",
                missing_customer_key="count(*) - count(customer_key)",
                missing_product_key="count(*) - count(product_key)",
            ),
        ],
    )
    results_df = load.write("verdicts", comparison_df.drop("diff"))
    load.publish()
    return results_df


def run_report_checks(
    star: Star, customers: DataFrame, products: DataFrame, store: TableStore
) -> DataFrame:
    """Reconcile both reports' key counts and sales with the fact, and check grain and averages."""
    load = store.begin("report_checks")
    load.write("segments", gold.summarize_report_segments(customers, products))
    fact_metrics = _compute_metrics(
        star.fact().filter(HAS_ORDER_DATE),
        customer_complete="count(DISTINCT customer_key)",
        product_complete="count(DISTINCT product_key)",
        customer_reconcile="sum(sales_amount)",
        product_reconcile="sum(sales_amount)",
    )
    report_metrics = [
        *_compute_report_metrics(customers, "customer"),
        *_compute_report_metrics(products, "product"),
    ]
    orphan_metrics = _compute_metrics(
        gold.find_unmatched_sales(star), fact_orphans="count(*)"
    )
    results_df = load.write(
        "verdicts", _compare_metrics([fact_metrics], [*report_metrics, orphan_metrics])
    )
    load.publish()
    return results_df


def _compute_report_metrics(report_df: DataFrame, entity: str) -> list[DataFrame]:
    avg_columns = [name for name in report_df.columns if name.startswith("avg_")]
    violations = [
        *(f"({name} >= 0) IS NOT TRUE" for name in avg_columns),
        "least(recency, lifespan) < 0",
    ]
    aggregates = {
        f"{entity}_complete": "count(*)",
        f"{entity}_reconcile": "sum(total_sales)",
        f"{entity}_sanity": f"count_if({' OR '.join(violations)})",
    }
    duplicates_df = rules.find_duplicate_keys(report_df, f"{entity}_key")
    return [
        _compute_metrics(report_df, **aggregates),
        _compute_metrics(duplicates_df, **{f"{entity}_grain": "count(*)"}),
    ]


def _compute_metrics(table: DataFrame, **aggregates: str) -> DataFrame:
    """Evaluate SQL aggregates in a single pass and unpivot them to `check_name`, `figure` rows."""
    metrics_df = table.selectExpr(
        *(f"{sql} AS {check}" for check, sql in aggregates.items())
    )
    return metrics_df.unpivot([], None, "check_name", "figure")


def _compare_metrics(
    expected: Iterable[DataFrame], actual: Iterable[DataFrame]
) -> DataFrame:
    """Compare expected and actual metrics per check, treating missing or null values as 0."""
    metric_dfs = [
        union_all(expected).withColumnRenamed("figure", "expected"),
        union_all(actual).withColumnRenamed("figure", "actual"),
    ]
    return (
        union_all(metric_dfs)
        .fillna(0)
        .groupBy("check_name")
        .sum("expected", "actual")
        .toDF("check_name", "expected", "actual")
        .selectExpr("*", "actual - expected AS diff", "actual = expected AS passed")
    )
