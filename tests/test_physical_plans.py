"""Test physical plan properties that affect performance at scale but are not visible in results."""

from __future__ import annotations

import re

import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tests.support import settings

# The JVM interprets any method with more bytecode than this, which is about ten times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(spark, sample_dir, capsys):
    def get_plan(query, mode="simple"):
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        }
        with settings(spark, conf):
            query(spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return get_plan


def find_sales_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "sales_details" in line
    ]


def test_order_lines_are_cleaned_without_a_shuffle(explain):
    assert "Exchange" not in explain(plans.silver_crm_sales_details)


def test_customer_deduplication_applies_window_group_limit_before_shuffle(explain):
    _, pre_shuffle_plan = explain(plans.silver_crm_cust_info).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_due_date_predicate_is_pushed_down_to_scan(explain):
    [scan] = find_sales_scans(explain(quality.dq_bronze_sales_due_date))
    assert "LessThan(sls_due_dt,19000101)" in scan


def test_revenue_by_category_prunes_columns_and_skips_surrogate_keys(explain):
    plan = explain(analytics.eda_revenue_by_category)
    [scan] = find_sales_scans(plan)
    assert re.findall(r"sls_(\w+):", scan) == [
        "prd_key",
        "cust_id",
        "sales",
        "quantity",
        "price",
    ]
    assert "product_key" not in plan and "customer_key" not in plan


def test_order_counts_do_not_scan_products(explain):
    assert "crm_prd_info" not in explain(analytics.rank_functions_compared)


@pytest.mark.parametrize("report", [plans.report_customers, plans.report_products])
def test_report_distinct_counts_avoid_expand_operator(explain, report):
    assert "Expand" not in explain(report)


def test_report_segments_skip_unused_distinct_counts(explain):
    assert "sls_ord_num" not in explain(quality.dq_report_segments)


@pytest.mark.parametrize(
    "query",
    [
        plans.gold_fact_sales,
        analytics.shipping_by_country,
        quality.dq_gold_business_rules,
        quality.dq_silver_sales_date_order,
        quality.silver_repair_audit,
    ],
)
def test_date_parsing_codegen_stays_within_jit_method_limit(explain, query):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(query, "codegen"))
    assert max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT
