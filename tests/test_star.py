"""Test the star schema and reports: hand-computed results, stored vs. derived, and heavy skew."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from tallyhouse.analytics import queries as analytics
from tallyhouse.jobs.gold import write_star
from tallyhouse.plans import queries as plans
from tallyhouse.plans import reports
from tallyhouse.quality import queries as quality
from tallyhouse.sources.store import TableStore
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_reference,
    assert_rows_equal,
    settings,
    write_data_dir,
)

START = datetime(2020, 1, 1)


def make_order_line(order_number, product_number, customer_id, order_date, amount):
    return (
        order_number,
        product_number,
        customer_id,
        order_date,
        None,
        None,
        amount,
        1,
        amount,
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write synthetic shop data with two customers (one with two ERP locations) and two products."""
    tables = {
        "crm_cust_info": [
            (20, "K20", "Bo", None, "S", None, None),
            (10, "K10", "Al", "Ash", "M", "M", None),
        ],
        "erp_cust_az12": [("NASK10", date(1996, 12, 31), "F"), ("K20", None, "F")],
        "erp_loc_a101": [("K-20", "US"), ("K-20", "DE")],
        "crm_prd_info": [
            (1, "AA-BB-TENT", "Old tent", 1, "M", START, None),
            (2, "AA-BB-TENT", "Tent", 2, "M", datetime(2022, 1, 1), None),
            (3, "ZZ-ZZ-PAN", "Pan", 3, "S", START, None),
        ],
        "erp_px_cat_g1v2": [("AA_BB", "Camping", "Tents", "No")],
        "crm_sales_details": [
            make_order_line("O1", "TENT", 10, 20240131, 5000),
            make_order_line("O2", "PAN", 10, 20250101, 1),
            make_order_line("O2", "PAN", 10, 0, 900),
            make_order_line("O3", "PAN", 20, 20251201, 10),
            make_order_line("O4", "GONE", 98, 20250601, 7),
            make_order_line("O4", "TENT", 99, 20250601, 8),
        ],
    }
    return write_data_dir(tmp_path_factory.mktemp("shop"), tables)


def test_duplicate_erp_key_fans_out_customer_and_sales_rows(spark, shop_dir):
    customers_df = plans.gold_dim_customers(spark, shop_dir)
    assert_rows_equal(
        customers_df.select("customer_key", "customer_id", "country", "gender"),
        [
            (1, 10, None, "Male"),
            (2, 20, "Germany", "Female"),
            (3, 20, "United States", "Female"),
        ],
    )
    sales_df = plans.gold_fact_sales(spark, shop_dir).filter("order_number > 'O2'")
    assert_rows_equal(
        sales_df.select("order_number", "product_key", "customer_key"),
        [("O3", 1, 2), ("O3", 1, 3), ("O4", None, None), ("O4", 2, None)],
    )


def test_unknown_customers_share_one_report_row(spark, shop_dir):
    report_df = plans.report_customers(spark, shop_dir)
    assert_rows_equal(
        report_df.select(
            "customer_key", "customer_name", "age_group", "customer_segment"
        ),
        [
            (1, "Al Ash", "30-39", "VIP"),
            (2, "Bo ", "Unknown", "New"),
            (3, "Bo ", "Unknown", "New"),
            (None, " ", "Unknown", "New"),
        ],
    )
    assert_rows_equal(
        report_df.select(
            "recency", "total_orders", "total_products", "avg_monthly_spend"
        ),
        [(12, 2, 2, Decimal("416.75")), (1, 1, 1, 10), (1, 1, 1, 10), (7, 1, 1, 15)],
    )


def test_report_thresholds_and_as_of_date_are_configurable(spark, shop_dir):
    star = plans.get_star_schema(spark, shop_dir)
    as_of_date = date(2027, 1, 1)
    products_df = reports.product_report(star, as_of_date, tiers=[(21, "small")])
    assert_rows_equal(
        products_df.select(
            "product_name", "product_segment", "recency", "total_customers"
        ),
        [("Pan", "small", 13, 3), ("Tent", "High Performance", 19, 1)],
    )
    customers_df = reports.customer_report(star, as_of_date, vip_spending=5001).filter(
        "customer_key = 1"
    )
    assert_rows_equal(customers_df.select("age", "customer_segment"), [(31, "Regular")])


def test_named_queries_read_current_date_from_session_conf(spark, shop_dir):
    with settings(spark, {plans.TODAY_CONF_KEY: "2030-05-05"}):
        assert (
            analytics.eda_customer_age_range(spark, shop_dir).first().oldest_age == 34
        )


@pytest.fixture(scope="module")
def stored_star(spark, odd_dir, tmp_path_factory):
    load = TableStore(spark, str(tmp_path_factory.mktemp("star"))).begin()
    return write_star(load, plans.get_silver_layer(spark, odd_dir))


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write edge-case tables where one hot key accounts for at least a third of each large table."""
    tables = generate_edge_case_tables(seed=1, lines=3000)
    row_ids = range(3000)
    tables["crm_sales_details"] += [
        make_order_line(f"H{n % 900}", "P5", 1, 20240229, n) for n in row_ids
    ]
    tables["crm_sales_details"] += [make_order_line("H0", None, 7000, 20250115, 1)]
    tables["crm_cust_info"] += [
        (1, "K1", str(n), None, "S", "F", None) for n in row_ids
    ]
    tables["crm_cust_info"] += [
        (100 + n, "K2", "A", "B", "S", "F", None) for n in row_ids
    ]
    tables["crm_cust_info"] += [(7000, "HOT", "A", "B", "S", "F", None)]
    tables["erp_loc_a101"] += [("HOT", "DE")] * len(row_ids)
    tables["crm_prd_info"] += [
        (n, "EE-FF-P5", "Hit", n, "R", START, None) for n in row_ids
    ]
    return write_data_dir(tmp_path_factory.mktemp("skewed"), tables, files=8)


@pytest.mark.parametrize(
    "query",
    [
        plans.gold_dim_customers,
        plans.gold_fact_sales,
        plans.report_customers,
        analytics.cumulative_ytd,
        analytics.trend_monthly,
        analytics.top_products_per_country,
        analytics.margin_at_historic_cost,
        quality.customer_identity_groups,
    ],
)
def test_results_match_reference_on_skewed_data_without_broadcast(
    spark, skewed_dir, query
):
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_reference(query(spark, skewed_dir), query.__name__, skewed_dir)
