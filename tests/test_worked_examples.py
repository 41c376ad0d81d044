"""Test analytics queries on a small sales dataset against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.analytics import queries
from tests.support import assert_rows_equal, write_data_dir

JAN_22 = date(2022, 1, 1)
FEB_22 = date(2022, 2, 1)
APR_22 = date(2022, 4, 1)
JAN_23 = date(2023, 1, 1)
MAR_24 = date(2024, 3, 1)


def make_order_line(
    order_number,
    product_number,
    customer_id,
    order_date,
    quantity,
    price,
    days_to_ship=1,
):
    amount = price and quantity * price
    return (
        order_number,
        product_number,
        customer_id,
        order_date,
        order_date + days_to_ship,
        order_date + 5,
        amount,
        quantity,
        price,
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write data with no 2023 tent sales, no March 2022 sales and null April 2022 amounts."""

    def make_product_version(product_id, name, cost, start_year):
        return (
            product_id,
            f"AA-BB-{name[0]}",
            name,
            cost,
            "M",
            datetime(start_year, 1, 1),
            None,
        )

    tables = {
        "crm_cust_info": [
            (1, "K1", "Ann", "Ash", "S", "F", date(2020, 1, 1)),
            (2, "K2", "Bob", "Birch", "M", "M", date(2020, 1, 1)),
        ],
        "erp_loc_a101": [("K-1", "DE"), ("K-2", "US")],
        "erp_cust_az12": [("K1", date(1996, 12, 31), "F")],
        "crm_prd_info": [
            make_product_version(1, "Tent", 10, 2021),
            make_product_version(2, "Tent", 30, 2024),
            make_product_version(3, "Rope", 4, 2023),
        ],
        "crm_sales_details": [
            make_order_line("O1", "T", 1, 20220110, 1, 100),
            make_order_line("O1", "R", 1, 20220110, 4, 25),
            make_order_line("O2", "T", 2, 20220210, 3, 100, days_to_ship=9),
            make_order_line("O3", "R", 2, 20220410, 1, None),
            make_order_line("O4", "R", 1, 20230110, 2, 25),
            make_order_line("O5", "T", 1, 20240310, 50, 101),
            make_order_line("O5", "R", 1, 20240310, 2, 25),
        ],
    }
    return write_data_dir(tmp_path_factory.mktemp("shop"), tables)


def test_growth_uses_calendar_months_not_row_offsets(spark, shop):
    expected = [
        (JAN_22, 200, None, None, None, None),
        (FEB_22, 300, 200, 50.0, None, None),
        (APR_22, None, None, None, None, None),
        (JAN_23, 50, None, None, 200, -75.0),
        (MAR_24, 5100, None, None, None, None),
    ]
    assert_rows_equal(queries.trend_growth(spark, shop), expected)


def test_moving_average_price_uses_three_row_window_and_ignores_nulls(spark, shop):
    # The monthly average prices are 62.5, 100, null, 25 and 63.
    expected = [
        (JAN_22, 200, 200, Decimal("62.50")),
        (FEB_22, 300, 500, Decimal("81.25")),
        (APR_22, None, 500, Decimal("81.25")),
        (JAN_23, 50, 550, Decimal("62.50")),
        (MAR_24, 5100, 5650, Decimal("44.00")),
    ]
    assert_rows_equal(queries.cumulative_running_total(spark, shop), expected)


def test_moving_average_price_rounds_half_up(spark, tmp_path):
    # The monthly average prices are 1.25 and 1, so the second moving average is 1.125.
    sales = [
        make_order_line("O1", "T", 1, 20220110, 1, price) for price in (1, 1, 1, 2)
    ]
    sales.append(make_order_line("O2", "T", 1, 20220210, 1, 1))
    data_dir = write_data_dir(tmp_path, {"crm_sales_details": sales})
    expected = [(JAN_22, 5, 5, Decimal("1.25")), (FEB_22, 1, 6, Decimal("1.13"))]
    assert_rows_equal(queries.cumulative_running_total(spark, data_dir), expected)


def test_product_yoy_compares_to_previous_year_with_sales(spark, shop):
    tent_avg = Decimal("2725.00")
    rope_avg = Decimal("66.67")
    expected = [
        (
            2022,
            "Tent",
            400,
            tent_avg,
            -2325.0,
            "Below Avg",
            None,
            None,
            "No Prior Year",
        ),
        (2024, "Tent", 5050, tent_avg, 2325.0, "Above Avg", 400, 4650, "Increase"),
        (
            2022,
            "Rope",
            100,
            rope_avg,
            100 / 3,
            "Above Avg",
            None,
            None,
            "No Prior Year",
        ),
        (2023, "Rope", 50, rope_avg, -50 / 3, "Below Avg", 100, -50, "Decrease"),
        (2024, "Rope", 50, rope_avg, -50 / 3, "Below Avg", 50, 0, "No Change"),
    ]
    assert_rows_equal(queries.performance_yoy(spark, shop), expected)


def test_margin_uses_product_cost_as_of_order_date(spark, shop):
    expected = [
        ("T", 2022, 2, 2, 400, 40, 360),
        ("T", 2024, 1, 1, 5050, 1500, 3550),
        ("R", 2022, 1, 0, None, None, None),
        ("R", 2023, 1, 1, 50, 8, 42),
        ("R", 2024, 1, 1, 50, 8, 42),
    ]
    assert_rows_equal(queries.margin_at_historic_cost(spark, shop), expected)


def test_tied_products_share_rank_within_country(spark, shop):
    expected = [
        ("Germany", 2022, 1, "Rope", 100, 1, 50.0),
        ("Germany", 2022, 2, "Tent", 100, 1, 50.0),
        ("Germany", 2023, 1, "Rope", 50, 1, 100.0),
        ("Germany", 2024, 2, "Tent", 5050, 1, 5050 / 51),
        ("Germany", 2024, 1, "Rope", 50, 2, 50 / 51),
        ("United States", 2022, 2, "Tent", 300, 1, 100.0),
    ]
    assert_rows_equal(queries.top_products_per_country(spark, shop), expected)


def test_yearly_trend_counts_distinct_customers(spark, shop):
    expected = [(2022, 500, 2, 9), (2023, 50, 1, 2), (2024, 5100, 1, 52)]
    assert_rows_equal(queries.trend_yearly(spark, shop), expected)


def test_age_uses_calendar_year_difference(spark, shop):
    expected = [("30-39", "Female", 1, 3, 5350), ("Unknown", "Male", 1, 2, 300)]
    assert_rows_equal(queries.sales_by_age_group_and_gender(spark, shop), expected)


def test_inactive_customers_keep_their_segment(spark, shop):
    expected = [
        (JAN_22, None, "New", 1, 200),
        (FEB_22, None, "New", 1, 300),
        (FEB_22, "New", "New", 1, 0),
        (APR_22, "New", "New", 2, 0),
        (JAN_23, "New", "Regular", 1, 50),
        (JAN_23, "New", "New", 1, 0),
        (MAR_24, "Regular", "VIP", 1, 5100),
        (MAR_24, "New", "New", 1, 0),
    ]
    assert_rows_equal(queries.customer_segment_migration(spark, shop), expected)


def test_lift_is_computed_over_all_baskets(spark, shop):
    expected = [("T", "R", 2, 3, 4, 2 / 3, 5 / 6), ("R", "T", 2, 4, 3, 1 / 2, 5 / 6)]
    assert_rows_equal(queries.products_bought_together(spark, shop), expected)


def test_cohort_retention_uses_calendar_months_and_keeps_null_amounts(spark, shop):
    expected = [
        (JAN_22, 0, 1, 200, 100.0),
        (JAN_22, 12, 1, 50, 100.0),
        (JAN_22, 26, 1, 5100, 100.0),
        (FEB_22, 0, 1, 300, 100.0),
        (FEB_22, 2, 1, None, 100.0),
    ]
    assert_rows_equal(queries.customer_cohort_retention(spark, shop), expected)


def test_shipping_averages_over_order_lines_and_counts_only_past_due_as_late(
    spark, shop
):
    expected = [
        ("Germany", 2022, 2, 1.0, 1, 0),
        ("Germany", 2023, 1, 1.0, 1, 0),
        ("Germany", 2024, 2, 1.0, 1, 0),
        ("United States", 2022, 2, 5.0, 9, 1),
    ]
    assert_rows_equal(queries.shipping_by_country(spark, shop), expected)
