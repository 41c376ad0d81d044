"""Tests for the silver cleaning rules against hand-computed expected rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyhouse.plans import silver
from tallyhouse.plans.queries import get_silver_layer
from tests.support import (
    TODAY,
    assert_rows_equal,
    create_raw_df,
    collect_sorted_rows,
    settings,
)


def test_keeps_latest_customer_record_treating_null_date_as_latest(spark):
    customers_df = create_raw_df(
        spark,
        "crm_cust_info",
        (1, "old", "A", "B", "S", "F", date(2020, 1, 1)),
        (1, "new", " A\t ", None, " m", "Male", date(2021, 1, 1)),
        (2, "dated", "C", "D", "S", "F", date(2030, 1, 1)),
        (2, "undated", "C", " ", "s", "f ", None),
        (3, None, "E", "F", None, None, date(2020, 1, 1)),
        (3, "tied", "E", "F", None, None, date(2020, 1, 1)),
        (None, "no id", "G", "H", "S", "F", None),
    )
    expected = [
        (1, "new", "A\t", None, "Married", None, date(2021, 1, 1)),
        (2, "undated", "C", "", "Single", "Female", None),
        (3, "tied", "E", "F", None, None, date(2020, 1, 1)),
    ]
    assert_rows_equal(silver.clean_customers(customers_df), expected)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_product_version_ends_day_before_next_version_of_same_raw_key(spark, zone):
    versions_df = create_raw_df(
        spark,
        "crm_prd_info",
        (
            3,
            "AA-BB-P-1",
            "late",
            5,
            "r ",
            datetime(2024, 3, 1, 23),
            datetime(1999, 1, 1),
        ),
        (2, "AA-BB-P-1", "early", -5, "x", datetime(2024, 3, 1, 0), None),
        (1, "AA-BB-P-1", "first", None, "S", datetime(2020, 1, 1), None),
        (4, "CC-DD-P-1", "other code", 1, "T", datetime(2019, 1, 1), None),
        (5, "AA", "short", 1, None, None, None),
    )
    expected = [
        (
            1,
            "AA_BB",
            "P-1",
            "first",
            0,
            "Other Sales",
            date(2020, 1, 1),
            date(2024, 2, 29),
        ),
        (2, "AA_BB", "P-1", "early", -5, "n/a", date(2024, 3, 1), date(2024, 2, 29)),
        (3, "AA_BB", "P-1", "late", 5, "Road", date(2024, 3, 1), None),
        (4, "CC_DD", "P-1", "other code", 1, "Touring", date(2019, 1, 1), None),
        (5, "AA", "", "short", 1, "n/a", None, None),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_rows_equal(silver.clean_products(versions_df), expected)


def test_open_versions_match_cleaned_versions_with_null_end_date(spark, odd_dir):
    layer = get_silver_layer(spark, odd_dir)
    assert_rows_equal(
        layer.open_versions(),
        collect_sorted_rows(silver.SilverLayer(layer).open_versions()),
    )


@pytest.mark.parametrize(
    ("given", "repaired"),
    [
        ((100, 2, 50), (100, 2, 50)),
        ((99, 2, 50), (100, 2, 50)),
        ((100, 2, 0), (0, 2, 50)),
        ((90, 2, -50), (100, 2, 45)),
        ((-10, 4, None), (None, 4, -3)),
        ((5, 2, None), (5, 2, 3)),
        ((100, 0, None), (100, 0, None)),
        ((None, -1, 30), (-30, -1, 30)),
        ((2**62 + 1, 1, None), (2**62 + 1, 1, 2**62 + 1)),
    ],
    ids=str,
)
def test_amount_and_price_are_repaired_from_raw_values(spark, given, repaired):
    sales_df = create_raw_df(spark, "crm_sales_details", (None,) * 6 + given)
    assert_rows_equal(silver.clean_sales(sales_df), [(None,) * 6 + repaired])


def test_only_order_date_is_range_checked(spark):
    sales_df = create_raw_df(
        spark, "crm_sales_details", ("O", "P", 1, 20500102, 20500102, 20251131, 1, 1, 1)
    )
    assert_rows_equal(
        silver.clean_sales(sales_df),
        [("O", "P", 1, None, date(2050, 1, 2), None, 1, 1, 1)],
    )


def test_clean_demographics_strips_one_prefix_and_nulls_future_birthdates(spark):
    rows = [
        ("NASNAS1", date(2026, 1, 2), " male"),
        ("nas2", TODAY, "F\t"),
        (None, None, "f"),
    ]
    cleaned_df = silver.clean_demographics(
        create_raw_df(spark, "erp_cust_az12", *rows), TODAY
    )
    assert_rows_equal(
        cleaned_df,
        [("NAS1", None, "Male"), ("nas2", TODAY, "n/a"), (None, None, "Female")],
    )


def test_clean_locations_removes_hyphens_and_normalizes_countries(spark):
    rows = [("-K-1", " usa"), ("K–2", "de"), ("3", "  "), ("4", None), (None, " Île ")]
    expected = [("K1", "United States"), ("K–2", "Germany"), ("3", "n/a"), ("4", "n/a")]
    cleaned_df = silver.clean_locations(create_raw_df(spark, "erp_loc_a101", *rows))
    assert_rows_equal(cleaned_df, [*expected, (None, "Île")])
    assert_rows_equal(
        silver.clean_locations(cleaned_df), collect_sorted_rows(cleaned_df)
    )


def test_clean_categories_uppercases_text_but_not_ids(spark):
    categories_df = create_raw_df(
        spark, "erp_px_cat_g1v2", (" a_b", " vélo\t", "  ", None)
    )
    assert_rows_equal(
        silver.clean_categories(categories_df), [(" a_b", "VÉLO\t", "", None)]
    )
