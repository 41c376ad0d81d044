"""Reconciliation tests: results computed in different ways must agree."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, year

from tallyhouse.analytics import exploration, markets, segments, totals, trends
from tallyhouse.plans import reports
from tallyhouse.plans.dimensions import DIMENSIONS
from tallyhouse.plans.queries import get_star_schema
from tests.support import TODAY, assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def star(spark):
    return get_star_schema(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


@pytest.mark.parametrize("kind", DIMENSIONS, ids=lambda dimension: dimension.table)
def test_surrogate_keys_are_gapless_and_independent_of_selected_columns(star, kind):
    key_pairs = collect_sorted_rows(star.dimension(kind, kind.key, kind.business_key))
    assert sorted(key for key, _ in key_pairs) == list(range(1, len(key_pairs) + 1))
    assert_rows_equal(
        star.dimension(kind, *kind.columns).select(kind.key, kind.business_key),
        key_pairs,
    )


def test_category_shares_sum_to_total_sales(star):
    shares = segments.category_shares(totals.product_revenue(star)).collect()
    assert sum(row.total_sales for row in shares) == total(star.fact(), "sales_amount")
    total_pct = float(sum(row.pct_of_total for row in shares))
    assert total_pct == pytest.approx(100, abs=0.005 * len(shares))


def test_year_end_ytd_sales_match_yearly_totals(star):
    ytd_df = trends.year_to_date(totals.monthly_sales(star))
    year_end_df = ytd_df.groupBy(year("order_month")).agg(
        max_by("ytd_sales", "order_month")
    )
    assert_rows_equal(
        year_end_df,
        collect_sorted_rows(
            trends.yearly_trend(star).select("order_year", "total_sales")
        ),
    )


def test_report_totals_differ_by_unmatched_product_sales(star):
    customer_total = total(reports.customer_report(star, TODAY), "total_sales")
    product_total = total(reports.product_report(star, TODAY), "total_sales")
    unmatched_df = star.fact().filter("order_date IS NOT NULL AND product_key IS NULL")
    assert customer_total - product_total == total(unmatched_df, "sales_amount")


def test_cube_grand_total_matches_exact_measures(star):
    measures_df = exploration.exact_measures(star).selectExpr(
        "total_sales", "total_quantity", "total_orders", "total_ordering_customers"
    )
    grand_total_df = markets.sales_cube(star).filter("grouped_by = 'all'")
    assert_rows_equal(
        grand_total_df.select(*grand_total_df.columns[-4:]),
        collect_sorted_rows(measures_df),
    )
