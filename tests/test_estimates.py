"""Tests for approximate aggregates against exact results."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tallyhouse.analytics import queries
from tests.support import run_reference_query

pytestmark = pytest.mark.parametrize("folder", ["larger_dir", "odd_dir", "empty_dir"])


def test_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs_by_period = defaultdict(list)
    for order, _, customer, order_date, *_ in run_reference_query(
        "gold_fact_sales", data_dir
    )[1]:
        if order_date:
            month = order_date.replace(day=1)
            for period in (
                ("month", month),
                ("year", month.replace(month=1)),
                ("all", None),
            ):
                pairs_by_period[period].append((customer, order))

    result = queries.approx_customers_and_orders(spark, data_dir)
    for level, period_start, line_count, *estimates in result.collect():
        pairs = pairs_by_period.pop((level, period_start))
        assert line_count == len(pairs)
        for estimate, values in zip(estimates, zip(*pairs, strict=True), strict=True):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)
    assert not pairs_by_period


def test_quantiles_are_within_one_percentage_point(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    country_by_key = {
        row[0]: row[5] for row in run_reference_query("gold_dim_customers", data_dir)[1]
    }
    spend_by_country = defaultdict(list)
    for key, total_sales in (
        (row[0], row[9]) for row in run_reference_query("report_customers", data_dir)[1]
    ):
        if key is not None and total_sales is not None:
            spend_by_country[country_by_key[key]].append(total_sales)

    quantiles = queries.approx_spend_quantiles(spark, data_dir).collect()
    assert (
        len({row[:2] for row in quantiles})
        == len(quantiles)
        == 5 * len(spend_by_country)
    )
    for country, percentile, customer_count, spend in quantiles:
        totals = spend_by_country[country]
        assert customer_count == len(totals) and spend in totals
        assert (
            sum(total < spend for total in totals)
            <= (percentile + 1) * customer_count / 100 + 1
        )
        assert (
            sum(total <= spend for total in totals)
            >= (percentile - 1) * customer_count / 100 - 1
        )
