"""Tests for column expressions against expected values from plain Python."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import array, col

from tallyhouse.functions.dates import (
    date_from_number,
    calendar_months_between,
    calendar_years_between,
)
from tallyhouse.functions.numbers import (
    bucketize,
    differs_from_product,
    exact_ratio,
    round_to_two_decimals,
)
from tallyhouse.functions.text import decode, full_name, is_padded
from tests.support import assert_rows_equal, create_df


def assert_expression_results(spark, schema, expression, cases):
    """Check an expression against cases given as input values followed by the expected result."""
    assert_rows_equal(
        create_df(spark, schema, [case[:-1] for case in cases]).select("*", expression),
        cases,
    )


def parse_integer_date(number):
    try:
        return date(number // 10000, number // 100 % 100, number % 100)
    except ValueError:
        return None


def test_date_from_number_matches_python_dates(spark):
    years = (1000, 1582, 1900, 2000, 2023, 2024, 9999)
    numbers = [
        year * 10000 + month_day for year in years for month_day in (*range(1400), 9999)
    ]
    assert_expression_results(
        spark,
        "n long",
        date_from_number("n"),
        [(n, parse_integer_date(n)) for n in numbers],
    )


def test_date_from_number_returns_null_unless_eight_digits(spark):
    numbers = [None, 0, -20240101, 9990101, 100000101, 2**63 - 1, -(2**63)]
    assert_expression_results(
        spark, "n long", date_from_number("n"), [(n, None) for n in numbers]
    )


def test_date_differences_count_calendar_boundaries(spark):
    date_diffs = array(
        calendar_years_between("a", "b"), calendar_months_between("a", "b")
    )
    cases = [
        (date(2023, 12, 31), date(2024, 1, 1), [1, 1]),
        (date(2024, 1, 1), date(2024, 12, 31), [0, 11]),
        (date(2050, 1, 1), date(2026, 1, 31), [-24, -288]),
    ]
    assert_expression_results(spark, "a date, b date", date_diffs, cases)


def test_ratios_round_half_away_from_zero_without_precision_loss(spark):
    cases = [
        (201, 200, Decimal("1.01")),
        (-201, 200, Decimal("-1.01")),
        (1, 3, Decimal("0.33")),
        (2**53 + 1, 1, Decimal(2**53 + 1)),
        (1, 0, None),
        (None, 1, None),
    ]
    ratio = round_to_two_decimals(exact_ratio(col("a"), col("b")))
    assert_expression_results(spark, "a long, b long", ratio, cases)


def test_bucket_upper_bound_is_inclusive(spark):
    label = bucketize(col("n"), [(1, "low"), (5, "mid")], "high")
    cases = [
        (-9, "low"),
        (1, "low"),
        (2, "mid"),
        (5, "mid"),
        (6, "high"),
        (None, "high"),
    ]
    assert_expression_results(spark, "n long", label, cases)


def test_differs_from_product_is_true_on_overflow(spark):
    cases = [
        (6, 2, 3, False),
        (7, 2, 3, True),
        (0, 2**62, 4, True),
        (6, None, 3, False),
    ]
    assert_expression_results(
        spark, "t long, a long, b long", differs_from_product("t", "a", "b"), cases
    )


def test_decode_ignores_case_and_spaces_but_not_tabs(spark):
    cases = [(" f ", "Female"), ("F\t", "?"), ("Female", "?"), ("", "?"), (None, "?")]
    assert_expression_results(
        spark, "code string", decode("code", {"F": "Female"}, "?"), cases
    )


def test_is_padded_detects_only_spaces(spark):
    cases = [(" a", True), ("a ", True), (" ", True), ("\ta\u00a0", False), ("", False)]
    assert_expression_results(spark, "text string", is_padded("text"), cases)


def test_full_name_requires_both_names_non_null(spark):
    cases = [("A", "B", "A B"), ("", "", " "), ("A", None, None)]
    assert_expression_results(
        spark, "first_name string, last_name string", full_name(), cases
    )
