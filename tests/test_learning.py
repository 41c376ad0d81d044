"""Test the models against simple baselines on a holdout year and on insufficient training data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallyhouse.learning import queries
from tallyhouse.learning.forecast import forecast_from_monthly_sales
from tallyhouse.learning.repeat_purchase import predict_repeat_purchase
from tallyhouse.learning.segments import assign_segments
from tallyhouse.plans.silver import SilverView
from tallyhouse.plans.star import DerivedStarSchema
from tallyhouse.sources.folder import read_table
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    TODAY,
    assert_rows_equal,
    run_reference_query,
    create_df,
    collect_sorted_rows,
    write_data_dir,
)

MEASURES_SCHEMA = "recency long, total_orders long, total_sales long"


def table(name, data_dir):
    columns, rows = run_reference_query(name, data_dir)
    return pd.DataFrame(rows, columns=[column for column, _ in columns])


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    num_pairs = num_positives * (len(labels) - num_positives)
    return (
        scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    ) / num_pairs


def within_cluster_sum_of_squares(points, labels):
    return ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


@pytest.mark.parametrize("folder", ["sample_dir", "larger_dir"])
def test_clusters_converge_with_lower_wcss_than_rule_based_segments(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    segments_pdf = queries.learned_customer_segments(spark, data_dir).toPandas()
    report_pdf = table("report_customers", data_dir).dropna(subset="customer_key")
    joined_pdf = segments_pdf.merge(
        report_pdf, on=["customer_key", "recency", "total_orders", "total_sales"]
    )
    assert len(joined_pdf) == len(report_pdf) == len(segments_pdf)

    log_features = np.log1p(
        joined_pdf[["total_orders", "total_sales"]].fillna(0).clip(lower=0)
    )
    features = log_features.assign(recency=joined_pdf.recency.clip(0, 60))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(joined_pdf.segment_id).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == joined_pdf.segment_id).mean() >= 0.95
    assert within_cluster_sum_of_squares(
        features, joined_pdf.segment_id
    ) < within_cluster_sum_of_squares(features, joined_pdf.customer_segment)


@pytest.mark.parametrize(
    "points", [[], [(1, 1, None)], [(1, 1, 5), (1, 1, 500), (1, 9, 5)]]
)
def test_small_input_gets_one_segment_per_distinct_point(spark, points):
    segments = collect_sorted_rows(
        assign_segments(create_df(spark, MEASURES_SCHEMA, points * 3))
    )
    assert len(segments) == 3 * len(points)
    assert sorted(row[-1] for row in set(segments)) == list(range(1, len(points) + 1))


@pytest.mark.parametrize("first_day", [0, 20231201, 20240101, 20240701])
def test_repeat_purchase_matches_recency_auc_and_beats_constant_baseline(
    spark, larger_dir, first_day
):
    def read_bronze(name):
        df = read_table(spark, larger_dir, name)
        return df.where(f"sls_order_dt >= {first_day}") if "sales" in name else df

    predictions_pdf = predict_repeat_purchase(
        DerivedStarSchema(spark, SilverView(read_bronze, TODAY)), 2025
    ).toPandas()
    labels = predictions_pdf.ordered_again
    recency_auc = area_under_curve(
        pd.to_datetime(predictions_pdf.last_order_date), labels
    )
    assert area_under_curve(predictions_pdf.probability, labels) >= recency_auc - 0.02
    assert ((predictions_pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_scores_every_customer_with_order_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, fact_rows = run_reference_query("gold_fact_sales", data_dir)
    dated_orders = [
        (key, order, day) for order, _, key, day, *_ in fact_rows if key and day
    ]
    expected = []
    for customer_key in {key for key, _, day in dated_orders if day.year < 2025}:
        history = [
            (order, day)
            for key, order, day in dated_orders
            if key == customer_key and day.year < 2025
        ]
        orders, order_dates = zip(*history, strict=True)
        ordered_again = any(
            key == customer_key and day.year == 2025 for key, _, day in dated_orders
        )
        expected.append(
            (customer_key, len(set(orders) - {None}), max(order_dates), ordered_again)
        )
    predictions_df = queries.learned_repeat_purchase(spark, data_dir)
    assert_rows_equal(
        predictions_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        expected,
    )


def test_forecast_beats_flat_baseline(spark, larger_dir):
    forecast_pdf = queries.learned_sales_forecast(spark, larger_dir).toPandas()
    errors = (
        forecast_pdf[["forecast_sales", "baseline_sales"]]
        .sub(forecast_pdf.actual_sales, axis=0)
        .abs()
    )
    assert errors.forecast_sales.sum() < errors.baseline_sales.sum()


def test_forecast_reproduces_stable_seasonality_and_is_non_negative(spark):
    rows = [("tents", date(year, 7, 1), 480) for year in range(2021, 2025)]
    rows += [(None, date(2024, 3, 1), -48), (None, date(2025, 3, 1), 9)]
    rows += [("stray", date(1900, 1, 1), None), ("new", date(2025, 1, 1), 5)]
    monthly_sales_df = create_df(
        spark, "category string, order_month date, sales long", rows
    )
    expected = []
    for month in (date(2025, month_number, 1) for month_number in range(1, 13)):
        expected.append(("tents", month, 0, 40.0, 480.0 if month.month == 7 else 0.0))
        expected.append((None, month, 9 if month.month == 3 else 0, -1.0, 0.0))
        expected.append(("stray", month, 0, 0.0, 0.0))
    assert_rows_equal(forecast_from_monthly_sales(monthly_sales_df, 2025), expected)


@pytest.mark.parametrize("peak", [date(2021, 3, 1), date(2024, 3, 1)], ids=str)
def test_forecast_is_robust_to_single_outlier(spark, peak):
    months = [
        date(year, month_number, 1)
        for year in range(2021, 2025)
        for month_number in range(1, 13)
    ]
    rows = [("tents", month, 1_000_000 if month == peak else 100) for month in months]
    monthly_sales_df = create_df(
        spark, "category string, order_month date, sales long", rows
    )
    forecast = [
        row.forecast_sales
        for row in forecast_from_monthly_sales(monthly_sales_df, 2025).collect()
    ]
    assert sum(forecast) == pytest.approx(1200, rel=0.25)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.learned_repeat_purchase, "ordered_again"),
        (queries.learned_sales_forecast, "actual_sales"),
    ],
)
def test_predictions_have_no_data_leakage_from_holdout_year(
    spark, odd_dir, tmp_path, query, outcome
):
    tables = generate_edge_case_tables()
    training_sales = [
        line for line in tables["crm_sales_details"] if (line[3] or 0) < 20250101
    ]
    training_dir = write_data_dir(
        tmp_path, tables | {"crm_sales_details": training_sales}
    )
    expected_df = query(spark, training_dir).drop(outcome)
    assert_rows_equal(
        query(spark, odd_dir).drop(outcome), collect_sorted_rows(expected_df)
    )
