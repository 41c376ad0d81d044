"""Predict the probability that each customer orders again within a calendar year.

A logistic regression is trained on a customer snapshot from one year earlier, labeled by whether
each customer then ordered again. The prediction year is excluded from training. If most customers
were acquired after that snapshot, the cutoff moves to the month by which half had been acquired,
and time features are scaled to the shorter label window.
"""

from __future__ import annotations

import math
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, datediff, exp, expr, lit

from tallyhouse.functions.dates import month_start
from tallyhouse.plans.dimensions import CUSTOMERS
from tallyhouse.plans.star import Star
from tallyhouse.runtime import materialize

# Integer activity metrics, capped where larger values add no signal. This bounds the number of
# distinct combinations for any number of customers, and training only needs the count of each.
ACTIVITY_METRICS = {
    "idle_months": "least((ceil(months_between(since, last_order_date)) - 1) * 12 DIV months, 60)",
    "orders": "least(past_orders, 50)",
    "recent_orders": "least(recent_orders, 24)",
}
FEATURES = (
    "idle_months / 12",
    "log1p(idle_months)",
    "log1p(orders)",
    "log1p(recent_orders)",
)
REGULARIZATION = 1e-4


def predict_repeat_purchase(star: Star, year: int) -> DataFrame:
    """Return the purchase probability and outcome in `year` for each customer with prior orders."""
    cutoff_date = date(year, 1, 1)
    scoring_df = _build_customer_histories(star, cutoff_date, 12)
    months = _get_label_window_months(scoring_df, cutoff_date)
    training_df = _build_customer_histories(
        star, date(year - 1, 13 - months, 1), months
    )
    return (
        scoring_df.withColumns(
            {name: expr(sql) for name, sql in ACTIVITY_METRICS.items()}
        )
        .withColumn("probability", _fit_probability_model(training_df))
        .select(
            "customer_key",
            "past_orders",
            "last_order_date",
            "ordered_again",
            "probability",
        )
    )


def _get_label_window_months(histories: DataFrame, cutoff_date: date) -> int:
    """Return the whole months from the median first order to `cutoff_date`, clamped to 1-12."""
    cohort_sizes = sorted(
        histories.groupBy(month_start("first_order_date")).count().collect()
    )
    remaining_to_median = sum(count for _, count in cohort_sizes) / 2
    for month, count in cohort_sizes:
        remaining_to_median -= count
        if remaining_to_median <= 0:
            return min(max((cutoff_date.year - month.year) * 12 - month.month, 1), 12)
    return 12


def _build_customer_histories(star: Star, since: date, months: int) -> DataFrame:
    """Summarize each known customer's orders before `since` and flag any in the next `months`."""
    aggregate_orders = partial(
        _summarize_orders, since=f"DATE '{since}'", months=months
    )
    histories = star.per(
        CUSTOMERS, aggregate_orders, "customer_key", repeats_matter=False
    )
    return materialize(histories.filter("known"), "order-histories")


def _summarize_orders(
    sales: DataFrame, customer: str, since: str, months: int
) -> DataFrame:
    history_filter = f"FILTER (WHERE order_date < {since})"
    recent_filter = f"FILTER (WHERE last >= add_months({since}, -{months}))"
    return (
        sales.filter(f"order_date < add_months({since}, {months})")
        .groupBy(customer, "order_number")
        .agg(
            expr(f"min(order_date) {history_filter} AS first"),
            expr(f"max(order_date) {history_filter} AS last"),
            expr(f"bool_or(order_date >= {since}) AS again"),
        )
        .groupBy(customer)
        .agg(
            expr("count(order_number) FILTER (WHERE last IS NOT NULL) AS past_orders"),
            expr(f"count(order_number) {recent_filter} AS recent_orders"),
            expr("min(first) AS first_order_date"),
            expr("max(last) AS last_order_date"),
            expr("bool_or(again) AS ordered_again"),
        )
        .filter("last_order_date IS NOT NULL")
        .selectExpr("*", f"{since} AS since", f"{months} AS months")
    )


def _fit_probability_model(training_df: DataFrame) -> Column:
    """Fit the model and return a probability expression over the `ACTIVITY_METRICS` columns."""
    metric_columns = [expr(sql).alias(name) for name, sql in ACTIVITY_METRICS.items()]
    counts_df = training_df.groupBy(
        *metric_columns, col("ordered_again").cast("double").alias("label")
    ).count()
    counts_df = materialize(counts_df.orderBy(*ACTIVITY_METRICS, "label"), "standings")
    total, positives = (
        counts_df.selectExpr("sum(count)", "sum(count * label)").fillna(0).first()
    )
    if positives in (0, total):
        # Without both classes, only a base rate can be estimated, using Laplace smoothing. Assume
        # it applies after six months of inactivity and the odds decay by a factor of e per year.
        idle_years = datediff("since", "last_order_date") / 365
        return 1 / (
            1
            + exp(
                idle_years - 0.5 - math.log((positives + 1) / (total - positives + 1))
            )
        )

    features = array_to_vector(array(*map(expr, FEATURES)))
    regression = LogisticRegression(weightCol="count", regParam=REGULARIZATION)
    model = regression.fit(counts_df.withColumn("features", features))
    weights = model.coefficients.toArray().tolist()
    terms = (
        expr(feature) * weight
        for feature, weight in zip(FEATURES, weights, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
