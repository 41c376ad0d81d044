"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, expr, lit

from tallyhouse.functions.dates import calendar_months_between
from tallyhouse.plans.dimensions import CUSTOMERS
from tallyhouse.plans.star import HAS_ORDER_DATE, Star, make_aggregator
from tallyhouse.runtime import materialize

MEASURES = ("recency", "total_orders", "total_sales")
# Clipping and log scaling keep outlier dates and trade accounts from forming their own clusters.
FEATURES = (
    "least(greatest(recency, 0), 60)",
    "log1p(total_orders)",
    "log1p(greatest(total_sales, 0))",
)
# Training stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def learn_segments(
    star: Star, today: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each known customer a `segment_id`, starting at 1 for the lowest-spending segment."""
    aggregate_orders = make_aggregator(
        "max(order_date) AS last_day",
        "count(DISTINCT order_number) AS total_orders",
        "sum(sales_amount) AS total_sales",
        where=HAS_ORDER_DATE,
    )
    known_customers = (
        star.per(CUSTOMERS, aggregate_orders, "customer_key")
        .filter("known")
        .withColumn("recency", calendar_months_between("last_day", lit(today)))
    )
    customers = materialize(
        known_customers.select("customer_key", *MEASURES), "customer-measures"
    )
    return assign_segments(customers, num_segments, seed)


def assign_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Fit k-means on the `MEASURES` columns of a materialized DataFrame and add `segment_id`.

    Many customers have identical measures, so k-means runs on the distinct points, weighted by
    customer count. This gives the same centroids from far fewer rows.
    """
    scaled_features = _standardize_features(customers)
    if scaled_features is None:
        return customers.selectExpr("*", "1L AS segment_id")
    weighted_points = (
        customers.groupBy(*MEASURES).count().sortWithinPartitions(*MEASURES)
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        maxIter=100,
        tol=CONVERGENCE_TOLERANCE,
    )
    model = kmeans.fit(
        weighted_points.select(
            array_to_vector(scaled_features).alias("features"), "count"
        )
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda c: c[::-1],
    )

    distances = array(*map(_squared_distance, centroids))
    return (
        customers.withColumn("point", scaled_features)
        .withColumn("segment_id", array_position(distances, array_min(distances)))
        .drop("point")
    )


def _standardize_features(customers: DataFrame) -> Column | None:
    """Return the features scaled to zero mean and unit variance, or None if all are constant."""
    stats = customers.selectExpr(
        *(
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in FEATURES
        )
    ).first()
    if not any(stddev for _, stddev in stats):
        return None
    scaled_features = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(FEATURES, stats)
    ]
    return array(*scaled_features)


def _squared_distance(centroid: list[float]) -> Column:
    return expr(
        " + ".join(f"pow(point[{i}] - ({x!r}D), 2)" for i, x in enumerate(centroid))
    )
