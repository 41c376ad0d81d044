"""Train and apply the models directly on a data directory.

Predictions cover the last full year before the reporting date, so each one is returned with its
actual outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.forecast import forecast_sales
from tallyhouse.learning.repeat_purchase import predict_repeat_purchase
from tallyhouse.learning.segments import learn_segments
from tallyhouse.plans.queries import get_reporting_date, get_star_schema


def learned_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return learn_segments(get_star_schema(spark, data_dir), get_reporting_date(spark))


def learned_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repeat purchase probability and actual outcome for last year."""
    return predict_repeat_purchase(
        get_star_schema(spark, data_dir), get_reporting_date(spark).year - 1
    )


def learned_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last year's forecast and actual monthly sales per category."""
    return forecast_sales(
        get_star_schema(spark, data_dir), get_reporting_date(spark).year - 1
    )
