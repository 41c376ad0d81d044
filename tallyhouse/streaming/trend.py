"""Incrementally maintain an exact monthly trend from streaming order lines.

Structured Streaming does not support exact distinct counts. Instead, the stream keeps state for
each (month, customer) pair and tracks the micro-batch in which it first appeared. Each month's
customer count is then incremented by the batch's new pairs. The work per batch scales with the
batch rather than the history, and because the state is an aggregate, rows for a hot customer key
are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.lookup import among, attach
from tallyhouse.plans.dimensions import CUSTOMERS, DIMENSIONS
from tallyhouse.plans.fact import join_dimensions, build_order_lines
from tallyhouse.plans.silver import clean_sales
from tallyhouse.runtime import Materializer, materialize, union_all
from tallyhouse.sources.folder import LayerReader
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.ingest import KEY_SOURCE
from tallyhouse.streaming.sinks import Sink

HISTORICAL_SALES_TABLE = "bronze.crm_sales_details"
LIVE_TREND_TABLE = "gold.live_trend_monthly"


def follow_monthly_trend(
    warehouse: Warehouse, raw_sales_df: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that updates monthly sales, distinct customers and units, even for late rows."""
    read_gold = warehouse.layer("gold")
    warehouse.create_missing(HISTORICAL_SALES_TABLE)

    def merge_batch(
        changes_df: DataFrame, batch_id: int, materializer: Materializer
    ) -> None:
        changes_df = materializer(changes_df, "changes")
        customers_df = read_gold(CUSTOMERS.table).selectExpr(
            "customer_id AS customer", "true AS known"
        )
        customers_df = materializer(
            among(customers_df, changes_df.filter("is_new"), "customer"), "customers"
        )
        changes_df = attach(changes_df, "customer", customers_df)
        load = warehouse.begin()
        trend_df = apply_changes(warehouse.read(LIVE_TREND_TABLE), changes_df, batch_id)
        load.write_parts(LIVE_TREND_TABLE, trend_df, "batch", lit(batch_id), kept=[])
        load.publish()

    lines_df = build_order_lines(clean_sales(raw_sales_df))
    history_df = build_order_lines(warehouse.read(HISTORICAL_SALES_TABLE))
    state_df = aggregate_running_state(
        _replicate_by_join_cardinality(lines_df, read_gold, history_df)
    )
    return [
        Sink(warehouse, LIVE_TREND_TABLE, interval, depends_on=KEY_SOURCE).merge(
            state_df, merge_batch
        )
    ]


def aggregate_running_state(sales_df: DataFrame) -> DataFrame:
    """Aggregate to one running-total row per month (null customer) and one per (month, customer).

    The batch timestamp is fixed at planning time and reused on replay, so it identifies the batch.
    `is_new` is true while a customer has appeared in only one batch for that month.
    """
    stacked_df = sales_df.filter("order_date IS NOT NULL").select(
        month_start("order_date").alias("order_month"),
        current_timestamp().alias("batch_time"),
        expr(
            "stack(2, NULL, sales_amount, quantity, customer_id, NULL, NULL)"
            " AS (customer, sales, units)"
        ),
    )
    return stacked_df.groupBy("order_month", "customer").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("units").alias("total_quantity"),
        expr("min(batch_time) = max(batch_time) AS is_new"),
    )


def apply_changes(
    stored_df: DataFrame, changes_df: DataFrame, batch_id: int
) -> DataFrame:
    """Idempotently merge a batch from `aggregate_running_state` into the stored monthly totals.

    A `known` customer appears in `changes_df` once per matching dimension row.
    """
    monthly_updates_df = changes_df.groupBy("order_month").agg(
        expr("max(total_sales) AS total_sales"),
        expr("max(total_quantity) AS total_quantity"),
        expr("count_if(is_new AND known) AS newcomers"),
    )
    already_applied = f"max(dwh_batch_id) >= {batch_id}"
    version = f"coalesce(dwh_batch_id, {batch_id})"
    return (
        union_all([stored_df, monthly_updates_df])
        .groupBy("order_month")
        .agg(
            expr(f"max_by(total_sales, {version}) AS total_sales"),
            expr(f"max_by(total_quantity, {version}) AS total_quantity"),
            expr(
                f"zeroifnull(max(total_customers)) + if({already_applied}, 0, zeroifnull(max(newcomers)))"
                " AS total_customers"
            ),
            expr(f"max({version}) AS dwh_batch_id"),
        )
    )


def _replicate_by_join_cardinality(
    lines_df: DataFrame, read_gold: LayerReader, sample_df: DataFrame
) -> DataFrame:
    """Replicate order lines to match the fact table's join fan-out, joining only duplicate keys."""
    duplicate_keys = {}
    for dimension in DIMENSIONS:
        key_counts_df = (
            read_gold(dimension.table)
            .groupBy(dimension.business_key)
            .agg(count("*").alias("copies"))
        )
        duplicate_keys[dimension] = materialize(
            key_counts_df.filter("copies > 1"), "repeated"
        )
    return join_dimensions(lines_df, duplicate_keys, sample_df)
