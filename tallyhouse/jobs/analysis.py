"""Running whole families of analyses on one state of the gold layer, and storing the results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.analytics import exploration, rankings, segments, totals, trends
from tallyhouse.jobs.gold import write_reports
from tallyhouse.operators.profile import null_cells, row_count, sum_first_available
from tallyhouse.plans.star import Star, StoredStar
from tallyhouse.runtime import run_in_parallel, materialize, union_all
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse

_SALES_COLUMNS = ("total_sales", "monthly_sales", "current_sales")


def run_exploration(warehouse: Warehouse, output: str, today: date) -> DataFrame:
    """Store the exploratory results in a `TableStore` at `output`; give their rows and nulls."""
    star = StoredStar(warehouse.layer("gold"))
    measures, products, revenue, orders = _shared(
        warehouse.spark,
        star,
        exploration.exact_measures,
        totals.product_revenue,
        totals.customer_revenue,
        totals.customer_orders,
    )
    results = {
        "eda_product_hierarchy": partial(exploration.product_hierarchy, star),
        "eda_order_date_range": partial(exploration.order_date_range, star),
        "eda_customer_age_range": partial(exploration.customer_age_range, star, today),
        "eda_measures": partial(exploration.measures, measures),
        "eda_kpi_report": partial(exploration.kpi_report, measures),
        "eda_customers_by_country": partial(exploration.customers_by, star, "country"),
        "eda_customers_by_gender": partial(exploration.customers_by, star, "gender"),
        "eda_products_by_category": partial(exploration.products_by_category, star),
        "eda_revenue_by_category": partial(exploration.revenue_by_category, products),
        "eda_revenue_by_customer": lambda: revenue,
        "eda_items_by_country": partial(exploration.items_by_country, star),
        "rank_best_products": partial(rankings.best_products, products),
        "rank_best_products_with_ties": partial(
            rankings.best_products_with_ties, products
        ),
        "rank_worst_products": partial(rankings.worst_products, products),
        "rank_best_customers": partial(rankings.best_customers, revenue),
        "rank_bottom3_customers_orders": partial(
            rankings.customers_with_fewest_orders, orders
        ),
        "rank_lowest3_order_levels": partial(rankings.lowest_order_levels, orders),
        "rank_order_count_histogram": partial(rankings.order_count_histogram, orders),
        "rank_functions_compared": partial(rankings.rank_functions_compared, orders),
    }
    return _store(TableStore(warehouse.spark, output), results, null_cells)


def run_analytics(warehouse: Warehouse, output: str, today: date) -> DataFrame:
    """Store rankings, trends, segments and reports at `output`; give their rows and sales.

    The reports also replace those in the gold layer, which moves their ages and recency to `today`.
    """
    reports_load = warehouse.begin("gold")
    star = StoredStar(warehouse.layer("gold"))
    shared = (totals.product_revenue, totals.customer_revenue, totals.monthly_sales)
    reports, (products, revenue, months) = run_in_parallel(
        warehouse.spark,
        [
            partial(write_reports, reports_load, star, today),
            partial(_shared, warehouse.spark, star, *shared),
        ],
    )
    reports_load.publish()
    results = {
        "rank_best_matched_products": partial(rankings.best_known_products, products),
        "rank_worst_matched_products": partial(rankings.worst_known_products, products),
        "rank_best_customer_levels": partial(rankings.best_customer_levels, revenue),
        "trend_monthly": partial(trends.monthly_trend, star),
        "cumulative_running_total": partial(trends.running_total, months),
        "cumulative_ytd": partial(trends.year_to_date, months),
        "performance_yoy": partial(trends.yearly_performance, star),
        "segment_products_by_cost": partial(segments.products_by_cost, star),
        "segment_customers_by_spend": partial(segments.customers_by_spend, star),
        "part_to_whole_category": partial(segments.category_shares, products),
        **{name: partial(reports.get, name) for name in reports},
    }

    def sales_covered(result: DataFrame) -> Column:
        return sum_first_available(result, _SALES_COLUMNS).alias("sales_covered")

    return _store(TableStore(warehouse.spark, output), results, sales_covered)


def _shared(
    spark: SparkSession, star: Star, *aggregates: Callable[[Star], DataFrame]
) -> list[DataFrame]:
    """Compute, once each, the aggregates of the fact that several analyses start from."""

    def compute(aggregate: Callable[[Star], DataFrame]) -> DataFrame:
        return materialize(aggregate(star), aggregate.__name__)

    return run_in_parallel(
        spark, [partial(compute, aggregate) for aggregate in aggregates]
    )


def _store(
    store: TableStore,
    results: Mapping[str, Callable[[], DataFrame]],
    figure: Callable[[DataFrame], Column],
) -> DataFrame:
    load = store.begin()
    stored = load.write_all(results)
    load.publish()
    return union_all(
        result.agg(expr(f"'{name}' AS result_name"), row_count(), figure(result))
        for name, result in stored.items()
    )
