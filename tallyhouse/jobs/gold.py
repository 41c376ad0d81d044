"""Publish the gold layer.

Gold tables are materialized, and their catalog names only point to the current load. Computing
them on read would regenerate surrogate keys and rejoin the entire fact table for every dashboard
query.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.jobs.steps import LoadLog, load_in_order
from tallyhouse.plans.dimensions import DIMENSIONS
from tallyhouse.plans.fact import (
    FACT_TABLE,
    build_fact_rows_by_month,
    build_order_lines,
)
from tallyhouse.plans.reports import customer_report, product_report
from tallyhouse.plans.silver import SilverLayer
from tallyhouse.plans.star import Star, StoredStar
from tallyhouse.sources.store import StagedLoad
from tallyhouse.sources.warehouse import Warehouse

_SALES = "crm_sales_details"
_STAR_TABLES = (*(dim.table for dim in DIMENSIONS), FACT_TABLE)


def publish_gold(
    warehouse: Warehouse, today: date, silver: SilverLayer | None = None
) -> LoadLog:
    """Rebuild the dimensions, the fact table and both reports from the silver layer.

    Surrogate keys are regenerated on every run, so all five tables are published atomically in a
    single step. Pass `silver` to use cleaned tables other than the warehouse's own.
    """

    def write_tables(load: StagedLoad, _: str) -> dict:
        if not silver:
            _record_lineage(warehouse, load, *_STAR_TABLES)
        star = write_star(load, silver or SilverLayer(warehouse.layer("silver")))
        write_reports(load, star, today)
        return {}

    return load_in_order(warehouse, "gold", ["*"], write_tables)


def changed_sources(warehouse: Warehouse) -> list[str]:
    """List the silver tables changed since gold was last published; empty if never published."""
    source_loads = warehouse.notes(f"gold.{FACT_TABLE}").get("sources", {})
    current_loads = _get_current_silver_loads(warehouse)
    return [
        table
        for table, load_id in source_loads.items()
        if current_loads[table] != load_id
    ]


def sync_gold_with_silver(warehouse: Warehouse, today: date) -> None:
    """Republish gold if silver has changed since the last publish.

    If the only change is appended order lines, the surrogate keys remain valid. In that case the
    dimensions are reused and only the new lines are joined to them.
    """
    if new_parts := _get_new_sales_parts(warehouse):
        _update_gold_incrementally(warehouse, today, new_parts).raise_on_failure()
    elif changed_sources(warehouse):
        publish_gold(warehouse, today).raise_on_failure()


def write_dimensions(load: StagedLoad, silver: SilverLayer) -> dict[str, DataFrame]:
    """Write the customer and product dimensions to a gold load and return the stored tables."""
    return load.write_all({dim.table: partial(dim.build, silver) for dim in DIMENSIONS})


def write_star(load: StagedLoad, silver: SilverLayer) -> Star:
    """Write both dimensions and the fact table to a gold load and return the stored star schema."""
    tables = write_dimensions(load, silver)
    fact_df = build_fact_rows_by_month(build_order_lines(silver(_SALES)), tables.get)
    tables[FACT_TABLE] = load.write(FACT_TABLE, fact_df, arranged=True)
    return StoredStar(tables.get)


def write_reports(load: StagedLoad, star: Star, today: date) -> dict[str, DataFrame]:
    """Write the customer and product reports to a gold load and return the stored tables."""
    return load.write_all(
        {
            "report_customers": partial(customer_report, star, today),
            "report_products": partial(product_report, star, today),
        }
    )


def _get_new_sales_parts(warehouse: Warehouse) -> list[str]:
    """List the silver sales parts not yet in the fact table; empty if anything else changed too."""
    current_loads = _get_current_silver_loads(warehouse)
    for table in _STAR_TABLES:
        source_loads = warehouse.notes(f"gold.{table}").get("sources", {})
        if source_loads | {_SALES: current_loads[_SALES]} != current_loads:
            return []
    loaded_parts = set(warehouse.notes(f"gold.{FACT_TABLE}").get("sales_parts", ()))
    parts = set(warehouse.parts(f"silver.{_SALES}"))
    return (
        sorted(parts - loaded_parts) if loaded_parts and loaded_parts <= parts else []
    )


def _update_gold_incrementally(
    warehouse: Warehouse, today: date, new_parts: list[str]
) -> LoadLog:
    def write_tables(load: StagedLoad, _: str) -> dict:
        _record_lineage(warehouse, load, FACT_TABLE)
        gold = warehouse.layer("gold")
        tables = {table: gold(table) for table in _STAR_TABLES}
        new_lines_df = build_order_lines(
            warehouse.read_parts(f"silver.{_SALES}", new_parts)
        )
        fact_df = tables[FACT_TABLE].unionByName(
            build_fact_rows_by_month(new_lines_df, gold)
        )
        tables[FACT_TABLE] = load.write(FACT_TABLE, fact_df, arranged=True)
        write_reports(load, StoredStar(tables.get), today)
        return {}

    return load_in_order(warehouse, "gold", ["*"], write_tables)


def _record_lineage(warehouse: Warehouse, load: StagedLoad, *tables: str) -> None:
    source_loads = _get_current_silver_loads(warehouse)
    for table in tables:
        load.note(table, sources=source_loads)
    load.note(FACT_TABLE, sales_parts=warehouse.parts(f"silver.{_SALES}"))


def _get_current_silver_loads(warehouse: Warehouse) -> dict[str, str | None]:
    return {
        table: warehouse.current_load(f"silver.{table}") for table in schemas.SILVER
    }
