"""Temporary warehouses for running jobs on a data directory without affecting a real warehouse."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tallyhouse import schemas
from tallyhouse.jobs.refresh import rebuild_from_bronze
from tallyhouse.plans.queries import get_reporting_date
from tallyhouse.runtime import new_temp_path
from tallyhouse.sources.folder import get_table_path
from tallyhouse.sources.warehouse import DATABASES, Warehouse

# Scratch warehouses created by this application that have not been dropped yet.
_scratch_warehouses: list[Warehouse] = []


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch storage with unique database names.

    Its files are deleted when the application exits. Its entries in a persistent catalog are also
    dropped, unless the session has already stopped; call `drop_scratch_warehouses` before stopping
    the session in that case.
    """
    prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"), prefix)
    if (
        not _scratch_warehouses
        and spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    ):
        atexit.register(drop_scratch_warehouses)
    _scratch_warehouses.append(warehouse)
    return warehouse


def drop_scratch_warehouses() -> None:
    """Drop the databases and tables of the active session's scratch warehouses."""
    spark = SparkSession.getActiveSession()
    while spark and _scratch_warehouses:
        warehouse = _scratch_warehouses.pop()
        for database in DATABASES:
            spark.sql(
                f"DROP DATABASE IF EXISTS {warehouse.catalog_name(database)} CASCADE"
            )


def create_bronze_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = tuple(schemas.BRONZE)
) -> Warehouse:
    """Create a scratch warehouse with bronze tables backed by `data_dir`, which is only read."""
    warehouse = create_empty_warehouse(spark)
    for table in tables:
        warehouse.announce(f"bronze.{table}", get_table_path(data_dir, table))
    return warehouse


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with `create_bronze_warehouse`, then load silver and gold."""
    warehouse = create_bronze_warehouse(spark, data_dir)
    rebuild_from_bronze(warehouse, get_reporting_date(spark)).raise_on_failure()
    return warehouse
