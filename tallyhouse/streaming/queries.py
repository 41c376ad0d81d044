"""Run the streams over a data folder in a scratch warehouse. Each returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs import merges
from tallyhouse.jobs.gold import write_dimensions
from tallyhouse.jobs.scratch import (
    create_empty_warehouse,
    create_loaded_warehouse,
    create_bronze_warehouse,
)
from tallyhouse.plans.queries import get_reporting_date, get_silver_layer
from tallyhouse.runtime import materialize, union_all
from tallyhouse.sources.folder import UPLOAD_TABLE, stream_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import trend

_SALES_TABLE = "crm_sales_details"


def _create_warehouse_with_dimensions(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_bronze_warehouse(spark, data_dir, [_SALES_TABLE])
    load = warehouse.begin("gold")
    write_dimensions(load, get_silver_layer(spark, data_dir))
    load.publish()
    return warehouse
