"""Run jobs on a data directory in a scratch warehouse and return each job's log or result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs import analysis, exports, gold, merges
from tallyhouse.jobs.scratch import (
    create_empty_warehouse,
    create_loaded_warehouse,
    create_bronze_warehouse,
)
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.queries import get_reporting_date, get_silver_layer
from tallyhouse.plans.silver import with_load_timestamp
from tallyhouse.quality import profiles
from tallyhouse.runtime import run_in_parallel, create_log_df, new_temp_path, union_all
from tallyhouse.sources import catalog, upload
from tallyhouse.sources.folder import read_upload_lines
from tallyhouse.sources.warehouse import Warehouse


def bronze_crm_cust_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CRM customer records into a bronze table."""
    return _load_upload_to_bronze(spark, data_dir, "crm_cust_info")


def bronze_crm_prd_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded product versions into a bronze table."""
    return _load_upload_to_bronze(spark, data_dir, "crm_prd_info")


def bronze_crm_sales_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded order lines into a bronze table."""
    return _load_upload_to_bronze(spark, data_dir, "crm_sales_details")


def bronze_erp_loc_a101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded ERP locations into a bronze table."""
    return _load_upload_to_bronze(spark, data_dir, "erp_loc_a101")


def bronze_erp_cust_az12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded ERP demographics into a bronze table."""
    return _load_upload_to_bronze(spark, data_dir, "erp_cust_az12")


def bronze_erp_px_cat_g1v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded ERP categories into a bronze table."""
    return _load_upload_to_bronze(spark, data_dir, "erp_px_cat_g1v2")


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog objects of a fully loaded warehouse."""
    return catalog.list_objects(create_loaded_warehouse(spark, data_dir))


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the gold objects in the catalog."""
    return catalog.list_columns(_build_gold_warehouse(spark, data_dir))


def run_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory results and return the row and null counts of each."""
    warehouse = _build_star_warehouse(spark, data_dir)
    output_dir = new_temp_path(spark, "results")
    return analysis.run_exploration(warehouse, output_dir, get_reporting_date(spark))


def run_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rankings, trends, segments and reports, and return their row counts and sales."""
    warehouse = _build_star_warehouse(spark, data_dir)
    output_dir = new_temp_path(spark, "results")
    return analysis.run_analytics(warehouse, output_dir, get_reporting_date(spark))


def upsert_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded customers into silver and return all customers with their change type."""
    warehouse = _build_silver_warehouse(spark, data_dir, "crm_cust_info")
    changes = merges.merge_customers(warehouse, read_upload_lines(spark, data_dir))
    customers = warehouse.read(merges.CUSTOMERS).drop(schemas.LOAD_TIMESTAMP_COLUMN)
    return lookup(customers, "cst_id", changes).fillna("unchanged", "change_type")


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploaded product versions and return the updated product history."""
    warehouse = _build_silver_warehouse(spark, data_dir, "crm_prd_info")
    merges.merge_product_versions(warehouse, read_upload_lines(spark, data_dir))
    return warehouse.read(merges.PRODUCT_VERSIONS).drop(schemas.LOAD_TIMESTAMP_COLUMN)


def profile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and profile every column of bronze, silver and the star schema."""
    return profiles.profile_warehouse(create_loaded_warehouse(spark, data_dir))


def export_sorted_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five results as sorted CSV files and return their records, numbered in file order."""
    warehouse = _build_gold_warehouse(spark, data_dir)
    output_dir = new_temp_path(spark, "exports")

    def export(name: str) -> DataFrame:
        records = exports.add_export_row_numbers(
            exports.export_result(warehouse, name, output_dir)
        )
        return records.selectExpr(f"'{name}' AS result_name", "*")

    exported_dfs = run_in_parallel(
        spark, [partial(export, name) for name in exports.EXPORTS]
    )
    return union_all(exported_dfs).selectExpr(
        "result_name",
        "row_num",
        "coalesce(customer_key, product_key) AS entity_key",
        "coalesce(customer_name, product_name, string(order_month)) AS label",
        "order_year",
        "coalesce(total_sales, current_sales) AS sales",
    )


def _load_upload_to_bronze(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    valid_df = upload.parse_valid_rows(read_upload_lines(spark, data_dir), table)
    return create_empty_warehouse(spark).replace(f"bronze.{table}", valid_df)


def _build_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    silver_layer = get_silver_layer(spark, data_dir)
    gold.publish_gold(
        warehouse, get_reporting_date(spark), silver_layer
    ).raise_on_failure()
    return warehouse


def _build_star_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    load = warehouse.begin("gold")
    gold.write_star(load, get_silver_layer(spark, data_dir))
    load.publish()
    return warehouse


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, table: str
) -> Warehouse:
    warehouse = create_bronze_warehouse(spark, data_dir, [table])
    warehouse.replace(
        f"silver.{table}", with_load_timestamp(get_silver_layer(spark, data_dir)(table))
    )
    return warehouse
