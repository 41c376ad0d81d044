"""Queries that compute the silver tables, star schema and reports directly from a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import reports
from tallyhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from tallyhouse.plans.silver import SilverLayer, SilverView
from tallyhouse.plans.star import DerivedStarSchema, Star
from tallyhouse.sources.folder import get_bronze_reader

TODAY_CONF_KEY = "spark.tallyhouse.today"
DEFAULT_TODAY = date(2026, 1, 1)


def get_reporting_date(spark: SparkSession) -> date:
    """Return the reporting date for named queries, read from config for reproducible results."""
    return date.fromisoformat(spark.conf.get(TODAY_CONF_KEY, DEFAULT_TODAY.isoformat()))


def get_silver_layer(spark: SparkSession, data_dir: str) -> SilverLayer:
    """Return the silver layer derived from a data folder."""
    return SilverView(get_bronze_reader(spark, data_dir), get_reporting_date(spark))


def get_star_schema(spark: SparkSession, data_dir: str) -> Star:
    """Return the star schema derived from a data folder."""
    return DerivedStarSchema(spark, get_silver_layer(spark, data_dir))


def get_reports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Build the customer and product reports for a data folder from a shared star schema."""
    star = get_star_schema(spark, data_dir).prepared(*reports.REPORT_COLUMNS)
    today = get_reporting_date(spark)
    return reports.customer_report(star, today), reports.product_report(star, today)


def silver_crm_cust_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CRM record for each customer, with trimmed names and decoded values."""
    return get_silver_layer(spark, data_dir)("crm_cust_info")


def silver_crm_prd_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with split keys and end dates derived from the next version."""
    return get_silver_layer(spark, data_dir)("crm_prd_info")


def silver_crm_sales_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with parsed dates and repaired amounts and prices."""
    return get_silver_layer(spark, data_dir)("crm_sales_details")


def silver_erp_cust_az12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP demographics with normalized keys and genders, and future birthdates nulled."""
    return get_silver_layer(spark, data_dir)("erp_cust_az12")


def silver_erp_loc_a101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP locations with normalized customer numbers and full country names."""
    return get_silver_layer(spark, data_dir)("erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP categories with trimmed, uppercase text."""
    return get_silver_layer(spark, data_dir)("erp_px_cat_g1v2")


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: CRM customers with ERP data and sequential surrogate keys."""
    return CUSTOMERS.build(get_silver_layer(spark, data_dir))


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: current versions with category and sequential surrogate keys."""
    return PRODUCTS.build(get_silver_layer(spark, data_dir))


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: cleaned order lines with their customer and product keys."""
    return get_star_schema(spark, data_dir).fact()


def report_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile, segment, recency, totals and averages per customer."""
    return reports.customer_report(
        get_star_schema(spark, data_dir), get_reporting_date(spark)
    )


def report_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier, recency, totals and averages per product."""
    return reports.product_report(
        get_star_schema(spark, data_dir), get_reporting_date(spark)
    )


def report_products_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost, average selling price and performance tier per product."""
    return reports.build_selling_price_report(get_star_schema(spark, data_dir))


def report_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of each report by total sales."""
    return reports.get_top_report_rows(*get_reports(spark, data_dir))
