"""Entry points for running data quality checks, suites and audits directly on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.gold import write_reports
from tallyhouse.plans.queries import (
    get_reporting_date,
    get_reports,
    get_silver_layer,
    get_star_schema,
)
from tallyhouse.plans.reports import REPORT_COLUMNS, REPORT_MEASURES
from tallyhouse.quality import audits, gold, silver, suites
from tallyhouse.runtime import new_temp_path
from tallyhouse.sources.folder import get_bronze_reader, read_table
from tallyhouse.sources.store import TableStore


def dq_silver_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate primary keys of silver customers and product versions."""
    return silver.find_invalid_primary_keys(get_silver_layer(spark, data_dir))


def dq_silver_untrimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that still have leading or trailing spaces after cleaning."""
    return silver.find_untrimmed_values(get_silver_layer(spark, data_dir))


def dq_silver_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the five standardized code columns."""
    return silver.get_distinct_code_values(get_silver_layer(spark, data_dir))


def dq_silver_prd_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with a negative or null cost."""
    return silver.find_invalid_costs(get_silver_layer(spark, data_dir))


def dq_silver_prd_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions whose end date precedes their start date."""
    return silver.find_invalid_version_ranges(get_silver_layer(spark, data_dir))


def dq_bronze_sales_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze order lines whose integer due date is 0, the wrong length or out of range."""
    return silver.find_invalid_raw_due_dates(get_bronze_reader(spark, data_dir))


def dq_silver_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose order date is after the ship date or due date."""
    return silver.find_invalid_order_dates(get_silver_layer(spark, data_dir))


def dq_silver_sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (amount, quantity, price) combinations that are still inconsistent after repair."""
    return silver.find_inconsistent_amounts(get_silver_layer(spark, data_dir))


def dq_silver_birthdate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range birthdates in the silver ERP demographics."""
    return silver.find_implausible_birthdates(
        get_silver_layer(spark, data_dir), get_reporting_date(spark)
    )


def dq_gold_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate surrogate and business keys in the dimensions."""
    return gold.find_duplicate_dimension_keys(get_star_schema(spark, data_dir))


def dq_gold_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with no matching customer or no matching product."""
    return gold.find_unmatched_sales(get_star_schema(spark, data_dir))


def dq_unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs and product numbers found in order lines but not in the dimensions."""
    return gold.find_unknown_references(
        get_silver_layer(spark, data_dir), get_star_schema(spark, data_dir)
    )


def dq_gold_order_line_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (order, product) pairs in the fact table."""
    return gold.find_duplicate_order_lines(get_star_schema(spark, data_dir))


def dq_gold_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per month with missing or inconsistent amounts or dates."""
    return gold.count_business_rule_violations(get_star_schema(spark, data_dir))


def dq_report_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total sales per segment for both reports."""
    return gold.summarize_report_segments(*get_reports(spark, data_dir))


def silver_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of sales repairs made during cleaning, and their revenue impact."""
    return audits.audit_sales_repairs(read_table(spark, data_dir, "crm_sales_details"))


def crm_erp_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit CRM and ERP customer numbers for missing matches, duplicates and gender conflicts."""
    return audits.compute_match_coverage(get_silver_layer(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM IDs that resolve to the same customer through shared customer numbers."""
    return audits.resolve_customer_identities(
        read_table(spark, data_dir, "crm_cust_info")
    )


def run_silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver check suite and return its results."""
    bronze_reader = get_bronze_reader(spark, data_dir)
    silver_reader = get_silver_layer(spark, data_dir)
    return suites.run_silver_checks(
        bronze_reader,
        silver_reader,
        get_reporting_date(spark),
        _create_temp_store(spark),
    )


def run_gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the star schema check suite and return its results."""
    silver_reader = get_silver_layer(spark, data_dir)
    star = get_star_schema(spark, data_dir)
    return suites.run_gold_checks(silver_reader, star, _create_temp_store(spark))


def run_report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report check suite and return its results."""
    store = _create_temp_store(spark)
    star = get_star_schema(spark, data_dir).excerpt(*REPORT_COLUMNS, *REPORT_MEASURES)
    reports = write_reports(store.begin(), star, get_reporting_date(spark))
    return suites.run_report_checks(star, *reports.values(), store)


def _create_temp_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_temp_path(spark, "checks"))
