"""Cleaning rules that transform each bronze table into its silver table.

Only customers and product versions require a shuffle. The other four tables, including the large
sales table, use row-level transformations.
"""

from __future__ import annotations

from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_sub,
    desc_nulls_first,
    expr,
    lit,
    localtimestamp,
    replace,
    substr,
    substring,
    to_date,
    translate,
    trim,
    try_multiply,
    try_subtract,
    upper,
    when,
    zeroifnull,
)

from tallyhouse import schemas
from tallyhouse.functions.dates import date_from_number
from tallyhouse.functions.numbers import exact_ratio
from tallyhouse.functions.text import decode
from tallyhouse.operators.versions import deduplicate_by_key, with_next_version_date
from tallyhouse.sources.folder import LayerReader

UNKNOWN = "n/a"

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "": UNKNOWN,
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
}

# Customer number prefix used by an older ERP release.
LEGACY_PREFIX = "NAS"
# Earliest and latest plausible order dates, as yyyymmdd.
VALID_DATE_RANGE = (19000101, 20500101)

_VERSION_ORDER = ("started_at", "prd_id", "prd_nm", "prd_cost", "prd_line")


class SilverLayer:
    """Provides access to stored silver tables by name."""

    def __init__(self, reader: LayerReader):
        self._tables = cache(reader)

    def __call__(self, table: str) -> DataFrame:
        return self._tables(table)

    def customer_records(self) -> DataFrame:
        """Return cleaned CRM records without a shuffle, including at least the latest per id."""
        return self("crm_cust_info")

    def open_versions(self) -> DataFrame:
        """Return the product versions with no end date."""
        return self("crm_prd_info").filter("prd_end_dt IS NULL")


class SilverView(SilverLayer):
    """A silver layer whose tables are computed from bronze on read."""

    def __init__(self, bronze: LayerReader, today: date):
        transforms = {
            "crm_cust_info": clean_customers,
            "crm_prd_info": clean_products,
            "crm_sales_details": clean_sales,
            "erp_cust_az12": partial(clean_demographics, today=today),
            "erp_loc_a101": clean_locations,
            "erp_px_cat_g1v2": clean_categories,
        }
        self._bronze = cache(bronze)
        super().__init__(lambda table: transforms[table](self._bronze(table)))

    def customer_records(self) -> DataFrame:
        return customer_records(self._bronze("crm_cust_info"))

    def open_versions(self) -> DataFrame:
        return open_versions(self._bronze("crm_prd_info"))


def with_load_timestamp(df: DataFrame) -> DataFrame:
    """Add the load timestamp column included in every stored silver table."""
    return df.withColumn(schemas.LOAD_TIMESTAMP_COLUMN, localtimestamp())


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each customer id."""
    return get_latest_customer_records(customer_records(raw_df))


def customer_records(raw_df: DataFrame) -> DataFrame:
    """Drop CRM records with a null id, trim names and map codes to labels."""
    return raw_df.filter("cst_id IS NOT NULL").withColumns(
        {
            "cst_firstname": trim("cst_firstname"),
            "cst_lastname": trim("cst_lastname"),
            "cst_marital_status": decode("cst_marital_status", MARITAL_STATUSES),
            "cst_gndr": decode("cst_gndr", CRM_GENDERS),
        }
    )


def get_latest_customer_records(
    records_df: DataFrame, *tiebreakers: Column
) -> DataFrame:
    """Deduplicate cleaned records to the latest per id, treating a null create date as latest.

    Ties are broken by column values, so the result is independent of arrival order. `tiebreakers`
    order records that match on all of those values.
    """
    value_cols = (
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
    )
    order_by = [
        desc_nulls_first("cst_create_date"),
        *map(asc_nulls_last, value_cols),
        *tiebreakers,
    ]
    return deduplicate_by_key(records_df, "cst_id", order_by)


def split_product_key() -> dict[str, Column]:
    """Return expressions that split `prd_key` into an ERP-format category id and product number."""
    return {
        "cat_id": translate(substring("prd_key", 1, 5), "-", "_"),
        "prd_key": substr("prd_key", lit(7)),
    }


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Clean product versions, end-dating each the day before its raw key's next version starts."""
    order_by = [*map(asc_nulls_last, _VERSION_ORDER)]
    return (
        with_next_version_date(
            _prepare_product_versions(raw_df),
            "raw_key",
            "prd_start_dt",
            order_by,
            "next_start",
        )
        .withColumn("prd_end_dt", date_sub("next_start", 1))
        .selectExpr(*schemas.SILVER["crm_prd_info"].names[:-1])
    )


def open_versions(raw_df: DataFrame) -> DataFrame:
    """Return the `clean_products` rows with no end date, without end-dating the full history.

    These are the latest dated version of each raw key, plus all versions with a null start date.
    """
    versions_df = _prepare_product_versions(raw_df).withColumn(
        "prd_end_dt", expr("CAST(NULL AS DATE)")
    )
    latest_first = [*map(desc_nulls_first, _VERSION_ORDER)]
    return (
        deduplicate_by_key(
            versions_df.filter("started_at IS NOT NULL"), "raw_key", latest_first
        )
        .union(versions_df.filter("started_at IS NULL"))
        .selectExpr(*schemas.SILVER["crm_prd_info"].names[:-1])
    )


def _prepare_product_versions(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr(
        "*", "prd_key AS raw_key", "prd_start_dt AS started_at"
    ).withColumns(
        {
            **split_product_key(),
            "prd_cost": zeroifnull("prd_cost"),
            "prd_line": decode("prd_line", PRODUCT_LINES, UNKNOWN),
            "prd_start_dt": to_date("started_at"),
        }
    )


def sales_cleaning_expressions() -> dict[str, Column]:
    """Return the sales cleaning expressions, keyed by the column they replace.

    Amount and price are repaired independently from the raw values. A line can therefore remain
    inconsistent, which the quality checks report.
    """
    amount = col("sls_sales")
    quantity = col("sls_quantity")
    price = col("sls_price")
    abs_price = when(price < 0, try_subtract(lit(0), price)).otherwise(price)
    implied_price = F.round(exact_ratio(amount, quantity)).try_cast("long")
    return {
        "sls_order_dt": date_from_number("sls_order_dt", *VALID_DATE_RANGE),
        "sls_ship_dt": date_from_number("sls_ship_dt"),
        "sls_due_dt": date_from_number("sls_due_dt"),
        "sls_sales": coalesce(
            try_multiply(quantity, abs_price), when(amount > 0, amount)
        ),
        "sls_price": when(price > 0, price).otherwise(implied_price),
    }


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Parse dates and repair amounts and prices, preserving all rows and other columns."""
    return raw_df.withColumns(sales_cleaning_expressions())


def clean_demographics(raw_df: DataFrame, today: date) -> DataFrame:
    """Normalize ERP customer numbers and genders to CRM format; null birthdates after `today`."""
    customer_number = col("cid")
    birthdate = col("bdate")
    unprefixed = substr(customer_number, lit(len(LEGACY_PREFIX) + 1))
    return raw_df.withColumns(
        {
            "cid": when(
                customer_number.startswith(LEGACY_PREFIX), unprefixed
            ).otherwise(customer_number),
            "bdate": when(birthdate <= today, birthdate),
            "gen": decode("gen", ERP_GENDERS, UNKNOWN),
        }
    )


def clean_locations(raw_df: DataFrame) -> DataFrame:
    """Normalize ERP customer numbers to CRM format and map country codes to full names."""
    fallback_country = coalesce(trim("cntry"), lit(UNKNOWN))
    return raw_df.withColumns(
        {
            "cid": replace("cid", lit("-")),
            "cntry": decode("cntry", COUNTRIES, fallback_country),
        }
    )


def clean_categories(raw_df: DataFrame) -> DataFrame:
    """Trim and uppercase the ERP category text columns."""
    text_cols = ("cat", "subcat", "maintenance")
    return raw_df.withColumns({name: upper(trim(name)) for name in text_cols})
