"""Data quality checks for issues that remain in the silver tables after cleaning."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, expr, least, zeroifnull

from tallyhouse import schemas
from tallyhouse.functions.numbers import differs_from_product
from tallyhouse.functions.planning import with_pushdown_barrier
from tallyhouse.functions.text import is_padded
from tallyhouse.plans.silver import VALID_DATE_RANGE
from tallyhouse.quality import rules
from tallyhouse.runtime import union_all
from tallyhouse.sources.folder import LayerReader

PRIMARY_KEYS = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id"}
TRIMMED_COLUMNS = {
    "crm_cust_info": ("cst_key",),
    "crm_prd_info": ("prd_nm",),
    "erp_px_cat_g1v2": ("cat", "subcat", "maintenance"),
}
CODE_COLUMNS = {
    "crm_cust_info": "cst_marital_status",
    "crm_prd_info": "prd_line",
    "erp_cust_az12": "gen",
    "erp_loc_a101": "cntry",
    "erp_px_cat_g1v2": "maintenance",
}
# The earliest plausible birthdate of a customer.
EARLIEST_BIRTHDATE = date(1924, 1, 1)


def find_invalid_primary_keys(
    silver: LayerReader, tables: Iterable[str] = tuple(PRIMARY_KEYS)
) -> DataFrame:
    """Return null or duplicate customer and product IDs."""
    return union_all(
        rules.find_primary_key_violations(
            silver(table), PRIMARY_KEYS[table]
        ).selectExpr(f"'{table}' AS table_name", "*")
        for table in tables
    )


def find_untrimmed_values(silver: LayerReader) -> DataFrame:
    """Return values with leading or trailing spaces in columns that should be trimmed."""
    columns = [
        (table, column) for table, names in TRIMMED_COLUMNS.items() for column in names
    ]
    return _apply_rule_per_column(silver, columns, rules.padded_values)


def find_untrimmed_rows(silver: LayerReader, table: str) -> DataFrame:
    """Return the rows of `table` that contain a value reported by `find_untrimmed_values`."""
    untrimmed_flags = array(*map(is_padded, TRIMMED_COLUMNS[table]))
    return _read_without_load_timestamp(silver, table).filter(
        array_contains(untrimmed_flags, True)
    )


def get_distinct_code_values(silver: LayerReader) -> DataFrame:
    """Return the distinct values of the standardized code columns."""
    return _apply_rule_per_column(silver, CODE_COLUMNS.items(), rules.distinct_values)


def find_invalid_costs(silver: LayerReader) -> DataFrame:
    """Return product versions with a negative or null cost."""
    costs_df = silver("crm_prd_info").select("prd_id", "prd_key", "prd_cost")
    return costs_df.filter("(prd_cost >= 0) IS NOT TRUE")


def find_invalid_version_ranges(silver: LayerReader) -> DataFrame:
    """Return product versions that end before they start because the next starts the same day."""
    return _read_without_load_timestamp(silver, "crm_prd_info").filter(
        "prd_end_dt < prd_start_dt"
    )


def find_invalid_raw_due_dates(bronze: LayerReader) -> DataFrame:
    """Return bronze order lines with a due date outside `VALID_DATE_RANGE`, showing 0 as null."""
    invalid_df = bronze("crm_sales_details").filter(
        ~col("sls_due_dt").between(*VALID_DATE_RANGE)
    )
    return invalid_df.selectExpr("sls_ord_num", "nullifzero(sls_due_dt) AS sls_due_dt")


def find_invalid_order_dates(silver: LayerReader) -> DataFrame:
    """Return order lines whose order date is after the ship date or due date."""
    is_invalid = with_pushdown_barrier(
        expr("sls_order_dt > least(sls_ship_dt, sls_due_dt)")
    )
    return (
        _read_without_load_timestamp(silver, "crm_sales_details")
        .withColumn("late", is_invalid)
        .filter("late")
        .drop("late")
    )


def find_inconsistent_amounts(silver: LayerReader) -> DataFrame:
    """Return the distinct invalid combinations of amount, quantity and price.

    A combination is invalid if any value is null or non-positive, or amount != quantity * price.
    """
    amount_columns = ("sls_sales", "sls_quantity", "sls_price")
    not_all_positive = least(*map(zeroifnull, amount_columns)) <= 0
    amounts_df = silver("crm_sales_details").select(*amount_columns)
    return amounts_df.filter(
        not_all_positive | differs_from_product(*amount_columns)
    ).distinct()


def find_implausible_birthdates(silver: LayerReader, today: date) -> DataFrame:
    """Return distinct birthdates before `EARLIEST_BIRTHDATE` or after `today`."""
    birthdates_df = silver("erp_cust_az12").select("bdate")
    return birthdates_df.filter(
        ~col("bdate").between(EARLIEST_BIRTHDATE, today)
    ).distinct()


def _read_without_load_timestamp(silver: LayerReader, table: str) -> DataFrame:
    return silver(table).drop(schemas.LOAD_TIMESTAMP_COLUMN)


def _apply_rule_per_column(
    silver: LayerReader,
    columns: Iterable[tuple[str, str]],
    rule: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    return union_all(
        rule(silver(table), column).selectExpr(
            f"'{table}' AS table_name", f"'{column}' AS column_name", "*"
        )
        for table, column in columns
    )
