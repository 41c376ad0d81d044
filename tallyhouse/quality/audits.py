"""Source data audits: the impact of cleaning and customer consistency across systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.profile import row_count
from tallyhouse.plans.silver import sales_cleaning_expressions
from tallyhouse.runtime import materialize, union_all
from tallyhouse.sources.folder import LayerReader

_SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def audit_sales_repairs(raw_sales_df: DataFrame) -> DataFrame:
    """Report the number of order lines changed by cleaning and the revenue impact per month.

    Order lines have no unique join key, so cleaned values are computed alongside the raw columns.
    """
    comparison_df = raw_sales_df.withColumns(
        {f"clean_{name}": expr for name, expr in sales_cleaning_expressions().items()}
    )
    any_date_nulled = " OR ".join(
        f"{name} IS NOT NULL AND clean_{name} IS NULL" for name in _SALES_DATE_COLUMNS
    )
    return (
        comparison_df.groupBy(month_start("clean_sls_order_dt").alias("order_month"))
        .agg(
            row_count(),
            F.expr(f"count_if({any_date_nulled}) AS dates_nulled"),
            F.expr(
                "count_if(sls_price IS DISTINCT FROM clean_sls_price) AS prices_changed"
            ),
            F.expr(
                "count_if(sls_sales IS DISTINCT FROM clean_sls_sales) AS amounts_changed"
            ),
            F.expr("sum(zeroifnull(sls_sales)) AS raw_sales"),
            F.expr("sum(zeroifnull(clean_sls_sales)) AS clean_sales"),
        )
        .selectExpr("*", "clean_sales - raw_sales AS sales_shift")
    )


def compute_match_coverage(silver: LayerReader) -> DataFrame:
    """Count customer numbers by the combination of CRM and ERP tables they appear in.

    The tables are unioned and grouped instead of joined, so duplicate keys cause no fan-out.
    """
    combined_df = union_all(
        [
            silver("crm_cust_info").selectExpr(
                "cst_key AS cid", "1 AS crm", "cst_gndr"
            ),
            silver("erp_cust_az12").selectExpr("cid", "1 AS demographics", "gen"),
            silver("erp_loc_a101").selectExpr("cid", "1 AS locations"),
        ]
    )
    sources = ("crm", "demographics", "locations")
    has_gender_conflict = _has_gender_pair("Female", "Male") | _has_gender_pair(
        "Male", "Female"
    )
    key_counts_df = (
        combined_df.filter("cid IS NOT NULL")
        .groupBy("cid")
        .agg(
            *(count(source).alias(source) for source in sources),
            has_gender_conflict.alias("conflict"),
        )
    )
    return key_counts_df.groupBy(
        *(F.expr(f"{source} > 0 AS in_{source}") for source in sources)
    ).agg(
        count("*").alias("customer_numbers"),
        count_if(greatest(*sources) > 1).alias("repeated_numbers"),
        count_if("conflict").alias("gender_conflicts"),
    )


def resolve_customer_identities(raw_customers_df: DataFrame) -> DataFrame:
    """Group CRM ids that share customer numbers, directly or transitively.

    Each id gets an edge only to the minimum id for a customer number, avoiding all-pairs edges.
    Most customer numbers have a single id and are excluded from the connected components search.
    """
    records_df = raw_customers_df.select("cst_id", "cst_key").filter(
        "cst_id IS NOT NULL"
    )
    id_ranges_df = (
        records_df.filter("trim(cst_key) <> ''")
        .groupBy("cst_key")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
    )
    shared_keys_df = materialize(
        id_ranges_df.filter("first_id < last_id").drop("last_id"), "shared-numbers"
    )
    edges_df = lookup(records_df, "cst_key", shared_keys_df).filter("first_id < cst_id")
    duplicate_ids_df = find_connected_components(edges_df, "cst_id", "first_id").toDF(
        "cst_id", "master_id"
    )

    group_sizes_df = duplicate_ids_df.groupBy("master_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    id_mapping_df = (
        union_all(
            [duplicate_ids_df, records_df.selectExpr("cst_id", "cst_id AS master_id")]
        )
        .groupBy("cst_id")
        .agg(F.min("master_id").alias("master_id"))
    )
    resolved_df = lookup(
        id_mapping_df, "master_id", group_sizes_df, typical_rows=duplicate_ids_df
    )
    return resolved_df.selectExpr(
        "cst_id", "master_id", "coalesce(group_size, 1) AS group_size"
    )


def _has_gender_pair(crm_gender: str, erp_gender: str) -> Column:
    return F.expr(
        f"bool_or(cst_gndr = '{crm_gender}') AND bool_or(gen = '{erp_gender}')"
    )
