"""Test that quality suites pass on valid data and injected defects fail only the related checks."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyhouse.jobs.gold import write_reports, write_star
from tallyhouse.plans.queries import get_silver_layer
from tallyhouse.plans.star import StoredStar
from tallyhouse.quality import audits, queries, rules, suites
from tallyhouse.sources.store import TableStore
from tests.support import (
    TODAY,
    assert_rows_equal,
    create_df,
    create_raw_df,
    write_data_dir,
)

START = datetime(2020, 1, 1)
# Synthetic shop data with no data quality issues.
VALID_TABLES = {
    "crm_cust_info": [
        (1, "K1", "A", "B", "S", "F", None),
        (2, "K2", "C", "D", "M", "M", None),
    ],
    "crm_prd_info": [(1, "AA-BB-P1", "Tent", 5, "M", START, None)],
    "crm_sales_details": [
        ("O1", "P1", 1, 20250101, 20250102, 20250103, 20, 2, 10),
        ("O2", "P1", 2, 20250201, 20250201, 20250201, 10, 1, 10),
    ],
    "erp_cust_az12": [("NASK1", date(1924, 1, 1), "F")],
    "erp_loc_a101": [("K-1", "DE")],
    "erp_px_cat_g1v2": [("AA_BB", "Camping", "Tents", "No")],
}


def get_failed_checks(results_df):
    return {row.check_name for row in results_df.collect() if not row.passed}


@pytest.fixture(scope="module")
def sound_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("sound"), VALID_TABLES)


@pytest.fixture(scope="module")
def sound_gold(spark, sound_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("gold")))
    load = store.begin()
    write_reports(load, write_star(load, get_silver_layer(spark, sound_dir)), TODAY)
    load.publish()
    return store


def make_corrupted_reader(gold_store, table, corrupt):
    return lambda name: (
        corrupt(gold_store.read(name)) if name == table else gold_store.read(name)
    )


@pytest.mark.parametrize(
    "suite",
    [queries.run_silver_checks, queries.run_gold_checks, queries.run_report_checks],
)
def test_valid_data_passes_all_checks(spark, sound_dir, suite):
    assert get_failed_checks(suite(spark, sound_dir)) == set()


@pytest.mark.parametrize(
    ("defects", "checks"),
    [
        (
            {
                "crm_cust_info": (3, "K3 ", "E", "F", "S", "F", None),
                "crm_prd_info": (1, "AA-BB-P2", "Pan", -1, "M", START, None),
                "crm_sales_details": ("O3", "P1", 1, 20250102, 20250101, 0, 10, 1, 10),
            },
            {
                "cust_key_spaces",
                "prd_pk",
                "prd_cost",
                "sales_date_order",
                "sales_due_date",
            },
        ),
        (
            {
                "crm_prd_info": (2, "AA-BB-P1", " Tent", 5, "M", START, None),
                "crm_sales_details": ("O3", "P1", 1, 20250101, None, None, 100, 2, 0),
                "erp_cust_az12": ("K2", date(1923, 12, 31), "M"),
            },
            {
                "prd_name_spaces",
                "prd_date_order",
                "sales_consistency",
                "birthdate_range",
            },
        ),
    ],
)
def test_source_defects_fail_expected_silver_checks(spark, tmp_path, defects, checks):
    tables = VALID_TABLES | {
        table: [*VALID_TABLES[table], row] for table, row in defects.items()
    }
    assert (
        get_failed_checks(
            queries.run_silver_checks(spark, write_data_dir(tmp_path, tables))
        )
        == checks
    )


@pytest.mark.parametrize(
    ("table", "damage", "checks"),
    [
        ("dim_customers", lambda df: df.filter("customer_key = 1"), {"referential"}),
        ("dim_customers", lambda df: df.replace("Male", None), {"gender_values"}),
        (
            "dim_products",
            lambda df: df.union(df),
            {"product_key_unique", "product_number_unique"},
        ),
        ("fact_sales", lambda df: df.union(df), {"fact_grain"}),
        (
            "fact_sales",
            lambda df: df.replace(1, None, "product_key"),
            {"referential", "missing_product_key"},
        ),
    ],
)
def test_corrupted_star_schema_fails_expected_checks(
    spark, sound_dir, sound_gold, table, damage, checks
):
    star = StoredStar(make_corrupted_reader(sound_gold, table, damage))
    assert (
        get_failed_checks(
            suites.run_gold_checks(get_silver_layer(spark, sound_dir), star, sound_gold)
        )
        == checks
    )


@pytest.mark.parametrize(
    ("table", "damage", "checks"),
    [
        (
            "report_customers",
            lambda df: df.union(df),
            {"customer_grain", "customer_complete", "customer_reconcile"},
        ),
        ("report_products", lambda df: df.replace(30, 31), {"product_reconcile"}),
        (
            "report_products",
            lambda df: df.withColumn("recency", -df.recency),
            {"product_sanity"},
        ),
    ],
)
def test_corrupted_report_fails_expected_checks(sound_gold, table, damage, checks):
    read_gold = make_corrupted_reader(sound_gold, table, damage)
    report_dfs = read_gold("report_customers"), read_gold("report_products")
    assert (
        get_failed_checks(
            suites.run_report_checks(StoredStar(read_gold), *report_dfs, sound_gold)
        )
        == checks
    )


@pytest.mark.parametrize("keys", [[1, 2, 3], [1, 3], [1, 1, 3], [None, 2], []], ids=str)
def test_finds_unmatched_rows_with_and_without_key_gaps(spark, keys):
    foreign_keys = [None, 0, 1, 2, 2, 3, 4]
    child_df, parent_df = (
        create_df(spark, "key long", zip(values)) for values in (foreign_keys, keys)
    )
    expected = [(key,) for key in foreign_keys if key is None or key not in keys]
    assert_rows_equal(rules.find_unmatched_rows(child_df, {"key": parent_df}), expected)


def test_identity_resolution_is_transitive_and_ignores_blank_customer_numbers(spark):
    pairs = [
        (3, "A"),
        (2, "A"),
        (2, "B"),
        (1, "B"),
        (4, "a"),
        (5, " "),
        (6, " "),
        (None, "a"),
    ]
    customers_df = create_raw_df(
        spark, "crm_cust_info", *[pair + (None,) * 5 for pair in pairs]
    )
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    assert_rows_equal(audits.resolve_customer_identities(customers_df), expected)
