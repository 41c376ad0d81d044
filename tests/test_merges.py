"""Test that incremental merges match a full load of the existing and new rows combined."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.jobs import merges
from tallyhouse.jobs import queries as jobs
from tallyhouse.sources.store import StagedLoad
from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    run_reference_query,
    create_raw_df,
    collect_sorted_rows,
    make_upload_rows,
    write_data_dir,
)


def write_data_dir_with_upload(spark, data_dir, table, output_dir):
    """Write a data directory with the uploaded rows appended to the given table."""
    existing_rows = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/{table}.parquet")
    )
    return write_data_dir(
        output_dir,
        {table: existing_rows + run_reference_query(f"bronze_{table}", data_dir)[1]},
    )


def make_customer_record(customer_id, name, year):
    return (customer_id, "K", name, None, "S", "F", date(year, 1, 1))


def make_product_versions_upload(spark, file_name, *start_dates):
    csv_lines = [f"1,AA-BB-P1,Tent,5,M,{start_date}," for start_date in start_dates]
    return create_raw_df(
        spark,
        "stage_csv_lines",
        *make_upload_rows("prd_info", *csv_lines, file_name=file_name),
    )


def read_validity_ranges(warehouse):
    return warehouse.read(merges.PRODUCT_VERSIONS).selectExpr(
        "string(prd_start_dt)", "string(prd_end_dt)"
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_customer_upsert_matches_full_load(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    existing_by_id = {
        row[0]: row for row in run_reference_query("silver_crm_cust_info", data_dir)[1]
    }
    full_load_dir = write_data_dir_with_upload(
        spark, data_dir, "crm_cust_info", tmp_path
    )

    def get_change_type(row):
        if row[0] not in existing_by_id:
            return "inserted"
        return "unchanged" if existing_by_id[row[0]] == row else "updated"

    expected = [
        (*row, get_change_type(row))
        for row in run_reference_query("silver_crm_cust_info", full_load_dir)[1]
    ]
    assert_rows_equal(jobs.upsert_silver_customers(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_product_version_merge_matches_full_load(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    full_load_dir = write_data_dir_with_upload(
        spark, data_dir, "crm_prd_info", tmp_path
    )
    assert_matches_reference(
        jobs.merge_product_versions(spark, data_dir),
        "silver_crm_prd_info",
        full_load_dir,
    )


def test_upsert_applies_only_changes_and_is_idempotent(spark, warehouse):
    initial_rows = [
        make_customer_record(customer_id, "stored", 2020) for customer_id in (1, 2, 3)
    ]
    merges.upsert_customers(
        warehouse, create_raw_df(spark, "crm_cust_info", *initial_rows)
    )
    loaded_at = warehouse.read(merges.CUSTOMERS).first()[schemas.LOAD_TIMESTAMP_COLUMN]

    incoming_rows = [
        make_customer_record(1, "older", 2019),
        make_customer_record(2, "newer", 2021),
        initial_rows[2],
        make_customer_record(4, "new", 2000),
    ]
    incoming_df = create_raw_df(spark, "crm_cust_info", *incoming_rows)
    assert_rows_equal(
        merges.upsert_customers(warehouse, incoming_df),
        [(2, "updated"), (4, "inserted")],
    )
    merged_rows = collect_sorted_rows(warehouse.read(merges.CUSTOMERS))
    actual = [(row[2], row[-1] == loaded_at) for row in merged_rows]
    assert actual == [
        ("stored", True),
        ("newer", False),
        ("stored", True),
        ("new", False),
    ]

    assert merges.upsert_customers(warehouse, incoming_df).isEmpty()
    assert_rows_equal(warehouse.read(merges.CUSTOMERS), merged_rows)


def test_backdated_version_updates_previous_end_date_and_merge_is_idempotent(
    spark, warehouse
):
    initial_df = make_product_versions_upload(
        spark, "a.csv", "2020-01-01", "2024-01-01"
    )
    combined_df = initial_df.union(
        make_product_versions_upload(spark, "b.csv", "2022-01-01")
    )
    for upload_df in (initial_df, combined_df, combined_df):
        merges.merge_product_versions(warehouse, upload_df)
    expected = [
        ("2020-01-01", "2021-12-31"),
        ("2022-01-01", "2023-12-31"),
        ("2024-01-01", None),
    ]
    assert_rows_equal(read_validity_ranges(warehouse), expected)


def test_reused_file_name_with_new_content_is_merged(spark, warehouse):
    for start_date in ("2020-01-01", "2021-01-01"):
        merges.merge_product_versions(
            warehouse, make_product_versions_upload(spark, "a.csv", start_date)
        )
    assert_rows_equal(
        read_validity_ranges(warehouse),
        [("2020-01-01", "2020-12-31"), ("2021-01-01", None)],
    )


def test_retry_after_failed_publish_merges_exactly_once(spark, warehouse, monkeypatch):
    merges.merge_product_versions(
        warehouse, make_product_versions_upload(spark, "a.csv", "2020-01-01")
    )
    upload_df = make_product_versions_upload(spark, "b.csv", "2021-01-01")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StagedLoad, "publish", lambda _: 1 / 0)
        merges.merge_product_versions(warehouse, upload_df)
    assert_rows_equal(read_validity_ranges(warehouse), [("2020-01-01", None)])
    merges.merge_product_versions(warehouse, upload_df)
    assert_rows_equal(
        read_validity_ranges(warehouse),
        [("2020-01-01", "2020-12-31"), ("2021-01-01", None)],
    )


def test_file_is_merged_again_after_reload_removes_its_rows(spark, warehouse):
    upload_df = make_product_versions_upload(spark, "a.csv", "2020-01-01")
    merges.merge_product_versions(warehouse, upload_df)
    warehouse.clear("bronze.crm_prd_info", merges.PRODUCT_VERSIONS)
    merges.merge_product_versions(warehouse, upload_df)
    assert_rows_equal(read_validity_ranges(warehouse), [("2020-01-01", None)])


def test_small_merges_rewrite_only_affected_buckets_and_storage_stays_bounded(
    spark, warehouse, tmp_path
):
    def upsert_and_list_files(*records):
        merges.upsert_customers(
            warehouse, create_raw_df(spark, "crm_cust_info", *records)
        )
        return set(warehouse.read(merges.CUSTOMERS).inputFiles())

    initial_files = upsert_and_list_files(
        *(
            make_customer_record(customer_id, "stored", 2000)
            for customer_id in range(1000)
        )
    )
    for year in range(2001, 2005):
        latest_files = upsert_and_list_files(make_customer_record(7, "newer", year))
    assert (
        len(initial_files) == merges.DEFAULT_NUM_BUCKETS
        and len(latest_files - initial_files) == len(initial_files - latest_files) == 1
    )
    files_on_disk = list(tmp_path.glob("warehouse/silver/crm_cust_info/*/*/*.parquet"))
    assert len(files_on_disk) == merges.DEFAULT_NUM_BUCKETS + 2
    assert warehouse.read(merges.CUSTOMERS).count() == 1000
