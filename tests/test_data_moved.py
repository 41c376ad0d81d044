"""Tests for the shuffle and write volume of warehouse jobs, which drives their cost at scale."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from tallyhouse.jobs import exports, gold, merges
from tallyhouse.jobs.scratch import create_loaded_warehouse
from tallyhouse.operators.sizing import JOIN_MEMORY_CONF_KEY
from tallyhouse.plans.silver import SilverLayer
from tallyhouse.plans.star import StoredStar
from tallyhouse.quality.profiles import profile_tables
from tallyhouse.sources import landing
from tests.support import (
    TODAY,
    assert_matches_reference,
    assert_rows_equal,
    create_df,
    create_raw_df,
    settings,
    make_upload_rows,
    write_data_dir,
)

# Synthetic shop data. Customer 1 is duplicated in the ERP, and product P1 is in two categories.
SAMPLE_TABLES = {
    "crm_cust_info": [
        (n, f"K{n}", "Ada", "Lee", "S", "F", date(2020, 1, 1)) for n in range(1, 9)
    ],
    "erp_loc_a101": [("K1", "DE"), ("K1", "US"), ("K2", "DE")],
    "crm_prd_info": [
        (n, key, "Tent", 5, "M", datetime(2020, 1, 1), None)
        for n, key in enumerate(["AA-AA-P1", "BB-BB-P1", "AA-AA-P2", "AA-AA-P3"])
    ],
    "crm_sales_details": [
        (
            f"O{n // 3}" if n % 31 else None,
            f"P{n % 5}" if n % 17 else None,
            n % 11 or None,
        )
        + (20250001 + n % 13 * 100, None, None, 6, 2, 3)
        for n in range(3000)
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("shop"), SAMPLE_TABLES, files=2)


@pytest.fixture(scope="module")
def shop(spark, shop_dir):
    return create_loaded_warehouse(spark, shop_dir)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame written during a test."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return plans


def get_input_bytes(df):
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


@pytest.mark.parametrize("broadcast_bytes", ["0", "150", "1000000"])
def test_order_lines_are_shuffled_once_regardless_of_dimension_size(
    spark, shop, shop_dir, written_plans, broadcast_bytes
):
    with settings(spark, {JOIN_MEMORY_CONF_KEY: broadcast_bytes}):
        star = gold.write_star(shop.begin("gold"), SilverLayer(shop.layer("silver")))
    plan_above_scan, _, scan = written_plans[-1].partition("FileScan")
    assert (
        "sls_price" in scan.splitlines()[0] and plan_above_scan.count("Exchange") == 1
    )
    assert_matches_reference(star.fact(), "gold_fact_sales", shop_dir)


def test_stored_tables_are_under_half_the_size_of_default_parquet(
    spark, warehouse, tmp_path
):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "concat('K', id) AS cid", "'DE' AS cntry"
    )
    df.write.parquet(str(tmp_path / "plain"))
    stored_df = warehouse.replace("bronze.erp_loc_a101", df)
    assert (
        get_input_bytes(stored_df)
        < get_input_bytes(spark.read.parquet(str(tmp_path / "plain"))) / 2
    )
    assert stored_df.count() == 100_000 and df.exceptAll(stored_df).isEmpty()


@pytest.mark.parametrize("most_in_a_set", [500, 100_000])
def test_reports_use_partial_collect_set_and_stay_exact_for_hot_keys(
    shop, shop_dir, written_plans, monkeypatch, most_in_a_set
):
    monkeypatch.setattr("tallyhouse.operators.distinct._MOST_IN_A_SET", most_in_a_set)
    reports = gold.write_reports(
        shop.begin("gold"), StoredStar(shop.layer("gold")), TODAY
    )
    assert (
        sum("partial_collect_set(order_number" in plan for plan in written_plans) == 2
    )
    for name, report_df in reports.items():
        assert_matches_reference(report_df, name, shop_dir)


def test_gzipped_extract_is_compressed_and_round_trips(spark, tmp_path):
    rows = [("K1", 'a "b",\r\nc'), ("K2", ""), (None, " Ñ ")] * 2000
    landing.write_extract(
        create_raw_df(spark, "erp_loc_a101", *rows), tmp_path / "loc_a101", gzip=True
    )
    extract_df = landing.read_extract(spark, str(tmp_path), "erp_loc_a101")
    assert 0 < get_input_bytes(extract_df) < len(rows)
    assert_rows_equal(extract_df, rows)


def test_profiles_columns_without_exploding_rows(spark, written_plans, capsys):
    df = create_df(
        spark, "number long, text string", [(10, "b"), (9, "a"), (None, "b")]
    )
    profile_df = profile_tables(spark, {("bronze", "mixed"): df})
    profile_df.explain()
    assert "Generate" not in "".join([*written_plans, capsys.readouterr().out])
    expected_stats = [
        ("number", 3, 1, 2, "9", "10", "9", 1),
        ("text", 3, 0, 2, "a", "b", "b", 2),
    ]
    assert_rows_equal(
        profile_df, [("bronze", "mixed", *stats) for stats in expected_stats]
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_exported_records_are_numbered_without_a_second_sort(
    spark, tmp_path, written_plans, multi_line
):
    df = spark.range(0, 3000, 1, 3)
    export_dir = str(tmp_path / "export")
    landing.write_extract(df, export_dir)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        numbered_df = exports.add_export_row_numbers(
            landing.read_csv(spark, [export_dir], df.schema, multi_line)
        )
    numbered_df.write.format("noop").mode("append").save()
    assert "rangepartitioning" not in "".join(written_plans)
    assert_rows_equal(numbered_df, [(n + 1, n) for n in range(3000)])


def test_appending_order_lines_does_not_rewrite_dimensions(spark, shop_dir, tmp_path):
    warehouse = create_loaded_warehouse(spark, shop_dir)
    sales = list(SAMPLE_TABLES["crm_sales_details"])
    initial_loads = warehouse.gold_loads()
    for order in ("O5", "N1"):
        upload_rows = make_upload_rows(
            "sales_details", f"{order},P1,1,20250301,,,6,2,3"
        )
        merges.add_sales(
            warehouse, create_raw_df(spark, "stage_csv_lines", *upload_rows)
        )
        gold.sync_gold_with_silver(warehouse, TODAY)
        sales.append((order, "P1", 1, 20250301, None, None, 6, 2, 3))
    unchanged = {
        table
        for table, load in warehouse.gold_loads().items()
        if load == initial_loads[table]
    }
    assert (
        unchanged == {"dim_customers", "dim_products"}
        and gold.changed_sources(warehouse) == []
    )
    reference_dir = write_data_dir(
        tmp_path, SAMPLE_TABLES | {"crm_sales_details": sales}
    )
    assert_matches_reference(
        warehouse.read("gold.fact_sales"), "gold_fact_sales", reference_dir
    )
    for report in ("report_customers", "report_products"):
        assert_matches_reference(
            warehouse.read(f"gold.{report}"), report, reference_dir
        )
