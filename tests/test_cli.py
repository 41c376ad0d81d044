"""End-to-end CLI tests, from synthetic CSV files to stored results."""

from __future__ import annotations

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.store import TableStore
from tests.support import add_parquet_file, assert_rows_equal

EXTRACTS = {
    "cust_info": "1,K1, Al,Ash,M,M,2020-01-01",
    "prd_info": "1,AA-BB-P1,Tent,5,M,2020-01-01,",
    "sales_details": "O1,P1,1,20250101,20250102,20250103,20,2,10",
    "loc_a101": "K-1,DE",
    "cust_az12": "NASK1,1990-05-05,M",
    "px_cat_g1v2": "AA_BB,Camping,Tents,No",
}


@pytest.fixture
def run(warehouse):
    common_args = ["--warehouse", warehouse.location, "--prefix", warehouse.prefix]
    return lambda *args: main([*common_args, "--today", "2026-01-01", *map(str, args)])


def landing(landing_dir, extracts):
    landing_dir.mkdir()
    for extract, text in extracts.items():
        (landing_dir / f"{extract}.csv").write_text(f"header\n{text}\n")
    return landing_dir


def test_daily_workflow_end_to_end(spark, warehouse, run, tmp_path, capsys):
    assert run("refresh", landing(tmp_path / "landing", EXTRACTS), "--check-width") == 0
    assert "report_checks" in capsys.readouterr().out
    assert run("check", "--suite", "gold_checks") == 0

    assert run("analyze", tmp_path / "results") == 0
    report_df = TableStore(spark, str(tmp_path / "results")).read("report_customers")
    assert_rows_equal(
        report_df.select("customer_name", "age", "total_sales"), [("Al Ash", 36, 20)]
    )

    add_parquet_file(
        tmp_path / "live",
        "crm_sales_details",
        [("O2", "P1", 1, 20251231, 0, 0, 10, 1, 10)],
    )
    assert run("stream", tmp_path / "live", "--into", "fact") == 0
    assert warehouse.read("gold.live_fact_sales").first()[:3] == ("O2", 1, 1)
    assert run("catalog") == 0
    assert "live_fact_sales" in capsys.readouterr().out

    new_customer = {"cust_info": "2,K2,Bo,Birch,S,F,2025-01-01"}
    assert run("merge-upload", landing(tmp_path / "later", new_customer)) == 0
    assert_rows_equal(
        warehouse.read("gold.dim_customers").select("first_name"), [("Al",), ("Bo",)]
    )
    assert run("export", tmp_path / "exports", "trend_monthly") == 0
    (file,) = tmp_path.glob("exports/trend_monthly/*/*.csv")
    assert file.read_text().splitlines()[1:] == ["2025-01-01,20,1,2"]


def test_invalid_line_fails_strict_loads_and_is_quarantined_otherwise(
    warehouse, run, tmp_path
):
    landing_dir = landing(
        tmp_path / "landing", EXTRACTS | {"loc_a101": "K-1,DE\nK-2,DE,extra"}
    )
    assert run("validate", landing_dir) == 1
    assert run("load-bronze", landing_dir) == 1
    assert run("load-upload", landing_dir, "--strict") == 1
    assert run("load-upload", landing_dir) == 0
    assert_rows_equal(warehouse.read("bronze.erp_loc_a101"), [("K-1", "DE")])
    quarantined_row = ("loc_a101.csv", 3, "loc_a101", "K-2,DE,extra", "field_count")
    assert_rows_equal(warehouse.read("audit.quarantine"), [quarantined_row])


def test_merges_upload_into_empty_warehouse(warehouse, run, tmp_path):
    assert run("merge-upload", landing(tmp_path / "landing", EXTRACTS)) == 0
    counts = warehouse.row_counts("silver", ["crm_cust_info", "crm_prd_info"])
    assert counts == {"crm_cust_info": 1, "crm_prd_info": 1}


def test_new_warehouse_is_queryable_before_first_load(warehouse, run, capsys):
    assert run("init") == 0
    assert run("sql", f"SELECT * FROM {warehouse.catalog_name('gold.fact_sales')}") == 0
    assert "sales_amount" in capsys.readouterr().out


def test_sql_command_writes_full_result(spark, run, tmp_path):
    assert run("sql", "SELECT * FROM range(5000)", "--output", tmp_path / "all") == 0
    assert spark.read.csv(str(tmp_path / "all"), header=True).count() == 5000
