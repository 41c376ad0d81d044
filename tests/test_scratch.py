"""Test that cleanup drops all scratch warehouses and leaves other data intact."""

from __future__ import annotations

from tallyhouse.jobs.scratch import drop_scratch_warehouses, create_bronze_warehouse
from tallyhouse.sources.folder import read_table
from tests.support import assert_rows_equal, write_data_dir


def test_only_scratch_databases_are_dropped(spark, warehouse, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", {"erp_loc_a101": [("K1", "DE")]})
    scratch_warehouse = create_bronze_warehouse(spark, data_dir, ["erp_loc_a101"])
    warehouse.replace(
        "bronze.erp_loc_a101", scratch_warehouse.read("bronze.erp_loc_a101")
    )
    assert spark.catalog.listDatabases(f"{scratch_warehouse.prefix}*")

    drop_scratch_warehouses()
    assert not spark.catalog.listDatabases("scratch_*")
    assert_rows_equal(read_table(spark, data_dir, "erp_loc_a101"), [("K1", "DE")])
    assert_rows_equal(warehouse.read("bronze.erp_loc_a101"), [("K1", "DE")])
