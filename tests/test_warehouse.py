"""Tests for atomic table publishing, catalog registration and safety on job failure."""

from __future__ import annotations

from datetime import date
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tallyhouse import schemas
from tallyhouse.runtime import run_in_parallel, materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    create_df,
    create_raw_df,
    collect_sorted_rows,
)

LOCATIONS_TABLE = "bronze.erp_loc_a101"


def create_locations_df(spark, country):
    return create_raw_df(spark, "erp_loc_a101", ("K1", country))


def test_load_is_not_visible_until_published(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("a", spark.range(1))
    load = store.begin()
    load.write_all({"a": lambda: spark.range(2), "b": lambda: spark.range(3)})
    assert store.read("a").count() == 1
    with pytest.raises(LookupError):
        store.read("b")
    load.publish()
    assert (store.read("a").count(), store.read("b").count()) == (2, 3)
    assert [spark.read.parquet(path).count() for path in store.superseded("a")] == [1]


def test_publish_rejects_stale_load(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    stale_load = store.begin()
    stale_load.write("a", spark.range(1))
    store.replace("a", spark.range(2))
    with pytest.raises(RuntimeError, match="later load"):
        stale_load.publish()


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(LOCATIONS_TABLE, create_locations_df(spark, "DE"))
    failing_df = spark.range(4).selectExpr(
        "'K' AS cid", "if(id = 3, raise_error('x'), '') AS cntry"
    )
    with pytest.raises(PySparkException):
        warehouse.replace(LOCATIONS_TABLE, failing_df)
    assert_rows_equal(warehouse.read(LOCATIONS_TABLE), [("K1", "DE")])


def test_reads_are_snapshot_isolated(spark, warehouse):
    warehouse.replace(LOCATIONS_TABLE, create_locations_df(spark, "DE"))
    snapshot_df = warehouse.read(LOCATIONS_TABLE)
    warehouse.replace(
        LOCATIONS_TABLE, snapshot_df.union(create_locations_df(spark, "US"))
    )
    assert_rows_equal(snapshot_df, [("K1", "DE")])
    catalog_df = spark.sql(
        f"SELECT cntry FROM {warehouse.catalog_name(LOCATIONS_TABLE)}"
    )
    assert_rows_equal(catalog_df, [("DE",), ("US",)])


def publish_customers_and_orders(warehouse, customers):
    """Publish dim_customers keyed in input order, and fact_sales with one order per customer."""
    rows_by_table = {
        "dim_customers": [
            (key, None, name, *[None] * 7) for key, name in enumerate(customers)
        ],
        "fact_sales": [
            (name, None, key, *[None] * 6) for key, name in enumerate(customers)
        ],
    }
    load = warehouse.begin("gold")
    for table in rows_by_table:
        load.write(
            table, create_df(warehouse.spark, schemas.GOLD[table], rows_by_table[table])
        )
    load.publish()


def test_gold_publish_is_atomic_when_any_catalog_step_fails(
    spark, warehouse, monkeypatch
):
    gold_db = warehouse.catalog_name("gold")
    original_sql = spark.sql
    join_query = f"""SELECT order_number, customer_number
        FROM {gold_db}.fact_sales JOIN {gold_db}.dim_customers USING (customer_key)"""
    publish_customers_and_orders(warehouse, "AB")
    read_snapshot = warehouse.layer("gold")
    for failure_step in count(1):
        step_results = []

        def run_sql_with_failure(statement, **kwargs):
            step_results.append(original_sql(statement, **kwargs))
            if len(step_results) == failure_step:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(spark, "sql", run_sql_with_failure)
            publish_customers_and_orders(warehouse, "ZAB")
        if (actual := collect_sorted_rows(original_sql(join_query))) != [
            ("A", "A"),
            ("B", "B"),
        ]:
            break
    assert failure_step > 2 and actual == [("A", "A"), ("B", "B"), ("Z", "Z")]
    assert read_snapshot("fact_sales").count() == 2


def test_gold_read_prunes_to_current_load_and_pushes_down_filters(
    spark, warehouse, capsys
):
    for customers in ("AB", "ZAB"):
        publish_customers_and_orders(warehouse, customers)
    warehouse.read("gold.fact_sales").filter("order_date >= '2025-01-01'").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    load_id = warehouse.current_load("gold.fact_sales")
    assert f"= {load_id})" in plan.partition("PartitionFilters")[2]
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in plan


ORDER_DATES = [
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 2),
    date(2025, 2, 1),
    None,
]
DATED_SALES = [("O1", 1, 1, order_date, *[None] * 5) for order_date in ORDER_DATES]


def test_date_range_read_prunes_month_partitions(spark, warehouse):
    sales_df = create_df(spark, schemas.GOLD["fact_sales"], DATED_SALES)
    stored_df = warehouse.replace("gold.fact_sales", sales_df)
    for df in (
        stored_df,
        warehouse.read("gold.fact_sales"),
        warehouse.layer("gold")("fact_sales"),
    ):
        assert_rows_equal(df, DATED_SALES)

    other_partition_uris = [
        uri for uri in stored_df.inputFiles() if "order_month=202501" not in uri
    ]
    assert len(other_partition_uris) == 3
    for uri in other_partition_uris:
        # Deliberately corrupt the file so that scanning any other partition fails.
        Path(urlparse(uri).path).write_bytes(b"not parquet")
    assert_rows_equal(
        warehouse.sales_between(date(2025, 1, 2), date(2025, 1, 31)), DATED_SALES[2:3]
    )
    january_df = warehouse.read("audit.sales_by_month").filter("order_month = 202501")
    assert_rows_equal(january_df.drop("order_month"), DATED_SALES[1:3])


def test_fact_table_without_month_partitions_is_fully_readable(spark, warehouse):
    load = warehouse.begin("gold")
    create_df(spark, schemas.GOLD["fact_sales"], DATED_SALES).write.parquet(
        load.folder("fact_sales")
    )
    load.publish()
    assert_rows_equal(warehouse.read("gold.fact_sales"), DATED_SALES)
    assert_rows_equal(
        warehouse.sales_between(ORDER_DATES[0], ORDER_DATES[1]), DATED_SALES[:2]
    )


def test_appends_are_compacted_and_visible_in_new_catalog(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.store._MOST_PARTS", 3)
    warehouse.replace(LOCATIONS_TABLE, create_locations_df(spark, "first"))
    for i in range(7):
        load = warehouse.begin()
        load.append(LOCATIONS_TABLE, create_locations_df(spark, str(i)))
        load.publish()
    assert (
        len(warehouse.parts(LOCATIONS_TABLE)) <= 3
        and len(warehouse.superseded(LOCATIONS_TABLE)) <= 2
    )
    for instance in (
        warehouse,
        Warehouse(spark, warehouse.location, f"{warehouse.prefix}2_"),
    ):
        assert_rows_equal(
            instance.read(LOCATIONS_TABLE),
            [("K1", country) for country in ("first", *"0123456")],
        )


def test_new_catalog_discovers_published_tables(spark, tmp_path, prefix):
    location = str(tmp_path / "a shop's 100% warehouse")
    original_warehouse = Warehouse(spark, location, prefix)
    for country in ("US", "DE"):
        original_warehouse.replace(LOCATIONS_TABLE, create_locations_df(spark, country))
    for instance in (original_warehouse, Warehouse(spark, location, f"{prefix}2_")):
        assert_rows_equal(instance.read(LOCATIONS_TABLE), [("K1", "DE")])


def test_two_warehouses_cannot_share_a_prefix(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="choose a prefix"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix)


def test_replace_selects_columns_by_name_and_rejects_missing_columns(spark, warehouse):
    df = spark.sql("SELECT 'DE' AS cntry, 0 AS extra, 'K1' AS cid")
    assert_rows_equal(warehouse.replace(LOCATIONS_TABLE, df), [("K1", "DE")])
    with pytest.raises(ValueError, match="lack the columns cid"):
        warehouse.replace(LOCATIONS_TABLE, df.drop("cid"))


def test_create_missing_preserves_existing_tables(spark, warehouse):
    warehouse.replace(LOCATIONS_TABLE, create_locations_df(spark, "DE"))
    warehouse.create_missing(*(f"bronze.{table}" for table in schemas.BRONZE))
    counts = warehouse.row_counts("bronze", schemas.BRONZE)
    assert counts == dict.fromkeys(schemas.BRONZE, 0) | {"erp_loc_a101": 1}


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(materialized_df.inputFiles()[0]).path).is_relative_to(
        urlparse(checkpoint_dir).path
    )


def test_run_in_parallel_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
