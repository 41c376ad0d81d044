"""Expose the five gold tables as views that resolve through a single pointer view.

The catalog can update only one object at a time, and the fact table must never be joined to
dimensions from a different load. Each gold table's loads are therefore partitions of a backing
table, and a one-row pointer view holds the current load IDs. Updating that view is the only step
visible to readers, so the switch is atomic.

`audit.sales_by_month` uses the same pointer. It exposes the fact table with its `order_month`
partition column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallyhouse import schemas
from tallyhouse.sources import months


def switch_gold_views(
    spark: SparkSession, prefix: str, folder: str, load_ids: Mapping[str, str]
) -> None:
    """Point the gold views at the given load of each table stored under `folder`."""
    pointer_view = f"{prefix}audit.gold_load"
    for table, load_id in load_ids.items():
        _add_load_partitions(
            spark, f"{prefix}audit.{table}_loads", table, f"{folder}/{table}", load_id
        )
    select_list = ", ".join(
        f"'{load_ids.get(table, '')}' AS {table}" for table in schemas.GOLD
    )
    ddl_command = "ALTER" if spark.catalog.tableExists(pointer_view) else "CREATE"
    spark.sql(f"{ddl_command} VIEW {pointer_view} AS SELECT {select_list}")

    for table in load_ids:
        view_name = f"{prefix}gold.{table}"
        if spark.catalog.tableExists(view_name):
            if spark.catalog.getTable(view_name).tableType == "VIEW":
                continue
            raise ValueError(
                f"{view_name} is a table and cannot follow the gold loads; drop it first"
            )
        spark.sql(
            f"""CREATE VIEW {view_name} COMMENT {{description}} AS
            SELECT {", ".join(schemas.GOLD[table].names)} FROM {prefix}audit.{table}_loads
            WHERE load_id = (SELECT {table} FROM {pointer_view})""",
            description=schemas.DESCRIPTIONS[f"gold.{table}"],
        )
    if months.TABLE in load_ids:
        spark.sql(f"""CREATE VIEW IF NOT EXISTS {prefix}audit.sales_by_month AS
            SELECT * EXCEPT (load_id) FROM {prefix}audit.{months.TABLE}_loads
            WHERE load_id = (SELECT {months.TABLE} FROM {pointer_view})""")


def _add_load_partitions(
    spark: SparkSession, backing_table: str, table: str, folder: str, load_id: str
) -> None:
    """Register a load as a partition of its backing table, or one per month for the fact table."""
    partition_columns, locations = "load_id STRING", {
        f"load_id = '{load_id}'": f"{folder}/{load_id}"
    }
    if table == months.TABLE:
        partition_columns += f", {months.MONTH_COLUMN} INT"
        locations = {
            f"load_id = '{load_id}', {months.MONTH_COLUMN} = {month}": path
            for month, path in months.list_month_partitions(
                spark, f"{folder}/{load_id}"
            ).items()
        }
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {backing_table} ({schemas.GOLD[table].toDDL()})
        USING parquet PARTITIONED BY ({partition_columns}) LOCATION {{path}}""",
        path=folder,
    )
    clauses = (
        f"PARTITION ({spec}) LOCATION {{path{n}}}" for n, spec in enumerate(locations)
    )
    path_params = {f"path{n}": path for n, path in enumerate(locations.values())}
    spark.sql(
        f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(clauses)}",
        **path_params,
    )
