"""Warehouse metadata from the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from tallyhouse.runtime import create_log_df
from tallyhouse.schemas import LAYERS
from tallyhouse.sources.warehouse import Warehouse


def list_objects(
    warehouse: Warehouse, layers: Sequence[str] = tuple(LAYERS)
) -> DataFrame:
    """List the tables and views in the given layers, with their column counts."""
    entries = []
    for layer, name in _iter_objects(warehouse, layers):
        metadata = warehouse.spark.catalog.getTable(
            warehouse.catalog_name(f"{layer}.{name}")
        )
        entries.append(
            {
                "layer": layer,
                "object_name": name,
                "object_type": "view" if metadata.tableType == "VIEW" else "table",
                "column_count": len(warehouse.read(f"{layer}.{name}").columns),
            }
        )
    schema = "layer string, object_name string, object_type string, column_count bigint"
    return create_log_df(warehouse.spark, entries, schema)


def list_columns(warehouse: Warehouse, layer: str = "gold") -> DataFrame:
    """List the columns of every object in a layer, with position, data type and nullability."""
    entries = [
        {
            "object_name": name,
            "ordinal_position": position,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "is_nullable": field.nullable,
        }
        for _, name in _iter_objects(warehouse, [layer])
        for position, field in enumerate(
            warehouse.read(f"{layer}.{name}").schema, start=1
        )
    ]
    schema = (
        "object_name string, ordinal_position bigint, column_name string, data_type string,"
        " is_nullable boolean"
    )
    return create_log_df(warehouse.spark, entries, schema)


def _iter_objects(
    warehouse: Warehouse, layers: Sequence[str]
) -> Iterator[tuple[str, str]]:
    for layer in layers:
        tables_df = warehouse.spark.sql(
            f"SHOW TABLES IN {warehouse.catalog_name(layer)}"
        )
        yield from (
            (layer, row.tableName) for row in tables_df.collect() if not row.isTemporary
        )
