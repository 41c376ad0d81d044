"""Broadcast threshold checks and size-based join strategy selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyhouse.operators.profile import memory_bytes
from tallyhouse.runtime import union_all

JOIN_MEMORY_CONF_KEY = "spark.tallyhouse.joinMemoryBytes"
DEFAULT_JOIN_MEMORY_BYTES = 64 * 2**20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, or -1 if the session disables broadcast joins."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return (
        -1
        if is_disabled
        else int(spark.conf.get(JOIN_MEMORY_CONF_KEY, str(DEFAULT_JOIN_MEMORY_BYTES)))
    )


def fits_broadcast(*tables: DataFrame) -> bool:
    """Return whether the tables' combined size is within the broadcast threshold.

    Scans every row. File sizes are unreliable, since duplicate rows compress arbitrarily well.
    """
    threshold = get_broadcast_threshold(tables[0].sparkSession)
    sizes_df = union_all(table.agg(memory_bytes(table)) for table in tables)
    return threshold >= 0 and sum(size for (size,) in sizes_df.collect()) <= threshold


def apply_join_strategy(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the table's measured size allows it, otherwise a sort-merge join."""
    return broadcast(table) if fits_broadcast(table) else shuffled(table)


def shuffled(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast the table, even if its files are small."""
    return table.hint("merge")
