"""Filter out rejected documents, without materializing or shuffling their text where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.sizing import apply_join_strategy
from tallyhouse.runtime import materialize


def exclude_matching(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` against `exclusions` on all of its columns, using null-safe equality."""
    join_keys = exclusions.columns
    distinct_exclusions = materialize(exclusions.distinct(), "unwanted")
    join_conditions = [
        col(f"docs.{key}").eqNullSafe(col(f"unwanted.{key}")) for key in join_keys
    ]
    return docs.alias("docs").join(
        apply_join_strategy(distinct_exclusions).alias("unwanted"),
        join_conditions,
        "left_anti",
    )
