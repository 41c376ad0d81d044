"""Cube aggregation with exact distinct counts.

A built-in cube over three attributes with two distinct counts expands every row 24 times before
the shuffle. This module pre-aggregates the rows first, then expands them into grouping sets.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    count,
    sort_array,
    struct,
    zeroifnull,
)

from tallyhouse.runtime import materialize, union_all


def compute_subtotals(
    df: DataFrame,
    attributes: Mapping[str, str],
    sums: Mapping[str, str],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Compute sums and distinct counts for every grouping set of the attributes.

    `attributes` maps labels to columns. The output column `grouped_by` lists the labels of a row's
    grouping set, or is "all" for the grand total. `sums` and `distinct_counts` map each output
    column to the input column it aggregates.
    """
    group_cols = list(attributes.values())
    cell = struct(*group_cols)
    # The sums and each distinct count scan the input separately. Materialize it to avoid
    # recomputing upstream joins.
    required_cols = dict.fromkeys(
        [*group_cols, *sums.values(), *distinct_counts.values()]
    )
    df = materialize(df.select(*required_cols), "cube-rows")

    cell_sums_df = df.groupBy(*group_cols).agg(
        *(F.sum(sum_col).alias(name) for name, sum_col in sums.items())
    )
    partial_aggs = [cell_sums_df.select(array(cell).alias("cells"), *sums)]
    for name, distinct_col in distinct_counts.items():
        # A distinct count only needs the set of cube cells each value occurs in. That set is merged
        # map-side and bounded by the cube size, and most values share their set with many others.
        grouped_by_value = df.dropna(subset=distinct_col).groupBy(distinct_col)
        cell_sets_df = grouped_by_value.agg(
            sort_array(collect_set(cell)).alias("cells")
        )
        partial_aggs.append(cell_sets_df.groupBy("cells").agg(count("*").alias(name)))
    return (
        union_all(partial_aggs)
        .selectExpr(_explode_grouping_sets_sql(attributes), *sums, *distinct_counts)
        .groupBy("grouped_by", *group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(zeroifnull(F.sum(name)).alias(name) for name in distinct_counts),
        )
    )


def _explode_grouping_sets_sql(attributes: Mapping[str, str]) -> str:
    """Build SQL that explodes `cells` into one row per distinct group in each grouping set."""
    grouping_set_exprs = []
    for size in range(len(attributes) + 1):
        for labels in combinations(attributes, size):
            fields = ", ".join(
                f"if({label in labels}, cell.{column}, NULL) AS {column}"
                for label, column in attributes.items()
            )
            group_struct = (
                f"struct('{','.join(labels) or 'all'}' AS grouped_by, {fields})"
            )
            grouping_set_exprs.append(
                f"array_distinct(transform(cells, cell -> {group_struct}))"
            )
    return f"inline(concat({', '.join(grouping_set_exprs)}))"
