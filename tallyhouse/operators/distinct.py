"""Exact counts of distinct values that shuffle less than a row for each value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from tallyhouse.operators.sizing import shuffled, apply_join_strategy
from tallyhouse.operators.spread import estimate_rows_per_key
from tallyhouse.runtime import materialize

# The values of a key are gathered in a set only if it has fewer rows than about this.
_MOST_IN_A_SET = 100_000


def totals_by_pairs(
    rows: DataFrame, key: str, figures: Sequence[str], counted: Mapping[str, str]
) -> DataFrame:
    """Per `key`, which is never null, some SQL aggregates and some counts of distinct values.

    `counted` gives the column for each count's name. Several distinct counts in one aggregate would
    multiply the rows before they are shuffled. Apart, each is reduced first, a hot key stays spread
    by what is counted, and an unused one is free.
    """
    first, *others = (
        count_distinct(column).alias(name) for name, column in counted.items()
    )
    totals = rows.groupBy(key).agg(*map(expr, figures), first)
    for count in others:
        totals = totals.join(shuffled(rows.groupBy(key).agg(count)), key, "left")
    return totals


def totals_by_sets(
    rows: DataFrame, key: str, figures: Sequence[str], counted: Mapping[str, str]
) -> DataFrame:
    """`totals_by_pairs` with far less to shuffle, for rows that are cheap to read several times.

    Each task sends one row per key, with the sets of its values. Keys whose sets could outgrow
    memory go by pairs. A sample decides which way a key takes; both ways count all its rows.
    """
    busy = (
        estimate_rows_per_key(rows, key)
        .filter(col("rows") >= _MOST_IN_A_SET)
        .select(key)
    )
    busy = apply_join_strategy(materialize(busy, "busy-keys"))
    sizes = (
        expr(f"bigint(size(collect_set({own}))) AS {name}")
        for name, own in counted.items()
    )
    gathered = (
        rows.join(busy, key, "left_anti").groupBy(key).agg(*map(expr, figures), *sizes)
    )
    spread = totals_by_pairs(rows.join(busy, key, "left_semi"), key, figures, counted)
    return gathered.unionByName(spread)
