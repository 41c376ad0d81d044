"""Top-N queries that avoid sorting a full table in one partition. Null is the highest score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    equal_null,
    lit,
)


def score_sort_order(score_col: str, lowest: bool = False) -> Column:
    """Return the sort expression for a ranking: descending, or ascending if `lowest` is set."""
    return asc_nulls_last(score_col) if lowest else desc_nulls_first(score_col)


def get_top_n_rows(
    df: DataFrame, score_col: str, tiebreak_col: str, n: int, lowest: bool = False
) -> DataFrame:
    """Return the top `n` rows by score, breaking ties by ascending `tiebreak_col`."""
    return df.orderBy(
        score_sort_order(score_col, lowest), asc_nulls_last(tiebreak_col)
    ).limit(n)


def filter_top_ranks(
    df: DataFrame,
    score_col: str,
    max_rank: int,
    rank_col: str,
    lowest: bool = False,
    dense: bool = False,
) -> DataFrame:
    """Return all rows whose rank is at most `max_rank`, with the rank added as `rank_col`.

    Most of a table can tie on one score, so distinct scores are ranked instead of rows. Only the
    top `max_rank` scores can qualify, and these are broadcast to avoid shuffling `df` for the join.
    """
    sort_order = score_sort_order("_score", lowest)
    preceding_window = Window.orderBy(sort_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank_offset = count("count") if dense else F.sum("count")
    top_scores_df = (
        df.groupBy(col(score_col).alias("_score"))
        .count()
        .orderBy(sort_order)
        .limit(max_rank)
        .select(
            "_score",
            (coalesce(rank_offset.over(preceding_window), lit(0)) + 1).alias(rank_col),
        )
        .filter(col(rank_col) <= max_rank)
    )
    return df.join(broadcast(top_scores_df), equal_null(score_col, "_score")).drop(
        "_score"
    )
