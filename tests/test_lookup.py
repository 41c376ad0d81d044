"""Test that left joins choose a strategy by measured size and return the same rows with each."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators.lookup import attach, lookup, salted_left_join
from tallyhouse.operators.sizing import JOIN_MEMORY_CONF_KEY
from tallyhouse.operators.spread import find_hot_keys
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, create_df, settings

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def nested_loop_join(left_rows, right_rows):
    return [
        (*row, value)
        for row in left_rows
        for value in [v for key, v in right_rows if key is not None and key == row[0]]
        or [None]
    ]


def create_skewed_df(spark, hot_key, column="row", count=90_000):
    """Create a DataFrame in which a third of the rows have the hot key."""
    key_expr = f"if(id % 3 = 0, {hot_key}, id) AS key"
    return spark.range(count, numPartitions=32).selectExpr(key_expr, f"id AS {column}")


def create_lookup_df(spark, count, column="entry"):
    return spark.range(count).selectExpr("id AS key", f"-id AS {column}")


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "slices",
    [
        ({}, {}, {}),
        ({1: 8, 9: 2, None: 3}, {}, {}),
        ({}, {1: 8, 2: 3}, {}),
        ({None: 8}, {}, {1: 8}),
        ({1: 8}, {2: 5}, {3: 2}),
    ],
    ids=str,
)
def test_salted_join_matches_nested_loop_join(spark, slices):
    rng = Random(1)
    rows = [(rng.choice([None, 1, 1, 2, 3, 4, 9]), rng.randrange(3)) for _ in range(60)]
    first_lookup = [(1, 10), (1, 10), (1, 11), (2, 20), (4, None), (None, 0)]
    second_lookup = [(1, 100), (3, 300), (3, 301), (None, 0), (8, 800)]
    lookup_dfs = [
        create_df(spark, "key long, b long", first_lookup),
        create_df(spark, "key long, c long", second_lookup),
    ]
    joined_df = salted_left_join(
        create_df(spark, "key long, a long", rows), "key", lookup_dfs, slices
    )
    assert_rows_equal(
        joined_df, nested_loop_join(nested_loop_join(rows, first_lookup), second_lookup)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_detects_only_the_hot_key(spark, hot_key):
    hot_keys = find_hot_keys(
        create_skewed_df(spark, hot_key or "NULL", count=30_000_000), ["key", "row"]
    )
    assert hot_keys["row"] == {}
    assert list(hot_keys["key"]) == [hot_key]
    assert hot_keys["key"][hot_key].rows == pytest.approx(10_000_000, rel=0.02)


def test_salt_bucket_count_is_proportional_to_key_frequency(spark):
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, 1, if(id % 50 = 1, 2, id)) AS key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        hot_keys = find_hot_keys(df, ["key"])["key"]
    assert hot_keys[1].slices == 200 and 8 <= hot_keys[2].slices <= 14


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_partitions_are_balanced_with_left_side_skew(spark, hot_key):
    with settings(spark, NO_BROADCAST_CONF | FIXED_PARTITIONS_CONF):
        joined_df = lookup(
            create_skewed_df(spark, hot_key), "key", create_lookup_df(spark, 90_000)
        )
        assert joined_df.count() == 90_000
        assert max_partition_fraction(joined_df) < 0.1


@pytest.mark.parametrize("join", [lookup, attach])
def test_partitions_are_balanced_with_right_side_skew(spark, join):
    with settings(spark, NO_BROADCAST_CONF | FIXED_PARTITIONS_CONF):
        joined_df = join(
            create_lookup_df(spark, 90_000, "row"),
            "key",
            create_skewed_df(spark, 7, "entry"),
        )
        assert joined_df.count() == 120_000
        assert max_partition_fraction(joined_df) < 0.1


@pytest.mark.parametrize(
    ("memory", "layout"),
    [(24_000, "BroadcastHashJoin"), (23_999, "SortMergeJoin"), (100, "SortMergeJoin")],
)
def test_join_strategy_depends_on_measured_size(spark, capsys, memory, layout):
    conf = {
        JOIN_MEMORY_CONF_KEY: str(memory),
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    with settings(spark, conf):
        assert layout in get_query_plan(
            lookup(create_skewed_df(spark, 7), "key", create_lookup_df(spark, 1000)),
            capsys,
        )


def test_large_highly_compressed_table_is_not_broadcast(spark, capsys, tmp_path):
    path = tmp_path / "repeated"
    spark.range(4_000_000).selectExpr("-1L AS key", "'Germany' AS entry").write.parquet(
        str(path)
    )
    assert sum(file.stat().st_size for file in path.glob("*.parquet")) < 200_000
    joined_df = lookup(
        create_lookup_df(spark, 1000, "row"), "key", spark.read.parquet(str(path))
    )
    assert "Broadcast" not in get_query_plan(joined_df, capsys)


def test_unmatched_hot_key_is_not_replicated(spark, capsys):
    lookup_dfs = [
        create_skewed_df(spark, -7, "first"),
        create_skewed_df(spark, -7, "second", count=60_000),
    ]
    with settings(spark, NO_BROADCAST_CONF | FIXED_PARTITIONS_CONF):
        joined_df = lookup(create_lookup_df(spark, 1000, "row"), "key", *lookup_dfs)
        assert "explode" not in get_query_plan(joined_df, capsys)
        assert joined_df.count() == 1000
