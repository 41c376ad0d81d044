"""Tests that shard assignment matches a single sorted pass, regardless of the sample size."""

from __future__ import annotations

import zlib
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df

RECORDS_SCHEMA = "number long, key long, bytes long"


def shard_rows(spark, rows, num_shards, **options):
    records_df = with_conflicting_columns(create_df(spark, RECORDS_SCHEMA, rows))
    return assign_shards(records_df, num_shards, col("bytes"), [col("key")], **options)


@pytest.mark.parametrize("samples_per_range", [1, 16])
def test_hot_key_spans_shards_matching_sorted_reference(spark, samples_per_range):
    rng = Random(4)
    keys = [rng.choice([7, None, rng.randrange(-500, 500)]) for _ in range(3000)]
    rows = [(n, key, rng.choice([None, 0, 10, 90, n])) for n, key in enumerate(keys)]
    rows += [rows[-1]] * 50 + [(9999, 8, 300_000)]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is not None, row[1] or 0))
    total_bytes = sum(row[2] or 1 for row in rows)
    offset = 0
    next_slots = [0] * 16
    expected = []
    for number, _, size in sorted_rows:
        shard = int((offset + (size or 1) / 2) * 16 // total_bytes)
        expected.append((number, shard, next_slots[shard]))
        offset, next_slots[shard] = offset + (size or 1), next_slots[shard] + 1
    sharded_df = shard_rows(spark, rows, 16, samples_per_range=samples_per_range)
    assert_rows_equal(sharded_df.select("number", "shard", "slot"), expected)


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    sharded_df = shard_rows(spark, [(n, -n, 5) for n in range(30)], 3, keep=["number"])
    write_shards(sharded_df, str(tmp_path / "shards"))
    (file,) = (tmp_path / "shards" / "shard=1").glob("*.parquet")
    assert pq.ParquetFile(file).read()["number"].to_pylist() == list(range(19, 9, -1))


def test_document_shards_are_balanced_by_bytes(spark, larger_dir, tmp_path):
    for data_dir in (larger_dir, write_corpus(tmp_path, EDGE_CASE_TEXTS, [""])):
        result = document_shards(spark, data_dir).toPandas()
        texts = {
            row["doc_id"]: (row["text"] or "").encode()
            for row in read_table_rows(data_dir)
        }
        expected = [
            (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
        ]
        assert sorted(zip(result.doc_id, result["size"], result.text_crc32)) == sorted(
            expected
        )
        for shard, group in result.groupby("shard"):
            assert 0 <= shard < 40 and sorted(group.slot) == list(range(len(group)))
            assert (
                abs(group["size"].sum() - result["size"].sum() / 40)
                <= result["size"].max()
            )


def test_empty_input_returns_no_rows(spark):
    assert shard_rows(spark, [], 4).isEmpty()
