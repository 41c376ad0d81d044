"""Tests that operators return the same rows when their input tasks fail and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length, xxhash64

from tallyhouse.llm.decontamination import index_benchmark, remove_overlaps
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.packing import pack
from tallyhouse.llm.quality import judge_documents
from tallyhouse.llm.scoring import score_texts, train_text_model
from tallyhouse.llm.sharding import assign_shards
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, create_df, collect_sorted_rows, settings

OPERATORS = {
    "language": lambda df: identify_languages(df, train_language_model(df)),
    "scoring": lambda df: score_texts(df, train_text_model(df, bits=8)),
    "decontamination": lambda df: remove_overlaps(
        df,
        index_benchmark(
            df.filter("doc_id = 1").selectExpr("doc_id AS item_id", "text")
        ),
    ),
    "near_duplicates": near_duplicate_groups,
    "packing": lambda df: pack(df.withColumn("length", length("text")), 1000),
    "sharding": lambda df: assign_shards(df, 5, length("text"), [xxhash64("text")]),
    "quality": judge_documents,
}


def inject_task_failures(df, num_failures):
    """Make each task's first `num_failures` attempts fail after emitting all their rows."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < num_failures:
            raise RuntimeError("a failure made up for the test")

    return df.mapInArrow(emit_then_fail, df.schema)


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    texts = [
        f"{generate_text(n % 25, 60)} {generate_text(n, n % 3)}" for n in range(60)
    ]
    rows = [(n, text, "ab"[n % 2], "web") for n, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("retries") / "documents")
    schema = "doc_id long, text string, lang string, source string"
    create_df(spark, schema, rows).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_output(spark, docs, name):
    operator = OPERATORS[name]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            operator(inject_task_failures(docs, 1)),
            collect_sorted_rows(operator(inject_task_failures(docs, 0))),
        )
