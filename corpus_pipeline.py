"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage consumes the full output of the previous one. All but the last return the five
`documents` columns and drop any others. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    expr,
    octet_length,
    xxhash64,
)

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import index_benchmark, remove_overlaps
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.packing import pack
from tallyhouse.llm.pieces import tokenize_into_pieces
from tallyhouse.llm.quality import judge_documents
from tallyhouse.llm.selection import exclude_matching
from tallyhouse.operators.sizing import apply_join_strategy
from tallyhouse.operators.versions import deduplicate_by_key
from tallyhouse.runtime import materialize
from tallyhouse.session import build_session

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Low enough that a document split evenly between two known languages still passes.
MIN_LANGUAGE_SCORE = 0.3
# Known languages score near 0, even with names or foreign lines; random letters score above 5.
MAX_SURPRISAL = 4.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the labelled languages.

    Rows that pass are unchanged, whether labelled or not. If no row has a label, the model has no
    languages to score against, so every document containing a letter is kept.
    """
    docs = docs.select(*OUTPUT_COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs, model, keep=OUTPUT_COLUMNS)
    is_known_language = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("surprise") <= MAX_SURPRISAL
    )
    return scored_df.filter(is_known_language).select(*OUTPUT_COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule (including null text) or come from a rejected source."""
    hashed_df = docs.select(
        *OUTPUT_COLUMNS, xxhash64("text", "source").alias("content")
    )
    quality_df = judge_documents(hashed_df, keep=["doc_id", "content"])
    return exclude_matching(
        hashed_df, quality_df.filter("NOT kept").select("doc_id", "content")
    ).select(*OUTPUT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates (five-word shingles, 0.8 similarity), keeping each group's lowest ID.

    If several rows share that ID, the first in text sort order is kept. Rows with a null ID or no
    words are never grouped with other rows.
    """
    docs = docs.select(*OUTPUT_COLUMNS)
    status_counts_df = (
        near_duplicate_groups(docs)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates_df = materialize(
        status_counts_df.filter("NOT kept OR count > 1"), "duplicates"
    )
    shared_id_df = docs.join(
        apply_join_strategy(duplicates_df.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduplicated_df = deduplicate_by_key(
        shared_id_df, "doc_id", [*map(asc_nulls_last, OUTPUT_COLUMNS[1:])]
    )
    return exclude_matching(docs, duplicates_df.select("doc_id")).unionByName(
        deduplicated_df
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in the `benchmark` table and drop documents that mostly overlap it.

    `n_chars` is recomputed for modified documents. Other rows, including null text, are unchanged.
    """
    benchmark_index = index_benchmark(
        queries.read_corpus_table(spark, data_dir, "benchmark")
    )
    with_length_df = docs.select(
        *OUTPUT_COLUMNS, octet_length("text").alias("bytes_before")
    )
    cleaned_df = remove_overlaps(
        with_length_df, benchmark_index, keep=with_length_df.columns
    )
    n_chars = expr("if(octet_length(text) <=> bytes_before, n_chars, length(text))")
    return cleaned_df.withColumn("n_chars", n_chars).select(*OUTPUT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split documents into chunks of token `ids` and position each in a 4,096-token sequence.

    Null text yields only the end token. Use `assemble_sequences` to concatenate a sequence's chunks.
    """
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks_df = tokenize_into_pieces(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )
    return pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
