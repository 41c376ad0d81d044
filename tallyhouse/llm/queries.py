"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars) and
`benchmark.parquet` (item_id, text). Tokenizer files are read from `tokenizer_dir`, which defaults
to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, size, xxhash64

from tallyhouse.llm import quality
from tallyhouse.llm.decontamination import find_overlaps, index_benchmark
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.packing import pack
from tallyhouse.llm.pieces import tokenize_into_pieces
from tallyhouse.llm.scoring import score_texts, train_text_model
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.tasks import sanitize_text
from tallyhouse.llm.token_counts import count_tokens, read_vocabulary
from tallyhouse.sources.folder import get_table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SHARDS = 40
# Bytes each record occupies in a shard in addition to its text.
RECORD_OVERHEAD = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file on the machine that submits the job."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language and span count, with 1 of 5 folds `held_out` of training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(0, of=5))
    model = train_language_model(docs.filter("NOT held_out"))
    labelled = identify_languages(docs, model, keep=["doc_id", "held_out"])
    return labelled.withColumn("n_spans", size("spans").cast("long")).drop("spans")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, with 1 of 7 folds `held_out` of training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    model = train_text_model(docs.filter("NOT held_out"))
    scored = score_texts(docs, model, keep=["doc_id", "held_out"])
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    base_cols = ("doc_id", "held_out", "n_tokens", "n_known")
    return scored.select(*base_cols, train_tokens, "base_score", "score")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = index_benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return find_overlaps(read_corpus_table(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicate_groups(read_corpus_table(spark, data_dir), config)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's placement and checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's source, language and token count under the most likely segmentation."""
    vocabulary = read_vocabulary(get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir)
    return count_tokens(docs, vocabulary, keep=["doc_id", "source", "lang"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, ordered by text hash.

    Hash ordering interleaves the sources and keeps identical texts adjacent.
    """
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(sanitize_text()).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(sanitize_text().cast("binary")).alias("text_crc32"),
    )
    sort_key = [xxhash64("text_crc32", "size"), col("doc_id")]
    return assign_shards(records, SHARDS, col("size"), sort_key).selectExpr(
        *records.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures and whether it passes the rule and host checks."""
    return quality.judge_documents(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        *quality.BASE_MEASURES,
        f"{' OR '.join(quality.BASE_RULES.values())} AS base_failed",
        "kept",
        "host_failure_rate",
        "host_rejected",
        "n_bare_words",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, given `of` folds. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
