"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "12 34 #$% <|endoftext|>",
    "ÉCOLE école x ́y 漢字 🙂 a\x00b a\x00",
    "twice over twice over\ntwice over twice over\n\n\ntwice over twice over",
    "x" * 20_000,
    " ".join(f"w{i * 7919 % 30_011}" for i in range(200_000)),
]
# Split out the long text: the reference SQL uses memory quadratic in a text's word count.
SHORT_ODD_TEXTS = EDGE_CASE_TEXTS[:-1]
LONG_TEXT = EDGE_CASE_TEXTS[-1]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "spans",
        "kept",
        "kept_0",
        "key",
        "id",
        "row",
        "size",
        "item",
        "piece",
        "length",
    ),
    *(
        "offset",
        "shard",
        "range",
        "position",
        "n_words",
        "n_tokens",
        "host",
        "part",
        "content",
    ),
    *("count", "number", "page", "_0", "a.b"),
)


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words, each two to seven letters long."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(pattern, lowercased)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any `CONFLICTING_COLUMNS` that the DataFrame does not already have."""
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Return (id, text) rows for `texts`, then the edge cases, a duplicate row and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (900, "the same row again"),
        (900, "the same row again"),
        (None, "no id here"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_corpus(data_dir: Path, texts: list, benchmark_texts: list) -> str:
    """Write a documents table with three sources and a benchmark table; return the directory."""
    docs = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": [(None, "a", "b")[i % 3] for i in range(len(texts))],
    }
    pq.write_table(pa.table(docs), data_dir / "documents.parquet")
    benchmark = pa.table(
        {"item_id": range(len(benchmark_texts)), "text": benchmark_texts}
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def run_duckdb_query(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        return connection.sql(query).fetchall()
