"""Detect and remove benchmark contamination in training text.

Benchmark items and documents are normalised the same way: A-Z is lowercased, and words are runs of
digits, letters and non-ASCII characters. The items are indexed in a broadcast suffix automaton, so
documents are scanned within their existing partitions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    from_json,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.llm.automaton import SuffixAutomaton
from tallyhouse.llm.segments import sizes_to_bounds
from tallyhouse.llm.selection import exclude_matching
from tallyhouse.llm.tasks import (
    get_passthrough_columns,
    map_texts,
    named,
    broadcast_with_code,
    sanitize_text,
)
from tallyhouse.llm.words import TokenizedTexts, alphanumeric
from tallyhouse.operators.lookup import lookup
from tallyhouse.runtime import materialize, union_all

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_MATCHES_TYPE = f"struct<item_ids: array<string>, spans: {_SPANS_TYPE}>"
_REMOVE_SPANS_SQL = """array_join(zip_with(
    array_prepend(spans.end, 0L),
    array_append(spans.start, CAST(length(text) AS LONG)),
    (low, high) -> substr(text, low + 1, high - low)), '')"""


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index of benchmark items, with one broadcast automaton per block of items."""

    blocks: Sequence[Broadcast]


class _IndexBlock:
    """Suffix automaton and vocabulary for one block of benchmark items."""

    def __init__(self, items: pa.Table, window_size: int, coverage: float):
        words = TokenizedTexts(
            items["text"].combine_chunks().cast(pa.string()), alphanumeric
        )
        token_ids, vocabulary = pd.factorize(words.hashes())
        sequences = [
            token_ids[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        window_sizes = [
            min(window_size, math.ceil(coverage * len(sequence)))
            for sequence in sequences
        ]
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = pd.Index(vocabulary)
        self.shortest = min(filter(None, window_sizes), default=window_size)
        self.automaton = SuffixAutomaton(sequences, window_sizes)

    def scan(self, texts: pa.Array, prior_matches: pa.Array) -> tuple:
        """Return the result columns for a batch of texts, merging in matches from prior blocks."""
        words = TokenizedTexts(texts, alphanumeric)
        token_ids = self.vocabulary.get_indexer(words.hashes())
        hits = defaultdict(list)
        windows = defaultdict(set)
        item_ids = defaultdict(set)
        for text_idx, start, end in self._known_runs(token_ids, words.bounds):
            for end_offset, window in self.automaton.matches(
                token_ids[start:end].tolist()
            ):
                end_word = start + end_offset - int(words.bounds[text_idx])
                hits[text_idx].append((end_word - window[1], end_word))
                windows[text_idx].add(window)
        for text_idx in np.flatnonzero(prior_matches.is_valid()):
            matches = prior_matches[text_idx].as_py()
            hits[text_idx] += [
                (span["first_word"], span["end_word"]) for span in matches["spans"]
            ]
            item_ids[text_idx].update(matches["item_ids"])

        n_hit = [0] * len(texts)
        sorted_item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for text_idx in hits:
            for window in windows[text_idx]:
                item_ids[text_idx].update(
                    self.item_ids[i] for i in self.automaton.items_of[window]
                )
            spans[text_idx] = _add_char_offsets(
                _merge_hits(hits[text_idx]), words, text_idx
            )
            n_hit[text_idx] = sum(span[1] - span[0] for span in spans[text_idx])
            sorted_item_ids[text_idx] = sorted(item_ids[text_idx])
        return np.diff(words.bounds), n_hit, sorted_item_ids, spans

    def _known_runs(self, token_ids: np.ndarray, bounds: np.ndarray) -> Iterable[tuple]:
        """Return (text index, start, end) for each in-vocabulary run long enough to match.

        An out-of-vocabulary word resets the automaton to its root, so only these runs are scanned.
        """
        in_vocab = token_ids >= 0
        continues_run = np.concatenate(
            [[False], in_vocab[:-1] & in_vocab[1:], [False]]
        )[: len(in_vocab) + 1]
        continues_run[bounds] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        ends = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        long_enough = ends - starts >= self.shortest
        text_indices = np.searchsorted(bounds, starts[long_enough], side="right") - 1
        return zip(
            text_indices.tolist(),
            starts[long_enough].tolist(),
            ends[long_enough].tolist(),
            strict=True,
        )


def index_benchmark(
    items: DataFrame,
    window_size: int = 10,
    coverage: float = 1.0,
    block_bytes: int = 2**20,
) -> BenchmarkIndex:
    """Build an index from the `item_id` and `text` columns of benchmark items.

    A match must be `window_size` words long or cover the fraction `coverage` of an item. Items
    with no words never match. IDs are cast to strings, with null treated as empty, and items with
    the same ID count as one. Items are collected in blocks of about `block_bytes`. Each block's
    automaton takes about 100 times that much memory and requires one pass over the documents.
    """
    if window_size < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "the window must be positive, and the coverage above 0 and at most 1"
        )
    distinct_items = items.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = distinct_items.selectExpr(
        "sum(octet_length(item_id) + octet_length(text))"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    tables = (distinct_items.where(block_id == i).toArrow() for i in range(num_blocks))
    return BenchmarkIndex(
        [
            broadcast_with_code(
                items.sparkSession, _IndexBlock(table, window_size, coverage)
            )
            for table in tables
        ]
    )


def find_overlaps(
    docs: DataFrame, benchmark: BenchmarkIndex, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Match each document's full `text` against the benchmark, treating null as empty.

    `n_hit` counts how many of the `n_words` words are matched, and `item_ids` is the sorted list
    of matching items. `spans` holds the maximal runs of matched words as zero-based, end-exclusive
    word and code point offsets.

    With multiple blocks, matches from all but the last are aggregated per distinct text and joined
    back once. Texts are shuffled only if those matches are too large to broadcast, in which case
    duplicate texts are salted.
    """
    passthrough_cols = get_passthrough_columns(
        keep, ("n_words", "n_hit", "item_ids", "spans")
    )
    aliases = [f"kept_{i}" for i in range(len(passthrough_cols))]
    keyed_df = docs.select(
        "text", md5(sanitize_text()), *map(named, passthrough_cols)
    ).toDF("text", "key", *aliases)

    def scan_block(
        df: DataFrame, block: Broadcast, columns: Sequence[str]
    ) -> DataFrame:
        def scan_batch(texts: pa.Array, prior_matches: pa.Array) -> tuple:
            return block.value.scan(texts, prior_matches)

        return map_texts(df, scan_batch, _RESULT_SCHEMA, columns, also=[col("earlier")])

    df = keyed_df.withColumn("earlier", lit(None).cast(_MATCHES_TYPE))
    if block_matches := [
        scan_block(df, block, ["key"]).where("n_hit > 0")
        for block in benchmark.blocks[:-1]
    ]:
        df = lookup(keyed_df, "key", _collect_block_matches(block_matches))
        df = df.withColumn("earlier", from_json("earlier", _MATCHES_TYPE))
    result = scan_block(df, benchmark.blocks[-1], aliases)
    return result.toDF(*passthrough_cols, *result.columns[len(passthrough_cols) :])


def remove_overlaps(
    docs: DataFrame,
    benchmark: BenchmarkIndex,
    max_hit_ratio: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and `text` with benchmark matches removed.

    Clean and null texts are unchanged. A document is dropped if its fraction of matched words
    exceeds `max_hit_ratio`. Removing a span can join two parts of an item into a new match, so
    modified texts are rescanned until they are clean.
    """
    passthrough_cols = get_passthrough_columns(keep, ["text"])
    aliases = [f"kept_{i}" for i in range(len(passthrough_cols))]
    pending_df = docs.select(*map(named, passthrough_cols), "text").toDF(
        *aliases, "text"
    )
    clean_dfs = []
    while True:
        overlaps = find_overlaps(
            pending_df.withColumn("text", sanitize_text()),
            benchmark,
            [*aliases, "text"],
        )
        overlaps = materialize(overlaps.where("n_hit > 0"), "contaminated")
        if overlaps.isEmpty():
            return union_all([*clean_dfs, pending_df]).toDF(*passthrough_cols, "text")
        join_key = md5(sanitize_text()).alias("key")
        clean_dfs.append(
            exclude_matching(
                pending_df.select("*", join_key), overlaps.select(join_key)
            ).drop("key")
        )
        retained_df = overlaps.where(col("n_hit") <= max_hit_ratio * col("n_words"))
        pending_df = retained_df.select(*aliases, expr(_REMOVE_SPANS_SQL).alias("text"))


def _collect_block_matches(block_matches: Sequence[DataFrame]) -> DataFrame:
    """Aggregate matches by `key` into `earlier`, serialised as JSON so its size can be measured.

    Each group has at most one row per block. Blocks run sequentially, so a task holds only one
    automaton in memory.
    """
    matches_df = union_all(
        materialize(df.dropDuplicates(["key"]), "overlaps") for df in block_matches
    )
    array_cols = (
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    matches_json = to_json(struct(*array_cols)).alias("earlier")
    return materialize(matches_df.groupBy("key").agg(matches_json), "earlier-overlaps")


def _merge_hits(hits: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    word_spans: list[list[int]], words: TokenizedTexts, text_idx: int
) -> list[tuple]:
    """Append start and end code point offsets to each word span of a text."""
    byte_offset = words.origins[text_idx]
    word_offset = words.bounds[text_idx]
    # Every byte other than a UTF-8 continuation byte starts a code point.
    char_offsets = sizes_to_bounds(
        words.data[byte_offset : words.origins[text_idx + 1]] >> 6 != 0b10
    )
    starts = words.starts[word_offset:]
    ends = words.ends[word_offset:]
    return [
        (
            start,
            end,
            char_offsets[starts[start] - byte_offset],
            char_offsets[ends[end - 1] - byte_offset],
        )
        for start, end in word_spans
    ]
