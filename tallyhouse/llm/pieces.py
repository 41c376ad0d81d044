"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from tallyhouse.llm.segments import as_binary, sizes_to_bounds, concat_ranges
from tallyhouse.llm.tasks import (
    get_passthrough_columns,
    map_texts,
    named,
    broadcast_with_code,
)
from tallyhouse.llm.words import TokenizedTexts

_FIELDS = ("piece", "start", "length", "ids")
_CACHE_BITS = 22
# Each cache slot packs the start offset and count of a word's token ids into 32 bits.
_CACHED_IDS, _IDS_PER_WORD = 2**24, 2**8
_TEXTS_PER_CALL = 512
# Used to detect whether a tokenizer is sensitive to the whitespace around words.
_PROBE_TEXT = " One  word,\tthen\nanother's 12\r\n\x0b\x0c end. "


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace.

    Each worker has a fixed-size, direct-mapped cache indexed by word hash. A word with too many
    token ids for a slot is re-encoded in every batch that contains it.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the bounds of each text."""
        if self._tokenizer is None:
            self._start()
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words = TokenizedTexts(texts, lower=False)
        if self._used > _CACHED_IDS:
            self._hashes[:], self._used = 0, 0
        hashes = words.hashes() | 1
        slots = (hashes >> (64 - _CACHE_BITS)).view(np.int64)
        starts, sizes = np.divmod(self._places[slots].astype(np.int64), _IDS_PER_WORD)

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_idx]
        ids, bounds = self._encode_each(words.spelled(unique_misses))
        starts[misses] = self._remember(ids) + bounds[inverse_idx]
        sizes[misses] = np.diff(bounds)[inverse_idx]

        cacheable = unique_misses[
            (starts[unique_misses] < _CACHED_IDS)
            & (sizes[unique_misses] < _IDS_PER_WORD)
        ]
        to_cache = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._hashes[slots[to_cache]] = hashes[to_cache]
        self._places[slots[to_cache]] = (
            starts[to_cache] * _IDS_PER_WORD + sizes[to_cache]
        )
        return (
            self._ids[concat_ranges(starts, sizes)].astype("<u4"),
            sizes_to_bounds(sizes)[words.bounds],
        )

    def _start(self) -> None:
        # Disable tokenizer parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_encoding = self._encode_each([_PROBE_TEXT])
        word_encoding = self._encode_each(_PROBE_TEXT.split())
        self._by_word = np.array_equal(text_encoding[0], word_encoding[0])
        self._hashes = np.zeros(2**_CACHE_BITS, np.uint64)
        self._places = np.zeros(2**_CACHE_BITS, np.uint32)
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._ids, self._used = np.zeros(_CACHED_IDS, id_dtype), 0

    def _remember(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids.resize(self._used, refcheck=False)
        self._ids[start : self._used] = ids
        return start

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]
        sizes = np.fromiter(map(len, ids_per_text), np.int64)
        return np.fromiter(chain.from_iterable(ids_per_text), "<u4"), sizes_to_bounds(
            sizes
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each full `text` with a `tokenizers` file, append `end_id`, and emit a row per piece.

    Only documents longer than `capacity` tokens are split, into full pieces plus a remainder.
    `piece` is the 0-based index, `start` is the token offset in the document, and `ids` holds
    `length` token ids as little-endian 32-bit integers. A null or empty text yields only `end_id`.
    """
    encoder_bc = broadcast_with_code(
        docs.sparkSession,
        _CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = encoder_bc.value.encode(texts)
        ids = np.insert(ids, bounds[1:], end_id)
        sizes = np.diff(bounds) + 1
        piece_counts = -(-sizes // capacity)
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            np.repeat(sizes, piece_counts) - piece_idx * capacity, capacity
        )
        fields = [piece_idx.astype(np.int32), piece_idx * capacity, lengths]
        pieces = pa.StructArray.from_arrays(
            [*fields, as_binary(ids, sizes_to_bounds(lengths))], _FIELDS
        )
        return [pa.ListArray.from_arrays(sizes_to_bounds(piece_counts), pieces)]

    passthrough_cols = get_passthrough_columns(keep, _FIELDS)
    schema = "piece array<struct<piece: int, start: long, length: long, ids: binary>>"
    return map_texts(docs, tokenize_batch, schema, passthrough_cols).select(
        *map(named, passthrough_cols), inline("piece")
    )
