"""Tests that chunks preserve token IDs and are packed contiguously into few sequences."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.packing import assemble_sequences, pack
from tallyhouse.llm.pieces import _CachingEncoder, tokenize_into_pieces
from tallyhouse.llm.queries import PACKING_TOKENIZER, packed_pieces, get_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, sort_rows


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def get_sequence_lengths(packed_rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    assert max(end_offsets.values()) <= capacity
    return sorted(end_offsets.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rows = make_edge_case_rows(
        "a " * 511, "a " * 512, "It's İSTANBUL, ΟΔΟΣ é\x1c\x85'll 1999"
    )
    chunks_df = tokenize_into_pieces(
        create_documents_df(spark, rows), get_tokenizer_path(name), 512, end_id=1
    )
    assert_rows_equal(chunks_df, reference_chunks(rows, name, 512))


def test_caching_encoder_matches_tokenizer_with_full_cache_and_long_words(monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.pieces._CACHE_BITS", 6)
    monkeypatch.setattr("tallyhouse.llm.pieces._CACHED_IDS", 2000)
    path = get_tokenizer_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    caching_encoder = _CachingEncoder(Path(path).read_text(encoding="utf-8"))
    for seed in range(8):
        # Each digit is a separate token.
        texts = [
            generate_text(seed // 2, 80),
            "",
            " ".join("7" * size for size in (255, 256, 257, 255)),
        ]
        token_ids, offsets = caching_encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(i, generate_text(i, i % 17)) for i in range(60)]
    chunks_df = tokenize_into_pieces(
        create_documents_df(spark, rows),
        get_tokenizer_path(PACKING_TOKENIZER),
        64,
        end_id=1,
    )
    unpacked = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(pack(chunks_df, 64)).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    ]
    expected = [
        (chunk[0], chunk[-1]) for chunk in reference_chunks(rows, PACKING_TOKENIZER, 64)
    ]
    assert sorted(unpacked) == expected


@pytest.mark.parametrize(
    ("lengths", "most"),
    [
        ([Random(seed).randint(1, 40) for seed in range(900)] + [None, 0, 100], 190),
        ([1] * 400, 5),
        ([51] * 300 + [2] * 5, 300),
    ],
    ids=["mixed", "tiny", "large"],
)
def test_merges_underfull_bins_across_levels(spark, lengths, most):
    chunks_df = with_conflicting_columns(create_df(spark, "length long", zip(lengths)))
    packed_rows = pack(chunks_df, 100, items_per_task=50).collect()
    assert sort_rows((row.length,) for row in packed_rows) == sort_rows(zip(lengths))
    sequence_lengths = get_sequence_lengths(packed_rows, 100)
    assert (
        len(sequence_lengths) <= most
        and sequence_lengths[0] + sequence_lengths[1] > 100
    )


def test_query_sequence_count_is_near_optimal(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(sample_dir)]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(rows, PACKING_TOKENIZER, 4096)
    ]
    packed_rows = packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    sequence_lengths = get_sequence_lengths(packed_rows, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    chunks_df = tokenize_into_pieces(
        create_documents_df(spark, []),
        get_tokenizer_path(PACKING_TOKENIZER),
        8,
        end_id=1,
    )
    assert pack(chunks_df, 8).isEmpty()
    with pytest.raises(ValueError, match="outside 0 to 8"):
        pack(create_df(spark, "length long", [(9,)]), 8)
