"""Tests that vectorized word tokenization matches a regex reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.tasks import split_batches, map_texts
from tallyhouse.llm.words import TokenizedTexts, alphanumeric, not_blank
from tests.llm.corpus import create_documents_df, split_words
from tests.support import assert_rows_equal

PATTERNS = {
    not_blank: r"[^\x20\x09-\x0D]+",
    alphanumeric: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXT_FRAGMENTS = st.sampled_from([*"aB9 \n\x00_é🙂", "abcdefgh"])


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1),
    st.sampled_from(list(PATTERNS)),
)
def test_words_match_regex_and_hashes_are_one_to_one(texts, is_word_byte):
    tokenized = TokenizedTexts(pa.array(["sliced away", *texts])[1:], is_word_byte)
    expected = [split_words(text, PATTERNS[is_word_byte]) for text in texts]
    words = tokenized.spelled(np.arange(len(tokenized.starts)))
    assert words == sum(expected, [])
    assert np.diff(tokenized.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(tokenized.hashes()))
        == len(set(zip(tokenized.hashes(), words)))
        == len(set(words))
    )


def test_splits_batches_by_size_without_dropping_rows():
    texts = ["a" * size for size in (0, 4, 4, 25, 0, 3, 9)]
    batches = list(
        split_batches([pa.record_batch([texts], names=["text"])], batch_bytes=10)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(len("".join(batch["text"].to_pylist()[1:])) <= 10 for batch in batches)


def test_output_column_replaces_passthrough_column_with_same_name(spark):
    docs_df = create_documents_df(spark, [(1, "abc"), (None, None)])
    keep_cols = ["doc_id", "a.b", "SCORE"]
    result = map_texts(
        docs_df, lambda texts: [map(len, texts.to_pylist())], "score long", keep_cols
    )
    assert result.columns == ["doc_id", "a.b", "score"]
    assert_rows_equal(result, [(1, "extra", 3), (None, "extra", 0)])
