"""Tests that token counts match a unigram tokenizer run on each pre-token independently."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallyhouse.llm.queries import (
    COUNTING_TOKENIZER,
    document_token_counts,
    get_tokenizer_path,
)
from tallyhouse.llm.token_counts import (
    PrefixTrie,
    Vocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal

SCORES = {"a": -2.0, "b": -2.5, "ab": -3.1, "ba": -4.5, "abab": -5.9, "bca": -1.3}


def brute_force_segmentation(word):
    """Return the score and token count of the highest-scoring segmentation."""
    if not word:
        return 0.0, 0
    piece_scores = {word[-1]: min(SCORES.values()) - 10} | SCORES
    candidates = [
        (
            score + piece_scores[piece],
            len(piece),
            n_tokens + (piece in SCORES or len(piece.encode())),
        )
        for piece in piece_scores
        if word.endswith(piece)
        for score, n_tokens in [brute_force_segmentation(word[: -len(piece)])]
    ]
    return max(candidates)[::2]


@pytest.mark.parametrize("most_nodes", [10, 10_000])
def test_trie_finds_best_segmentation(most_nodes):
    trie = PrefixTrie(Vocabulary(SCORES), most_nodes)
    for word in generate_text(1, 500, "aabbcé").split():
        assert trie.insert(word) == brute_force_segmentation(word)[::-1]


def test_trie_reuses_shared_prefixes():
    trie = PrefixTrie(Vocabulary(SCORES))
    for word in ("abab", "ab", "abba", "abab"):
        trie.insert(word)
    assert len(trie) == 6


def test_counts_match_unigram_tokenizer_with_same_vocabulary(spark, sample_dir):
    vocabulary = read_vocabulary(get_tokenizer_path(COUNTING_TOKENIZER))
    min_score = min(vocabulary.scores.values())
    reserved = [
        (name, min_score)
        for name in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    model = Unigram(
        [*reserved, *vocabulary.scores.items()], unk_id=0, byte_fallback=True
    )

    def make_expected_row(doc_id, text):
        words = text.split(" ") if text else []
        return (
            doc_id,
            len(words),
            sum(len(model.tokenize(f"▁{word}")) for word in words),
        )

    rows = make_edge_case_rows(*(row["text"] for row in read_table_rows(sample_dir)))
    counts_df = count_tokens(create_documents_df(spark, rows), vocabulary)
    assert_rows_equal(
        counts_df.drop("log_probability"), [make_expected_row(*row) for row in rows]
    )
    assert count_tokens(create_documents_df(spark, []), vocabulary).isEmpty()


def test_total_count_is_within_five_percent_of_bpe(spark, sample_dir):
    bpe_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(COUNTING_TOKENIZER)
    )
    bpe_total = sum(
        len(bpe_tokenizer.encode(row["text"])) for row in read_table_rows(sample_dir)
    )
    actual_total = (
        document_token_counts(spark, sample_dir).groupBy().sum("n_tokens").first()[0]
    )
    assert actual_total == pytest.approx(bpe_total, rel=0.05)
