"""Token counts for a unigram tokenizer, computed without materializing the tokens.

The best segmentation of a prefix is independent of what follows it. Each task therefore inserts
its distinct pre-tokens into a trie, computing the forward score and token count once per prefix
node. A pre-token's count is read from its final node.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.segments import sum_segments
from tallyhouse.llm.tasks import BATCH_BYTES, map_texts, broadcast_with_code

# The marker that represents a space in vocabulary pieces.
WORD_MARK = "▁"

# Out-of-vocabulary characters score this much lower than the rarest piece.
_UNKNOWN_PENALTY = 10.0
_MAX_TRIE_NODES = 1_300_000
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class Vocabulary:
    """Piece log probabilities, and whether unknown characters fall back to one token per byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = True


def read_vocabulary(model_path: str) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file.

    Unigram models store log probabilities. BPE models store only ranks, which are converted to log
    probabilities using Zipf's law. BPE token counts therefore reflect the most likely segmentation,
    which only approximates the result of applying the model's merges.
    """
    model = SentencePieceProcessor(model_file=str(model_path))
    piece_ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        ranked_pieces = enumerate(sorted(scores, key=scores.get, reverse=True), start=1)
        scores = {
            piece: -math.log(rank * harmonic_sum) for rank, piece in ranked_pieces
        }
    return Vocabulary(scores, any(map(model.is_byte, piece_ids)))


class PrefixTrie:
    """Trie that caches the score and token count of the best segmentation of each prefix."""

    def __init__(self, vocabulary: Vocabulary, max_nodes: int = _MAX_TRIE_NODES):
        # Index every piece suffix so that the backward search can stop at the first miss.
        suffixes = (
            piece[start:]
            for piece in vocabulary.scores
            for start in range(1, len(piece))
        )
        self._pieces = {**dict.fromkeys(suffixes, -math.inf), **vocabulary.scores}
        self._unknown = min(vocabulary.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._most_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pretoken: str) -> tuple[int, float]:
        """Insert a pre-token and return its token count and score.

        Ties are broken in favour of the longer final piece. A full trie is cleared first.
        """
        if len(self._children) > self._most_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for code_point in map(ord, pretoken):
            edge = node << _CODE_POINT_BITS | code_point
            node = children.get(edge) or children.setdefault(
                edge, self._grow(pretoken, path)
            )
            path.append(node)
        return self._tokens[node], self._scores[node]

    def _grow(self, pretoken: str, path: list[int]) -> int:
        """Create the next node on `path`, scoring each piece ending there from its start node."""
        pieces = self._pieces
        scores = self._scores
        end = len(path)
        last_char = pretoken[end - 1]
        start_node = path[-1]
        added_tokens = 1
        score = pieces.get(last_char, -math.inf)
        if score == -math.inf:
            score = self._unknown
            added_tokens = len(last_char.encode()) if self._byte_fallback else 1
        best_score = scores[start_node] + score
        start = end - 2
        while start >= 0 and (score := pieces.get(pretoken[start:end])) is not None:
            score += scores[path[start]]
            if score >= best_score:
                best_score = score
                start_node = path[start]
                added_tokens = 1
            start -= 1
        scores.append(best_score)
        self._tokens.append(self._tokens[start_node] + added_tokens)
        return len(scores) - 1

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._tokens = array("d", [0.0]), array("q", [0])


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute `n_pretokens`, `n_tokens` and `log_probability` (natural log) for each full `text`.

    Text is split on spaces and each pre-token is prefixed with `WORD_MARK`; no other normalisation
    is applied. Null or empty text has zero tokens. Does not shuffle.
    """
    trie_broadcast = broadcast_with_code(docs.sparkSession, PrefixTrie(vocabulary))

    def count_batch_tokens(texts: pa.Array) -> tuple:
        trie = trie_broadcast.value
        word_lists = pc.split_pattern(texts, " ")
        encoded = word_lists.flatten().dictionary_encode()
        bounds = word_lists.offsets.to_numpy()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = np.fromiter(
            (trie.insert(WORD_MARK + word) for word in distinct_words), "i8,f8"
        )
        is_nonempty = pc.binary_length(texts).to_numpy() > 0
        indices = encoded.indices.to_numpy()
        totals = [
            np.diff(bounds),
            *(sum_segments(results[field][indices], bounds) for field in ("f0", "f1")),
        ]
        return [np.where(is_nonempty, total, 0) for total in totals]

    schema = "n_pretokens long, n_tokens long, log_probability double"
    return map_texts(
        docs, count_batch_tokens, schema, keep, batch_bytes=8 * BATCH_BYTES
    )
