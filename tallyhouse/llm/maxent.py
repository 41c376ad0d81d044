"""Per-task training and scoring for a hashed maximum-entropy language model.

The vocabulary has 1,024 tokens: 512 frequent words and 512 suffix groups covering all other words.
A two-level hierarchical softmax predicts a token class, then a token within that class. Each
feature is a combination of preceding tokens. It is hashed to one weight row for predicting the
class, and hashed with the class to another row for predicting the token. Weights are applied on
top of the unigram distribution, so an untrained model is a unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.segments import GOLDEN_GAMMA, mix64, concat_ranges
from tallyhouse.llm.words import TokenizedTexts

WIDTH = 32
NUM_OUTPUTS = WIDTH * WIDTH
NUM_SUFFIX_GROUPS = NUM_OUTPUTS // 2
END = 0

_SUFFIX_BYTES = 3
_MINIBATCH_SIZE = 2048


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit key per word, with `END` appended to each text, and the text bounds.

    A key modulo `NUM_SUFFIX_GROUPS` gives the word's suffix group.
    """
    words = TokenizedTexts(texts)
    suffix_groups = mix64(words.endings(_SUFFIX_BYTES)) & (NUM_SUFFIX_GROUPS - 1)
    keys = (words.hashes() & ~np.uint64(NUM_SUFFIX_GROUPS - 1) | suffix_groups).view(
        np.int64
    )
    return np.insert(keys, words.bounds[1:], END), words.bounds + np.arange(
        len(words.bounds)
    )


@dataclass
class Weights:
    """Model weights and the number of training updates to each weight row.

    Each entry in `features` is a tuple of lags: (1,) is a bigram and (2,) is a skip-gram. Each
    feature has 2^`bits` rows. `priors` holds one row of unigram token probabilities per class,
    followed by a row of class probabilities.
    """

    features: tuple[tuple[int, ...], ...]
    bits: int
    priors: np.ndarray
    table: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(
        cls, unigram_freqs: np.ndarray, features: tuple, bits: int
    ) -> Weights:
        """Create a model that predicts the normalised `unigram_freqs` regardless of context."""
        probs_by_class = (unigram_freqs / unigram_freqs.sum()).reshape(WIDTH, WIDTH)
        priors = np.vstack([probs_by_class, probs_by_class.sum(axis=1)]).astype(
            np.float32
        )
        num_rows = len(features) << bits
        return cls(
            features,
            bits,
            priors,
            np.zeros((num_rows, WIDTH), np.float32),
            np.zeros(num_rows),
        )

    def log10_probabilities(
        self, token_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens in its text."""
        log_probs = np.zeros(len(token_ids))
        for weight_rows, prior_rows, targets in self._factors(token_ids, bounds):
            for start in range(0, len(token_ids), _MINIBATCH_SIZE):
                batch = slice(start, start + _MINIBATCH_SIZE)
                odds = self._odds(weight_rows[:, batch], prior_rows[batch])
                target_odds = odds[np.arange(len(odds)), targets[batch]]
                log_probs[batch] += np.log10(target_odds / np.einsum("ij->i", odds))
        return log_probs

    def learn(self, token_ids: np.ndarray, bounds: np.ndarray) -> None:
        """Take gradient steps on the log likelihood, using minibatches strided across all texts."""
        stride = -(-len(token_ids) // _MINIBATCH_SIZE)
        # The learning rate decays like a weight's variance under a Gaussian prior, which is tighter
        # for higher-order features. Rows used often in a minibatch are damped to avoid overshoot.
        prior_precision = np.array(
            [[2.0 * 4 ** (len(feature) - 1)] for feature in self.features]
        )
        # The complex view updates two weights per index. Both views also restore a built-in dtype
        # after pickling, without which `add.at` is many times slower.
        weight_pairs = self.table.view(np.complex64).reshape(-1)
        update_counts = self.uses.view(np.float64)
        column_offsets = np.tile(np.arange(WIDTH // 2), _MINIBATCH_SIZE)
        for weight_rows, prior_rows, targets in self._factors(token_ids, bounds):
            for start in range(stride):
                batch_rows = np.ascontiguousarray(weight_rows[:, start::stride])
                gradients = self._odds(batch_rows, prior_rows[start::stride])
                normalisers = np.einsum("ij->i", gradients)
                gradients[
                    np.arange(len(gradients)), targets[start::stride]
                ] -= normalisers
                prev_counts = update_counts.take(batch_rows)
                np.add.at(update_counts, batch_rows.ravel(), 1.0)
                damping = (
                    prior_precision
                    + prev_counts / WIDTH
                    + 0.3 * (update_counts.take(batch_rows) - prev_counts)
                )
                step_sizes = (-1 / (damping * normalisers)).astype(np.float32)
                for feature_rows, step_size in zip(batch_rows, step_sizes, strict=True):
                    flat_indices = np.repeat(feature_rows * (WIDTH // 2), WIDTH // 2)
                    flat_indices += column_offsets[: len(flat_indices)]
                    np.add.at(
                        weight_pairs,
                        flat_indices,
                        (gradients * step_size[:, None]).view(np.complex64).ravel(),
                    )

    def _factors(self, token_ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield the per-feature weight rows, `priors` rows and targets for each softmax level."""
        positions = concat_ranges(0, np.diff(bounds))
        contexts = np.zeros((len(self.features), len(token_ids)), np.uint64)
        for context, feature in zip(contexts, self.features, strict=True):
            for lag in feature:
                lagged_ids = np.where(
                    positions >= lag, np.roll(token_ids, lag), NUM_OUTPUTS
                )
                context *= NUM_OUTPUTS + 1
                context += lagged_ids.view(np.uint64)
        contexts *= WIDTH + 1
        feature_offsets = np.arange(len(self.features))[:, None] << self.bits
        class_ids, within_class_ids = np.divmod(token_ids, WIDTH)
        for prior_rows, targets in (
            (np.full_like(class_ids, WIDTH), class_ids),
            (class_ids, within_class_ids),
        ):
            buckets = (contexts + prior_rows.view(np.uint64)) * GOLDEN_GAMMA >> (
                64 - self.bits
            )
            yield buckets.view(np.int64) + feature_offsets, prior_rows, targets

    def _odds(self, weight_rows: np.ndarray, prior_rows: np.ndarray) -> np.ndarray:
        odds = self.table.take(weight_rows[0], axis=0)
        for feature_rows in weight_rows[1:]:
            odds += self.table.take(feature_rows, axis=0)
        np.exp(odds, out=odds)
        odds *= self.priors.take(prior_rows, axis=0)
        return odds
