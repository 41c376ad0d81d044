"""Compute word shingle sets and their MinHash signatures for an LSH forest."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.segments import (
    GOLDEN_GAMMA,
    as_binary,
    sizes_to_bounds,
    mix64,
    count_remaining,
    sum_segments,
)
from tallyhouse.llm.words import TokenizedTexts

# Each tree sorts documents by DEPTH MinHash values; candidates share at least the first ROOT_DEPTH.
DEPTH, ROOT_DEPTH = 8, 4
# A path is a one-byte tree index followed by two bytes per MinHash value.
PATH_BYTES = 1 + 2 * DEPTH


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and false negative rate for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`%. The forest is sized for a false negative rate of about `miss` at exactly that
    threshold. The rate falls quickly for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100 or self.trees > 256:
            raise ValueError(
                "shingles need a word, and 256 trees an index of 50 to 100 percent"
            )

    @property
    def trees(self) -> int:
        """Number of trees needed to meet the target false negative rate."""
        tree_miss_prob = 1 - (self.percent / 100) ** ROOT_DEPTH
        return math.ceil(math.log(self.miss, tree_miss_prob)) if tree_miss_prob else 1

    @property
    def sketch_tolerance(self) -> int:
        """Maximum plausible Hamming distance between 1-bit MinHash sketches of matching texts."""
        num_bits = self.trees * DEPTH
        mismatch_prob = (1 - self.percent / 100) / 2
        pmf = (
            math.comb(num_bits, n)
            * mismatch_prob**n
            * (1 - mismatch_prob) ** (num_bits - n)
            for n in range(num_bits)
        )
        return next(
            n for n, cdf in enumerate(accumulate(pmf)) if cdf >= 1 - self.miss / 10
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the text bounds.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    remaining = count_remaining(words.bounds)
    shingles = hashes.copy()
    for offset in range(1, shingle_size):
        shingles *= GOLDEN_GAMMA
        shingles[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
    is_valid = remaining >= shingle_size
    is_valid[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    shingles = mix64(shingles[is_valid])
    bounds = sizes_to_bounds(sum_segments(is_valid, words.bounds))

    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[bounds[:-1][np.diff(bounds) > 0]] = True
    return shingles[is_first], sizes_to_bounds(sum_segments(is_first, bounds))


def compute_fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> list[str | None]:
    """Return a 128-bit digest of each shingle set, or None for an empty set."""
    digests = np.column_stack(
        [sum_segments(shingles, bounds), sum_segments(mix64(~shingles), bounds)]
    )
    return [
        digest.tobytes().hex() if size else None
        for digest, size in zip(digests, np.diff(bounds))
    ]


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, trees: int
) -> pa.Array:
    """Return each set's signature: its path in every tree, then a sketch of one byte per tree."""
    non_empty = np.flatnonzero(np.diff(bounds))
    hashes = (shingles >> 32).astype(np.uint32)
    starts = bounds[non_empty]
    # The hashes are already random, so multiplying by an odd number is a good permutation.
    multipliers = (
        mix64(np.arange(1, trees * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.zeros((len(bounds) - 1, len(multipliers)), np.uint32)
    permuted = np.empty_like(hashes)
    for i, multiplier in enumerate(multipliers):
        minhashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, permuted), starts
        )

    minhashes16 = (minhashes * 0x9E3779B1 >> 16).astype("<u2")
    paths = np.empty((len(minhashes16), trees, PATH_BYTES), np.uint8)
    paths[:, :, 0] = np.arange(trees)
    paths[:, :, 1:] = minhashes16.view(np.uint8).reshape(len(minhashes16), trees, -1)
    packed = np.hstack(
        [
            paths.reshape(len(minhashes16), -1),
            np.packbits(minhashes16 >> 15 > 0, axis=1),
        ]
    )
    return as_binary(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])
