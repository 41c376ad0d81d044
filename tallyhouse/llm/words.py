"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.segments import (
    GOLDEN_GAMMA,
    as_binary,
    sizes_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    sum_segments,
)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of digits, lowercase ASCII letters and all non-ASCII bytes."""
    return (
        (data >= 0x30) & (data <= 0x39)
        | (data >= 0x61) & (data <= 0x7A)
        | (data >= 0x80)
    )


class TokenizedTexts:
    """A batch of texts tokenized into runs of word bytes, with A-Z lowercased by default.

    Word j is `data[starts[j]:ends[j]]`. Text i starts at byte offset `origins[i]` and contains the
    words from index `bounds[i]` up to, but not including, `bounds[i + 1]`.
    """

    def __init__(
        self, texts: pa.Array, is_word_byte: Callable = not_blank, lower: bool = True
    ):
        padded_texts = pc.binary_join_element_wise(
            "", pc.ascii_lower(texts) if lower else texts, " "
        )
        data, text_offsets = from_binary(padded_texts)
        # Padding terminates the last word and keeps 8-byte reads from within it in bounds.
        self.data = np.concatenate([data, np.full(8, 0x20, np.uint8)])
        word_mask = is_word_byte(self.data)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.origins = text_offsets + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sizes = self.ends - self.starts
        hashes = (
            mix64(self._packed(self.starts, sizes))
            + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_indices = np.flatnonzero(sizes > 8)
        block_counts = (sizes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        tail_blocks = self._packed(
            self.starts[word_indices] + offsets, sizes[word_indices] - offsets
        )
        hashes[long_indices] += sum_segments(
            mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_bounds(block_counts),
        )
        return hashes

    def endings(self, max_bytes: int) -> np.ndarray:
        """Return each word's suffix of up to `max_bytes` bytes (at most 8), packed as a uint64."""
        starts = np.maximum(self.starts, self.ends - max_bytes)
        return self._packed(starts, self.ends - starts)

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        sizes = self.ends[indices] - self.starts[indices]
        data = self.data[concat_ranges(self.starts[indices], sizes)]
        return (
            as_binary(data, sizes_to_bounds(sizes))
            .cast(pa.string())
            .to_numpy(False)
            .tolist()
        )

    def _packed(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
