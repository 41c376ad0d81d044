"""Viterbi decoding of a label sequence with a penalty for each label change."""

from __future__ import annotations

import numpy as np

_BLOCK_SIZE = 128


def decode_labels(emissions: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the labels that maximize the sum of `emissions[t, label]` minus transition penalties.

    A label change at position t costs `penalties[t]`. Both inputs are integer arrays. A penalty of
    0 makes later positions independent of earlier ones, so multiple sequences can be concatenated.
    Ties keep the current label where possible, and otherwise resolve to the lowest label.
    """
    labels = np.zeros(len(emissions), np.int64)
    if not len(emissions):
        return labels
    scores = _compute_relative_scores(emissions, penalties)
    switch_masks = [
        row.tobytes()
        for row in (scores[:, :-1] < -penalties[1:]) | (penalties[1:] == 0)
    ]
    end = len(emissions)
    while end:
        label = scores[:, end - 1].argmax()
        start = switch_masks[label].rfind(1, 0, end - 1) + 1
        labels[start:end] = label
        end = start
    return labels


def _compute_relative_scores(
    emissions: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the best path score per label and position, relative to the best at that position.

    The forward pass is vectorized across blocks of positions, each starting from a zero state. A
    block is recomputed until its initial state matches the previous block's final state. Paths
    typically merge within a few steps, so two passes are usually enough. The result is identical
    to a single left-to-right pass.
    """
    length, num_labels = emissions.shape
    padding = -length % _BLOCK_SIZE
    emissions = np.pad(emissions, ((0, padding), (0, 0))).reshape(
        -1, _BLOCK_SIZE, num_labels
    )
    switch_scores = -np.pad(penalties, (0, padding)).reshape(-1, _BLOCK_SIZE)
    scores = np.empty((num_labels, len(emissions), _BLOCK_SIZE), emissions.dtype)
    initial_states = np.zeros((num_labels, len(emissions)), emissions.dtype)
    stale_blocks = np.arange(len(emissions))
    while len(stale_blocks):
        steps = np.ascontiguousarray(emissions[stale_blocks].transpose(1, 2, 0))
        state = initial_states[:, stale_blocks]
        for step, switch_score in zip(
            steps, switch_scores[stale_blocks].T.copy(), strict=True
        ):
            step += np.maximum(state, switch_score)
            step -= step.max(axis=0)
            state = step
        scores[:, stale_blocks] = steps.transpose(1, 2, 0)
        final_states = scores[:, :-1, -1]
        stale_blocks = (
            np.flatnonzero((initial_states[:, 1:] != final_states).any(axis=0)) + 1
        )
        initial_states[:, 1:] = final_states
    return scores.reshape(num_labels, -1)[:, :length]
