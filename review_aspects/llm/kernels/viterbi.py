"""Batched Viterbi decoding with a constant penalty for switching labels."""

from itertools import pairwise

import numpy as np

from review_aspects.llm.kernels.ragged import lengths_to_offsets, offsets_to_row_indices


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and label of each span on the best paths, sorted by position.

    ``scores`` has a row per label and a column per position; ``offsets`` delimits the sequences.
    """
    path_scores = _forward_pass(scores, offsets, penalty)
    num_positions = path_scores.shape[1]
    # If a label is more than the penalty below the top score, its best path switches in right after.
    switch_points = np.append(
        -1, np.flatnonzero(path_scores < path_scores.max(axis=0) - penalty)
    )

    non_empty = np.diff(offsets) > 0
    first = offsets[:-1][non_empty]
    last = offsets[1:][non_empty] - 1
    starts, labels = [first[:0]], [first[:0]]
    while len(first):
        label = path_scores[:, last].argmax(axis=0)
        row_offset = label * num_positions
        start = np.maximum(
            switch_points[np.searchsorted(switch_points, row_offset + last) - 1]
            - row_offset
            + 1,
            first,
        )
        starts.append(start)
        labels.append(label)
        first, last = first[start > first], start[start > first] - 1
    order = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[order], np.concatenate(labels)[order]


def _forward_pass(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the best path score for each label and position, up to a constant per position.

    Positions are packed in time-major order, longest sequence first, so each step across all
    sequences is one contiguous slice.
    """
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_row_indices(offsets)
    steps = np.arange(offsets[-1]) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = (
        step_offsets[steps] + np.argsort(np.argsort(-lengths))[sequence_ids]
    )
    source_indices = np.empty_like(packed_indices)
    source_indices[packed_indices] = np.arange(len(packed_indices))
    path_scores = scores.take(source_indices, axis=1)
    for (prev_start, start), (_, end) in pairwise(pairwise(step_offsets.tolist())):
        previous = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            previous - np.maximum.reduce(previous), -penalty
        )
    return path_scores.take(packed_indices, axis=1)
