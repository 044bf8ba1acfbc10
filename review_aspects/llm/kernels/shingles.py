"""Word shingle sets stored as sorted 64-bit hashes, and their exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from review_aspects.llm.kernels.ragged import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from review_aspects.llm.kernels.words import hash_strings, hash_windows

_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    word_hashes = hash_strings(encoded.dictionary)[ids[is_word]]
    word_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]

    # Zero-pad non-empty texts with fewer than ``width`` words so that they produce one shingle.
    word_counts = np.diff(word_offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    window_hashes = hash_windows(word_hashes, width).view(np.int64)
    shingles = window_hashes[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ]

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = mark_run_starts(shingles)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def find_shingle_owners(
    shingles: np.ndarray, owner_ids: np.ndarray, shared_sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct shingles and their owner ids, or ``shared_sentinel`` if repeated."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    run_starts = np.flatnonzero(mark_run_starts(sorted_shingles))
    is_unique = np.diff(run_starts, append=len(sorted_shingles)) == 1
    return sorted_shingles[run_starts], np.where(
        is_unique, owner_ids[order[run_starts]], shared_sentinel
    )


def overlaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by 0/1 matrix products; valid only off the diagonal."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles)
    is_first = mark_run_starts(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_row_indices(offsets)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    num_columns = columns.max(initial=-1) + 1
    block_size = max(_MAX_MATRIX_CELLS // num_sets, 1)
    for start in range(0, num_columns, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros(
            (num_sets, min(block_size, num_columns - start)), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component.

    ``adjacency`` must be a symmetric boolean matrix.
    """
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
