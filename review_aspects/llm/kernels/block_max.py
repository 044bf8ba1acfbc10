"""Exact nearest neighbours of sparse vectors with a block-max index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from review_aspects.llm.kernels.ragged import (
    mark_run_starts,
    concat_ranges,
    offsets_to_row_indices,
)

_ROUNDING_TOLERANCE = 1e-9


class Neighbours(NamedTuple):
    """Row indices and their dot products with a query, sorted by descending score."""

    rows: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)


class BlockMaxIndex:
    """An inverted index whose postings are partitioned into blocks of consecutive rows.

    The maximum weight of each term in a block gives an upper bound on the score of any row in it.
    Search scans blocks in descending bound order until no remaining bound reaches the k-th score.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        block_rows: int = 64,
    ):
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        self._rows = offsets_to_row_indices(offsets)[order]
        self._weights = weights[order]
        blocks = self._rows // block_rows
        self._starts = np.flatnonzero(mark_run_starts(terms) | mark_run_starts(blocks))
        self._lengths = np.diff(self._starts, append=len(terms))
        self._terms, self._blocks = terms[self._starts], blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> Neighbours:
        """Return up to k rows with the largest positive dot product, breaking ties by lower row."""
        starts = np.searchsorted(self._terms, terms)
        counts = np.searchsorted(self._terms, terms, "right") - starts
        segments = concat_ranges(starts, counts)
        query_weights = np.repeat(weights, counts)
        block_indices = np.unique(self._blocks[segments], return_inverse=True)[1]
        upper_bounds = np.bincount(
            block_indices, query_weights * self._maxima[segments]
        )
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[block_indices]

        rows, scores = Neighbours()
        num_scanned, num_candidates = 0, len(upper_bounds)
        while num_scanned < num_candidates:
            batch_end = min(4 * num_scanned + 2, num_candidates)
            in_batch = (block_ranks >= num_scanned) & (block_ranks < batch_end)
            batch_rows, batch_scores = self._score(
                segments[in_batch], query_weights[in_batch]
            )
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            num_scanned = batch_end
            if len(rows) == k:
                num_candidates = np.count_nonzero(
                    upper_bounds >= scores[-1] - _ROUNDING_TOLERANCE
                )
        return Neighbours(rows, scores)

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[segments]
        postings = concat_ranges(self._starts[segments], lengths)
        rows, row_indices = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            row_indices, np.repeat(query_weights, lengths) * self._weights[postings]
        )
