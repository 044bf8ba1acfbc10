"""Vectorised multi-pattern matching of literal terms over an Arrow batch of texts."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from review_aspects.functions.batches.characters import (
    CODE_POINT_BITS,
    concat_code_points,
    deduplicate_pairs,
)


class TermTrie:
    """A trie that maps distinct terms to lists of tags.

    The trie is traversed from every offset in a batch at once, with one array operation per
    level. Matching cost scales with the amount of text, not the number of terms.
    """

    def __init__(self, terms: Sequence[str], tags: pa.ListArray):
        # Node 0 is the root, and edge i leads to node i + 1.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for term in terms:
            node = 0
            for character in term:
                node = edges.setdefault(
                    node << CODE_POINT_BITS | ord(character), len(edges) + 1
                )
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges), dtype=np.int64)
        initials = [ord(term[0]) for term in terms if term]
        self._is_initial = np.zeros(max(initials, default=0) + 2, bool)
        self._is_initial[initials] = True
        self._term_at = np.full(len(edges) + 1, -1)
        self._term_at[terminal_nodes] = np.arange(len(terms))
        self._tags = tags

    def contained(self, texts: pa.Array) -> pa.Array:
        """Return the tags of the terms in each text, counting each term at most once."""
        rows, _, _, terms = self._occurrences(texts)
        if (empty_term := self._term_at[0]) >= 0:
            non_null_rows = np.flatnonzero(
                texts.is_valid().to_numpy(zero_copy_only=False)
            )
            rows = np.concatenate([rows, non_null_rows])
            terms = np.concatenate([terms, np.full_like(non_null_rows, empty_term)])
        return self._tag_lists(*deduplicate_pairs(rows, terms), len(texts))

    def counted(self, texts: pa.Array, size: int) -> pa.Array:
        """Return a count vector of length ``size`` over each text's ``contained`` tags."""
        tags = self.contained(texts)
        bins = (
            pc.list_parent_indices(tags).to_numpy() * size + tags.flatten().to_numpy()
        )
        counts = np.bincount(bins, minlength=len(texts) * size).astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * size, counts)

    def repeated(self, texts: pa.Array) -> pa.Array:
        """Return the tags of every match in each text, skipping overlaps of the same term."""
        rows, starts, ends, terms = self._occurrences(texts)
        # Shift each term into its own offset range so that different terms never overlap.
        shifts = terms * ends.max(initial=0)
        selected = _select_leftmost_longest(shifts + starts, shifts + ends)
        selected = selected[np.argsort(starts[selected])]
        return self._tag_lists(rows[selected], terms[selected], len(texts))

    def longest(self, texts: pa.Array) -> pa.Array:
        """Return the tags of each text's leftmost-longest, non-overlapping matches in order."""
        rows, starts, ends, terms = self._occurrences(texts)
        selected = _select_leftmost_longest(starts, ends)
        return self._tag_lists(rows[selected], terms[selected], len(texts))

    def located(self, texts: pa.Array) -> pa.Array:
        """Return ``start, end, tag`` for each text's matches, with 0-based code point offsets."""
        rows, starts, ends, terms = self._occurrences(texts)
        order = np.argsort(starts, kind="stable")
        tags = self._tag_lists(rows[order], terms[order], len(texts))
        match_ids = np.repeat(
            order, self._tags.value_lengths().to_numpy()[terms[order]]
        )
        strides = pc.utf8_length(texts).fill_null(0).to_numpy() + 1
        text_starts = (np.cumsum(strides) - strides)[rows[match_ids]]
        bounds = [
            (offsets[match_ids] - text_starts).astype(np.int32)
            for offsets in (starts, ends)
        ]
        matches = pa.StructArray.from_arrays(
            [*bounds, tags.flatten()], ["start", "end", "tag"]
        )
        return pa.ListArray.from_arrays(tags.offsets, matches)

    def _occurrences(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the row index, start, end and term ID of every match of a non-empty term."""
        code_points, text_ends = concat_code_points(texts)
        starts = np.flatnonzero(self._is_initial.take(code_points, mode="clip"))
        nodes, depth = np.zeros_like(starts), 0
        matches = [np.empty((3, 0), np.int64)]
        while len(starts):
            edges = nodes << CODE_POINT_BITS | code_points[depth:].take(starts)
            nodes = self._edges.get_indexer(edges) + 1
            depth = depth + 1
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            terms = self._term_at[nodes]
            matched = np.flatnonzero(terms >= 0)
            matches.append(
                np.stack([starts[matched], starts[matched] + depth, terms[matched]])
            )
        starts, ends, terms = np.concatenate(matches, axis=1)
        return np.searchsorted(text_ends, starts), starts, ends, terms

    def _tag_lists(
        self, rows: np.ndarray, terms: np.ndarray, row_count: int
    ) -> pa.Array:
        """Concatenate the tags of ``terms`` into one list per row. Input must be sorted by row."""
        tags = self._tags.take(terms)
        offsets = tags.offsets.take(np.searchsorted(rows, np.arange(row_count + 1)))
        return pa.ListArray.from_arrays(offsets, tags.flatten())


def _select_leftmost_longest(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Greedily select leftmost-longest, non-overlapping spans and return their indices."""
    order = np.lexsort((-ends, starts))
    successor = np.searchsorted(starts[order], ends[order]).tolist()
    selected, current = [], 0
    while current < len(successor):
        selected.append(current)
        current = successor[current]
    return order[selected]
