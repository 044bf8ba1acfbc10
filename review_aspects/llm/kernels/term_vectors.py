"""Sparse TF-IDF vectors for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from review_aspects.llm.kernels.ragged import offsets_to_row_indices
from review_aspects.llm.kernels.words import WordBatch


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout, with vocabulary indices in ascending order within each row."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def count_terms(words: WordBatch, vocabulary: pa.Array) -> SparseVectors:
    """Return case-insensitive term counts for each text. ``vocabulary`` must be lower-case."""
    vocab_indices = pc.index_in(pc.utf8_lower(words.distinct), value_set=vocabulary)
    term_ids = vocab_indices.fill_null(-1).to_numpy()[words.ids]
    row_term_keys = (offsets_to_row_indices(words.offsets) << 32 | term_ids)[
        term_ids >= 0
    ]
    row_term_keys, counts = np.unique(row_term_keys, return_counts=True)
    offsets = np.searchsorted(row_term_keys >> 32, np.arange(len(words.offsets)))
    return SparseVectors(row_term_keys & 0xFFFFFFFF, counts, offsets)


def compute_normalised_tfidf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    weights = (1 + np.log(counts.values)) * idf[counts.terms]
    rows = offsets_to_row_indices(counts.offsets)
    return counts._replace(
        values=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )
