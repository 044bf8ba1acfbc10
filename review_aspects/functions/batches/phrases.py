"""Count character n-grams in a batch of texts without allocating a string per occurrence."""

from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from review_aspects.functions.batches.characters import (
    CODE_POINT_BITS,
    concat_code_points,
    deduplicate_pairs,
)


def count_ngrams(
    texts: pa.Array,
    labels: pa.Array,
    label_values: list,
    lengths: Collection[int],
    alphabet: range,
) -> Iterator[pa.RecordBatch]:
    """Yield overall and per-label document frequencies as ``phrase, texts, by_label``.

    Only n-grams over ``alphabet`` with one of the given ``lengths`` are counted.
    """
    num_labels = len(label_values)
    for phrases, rows, ngram_ids in _iter_ngrams(texts, lengths, alphabet):
        row_labels = labels.take(rows)
        label_ids = pc.index_in(
            row_labels.flatten(), pa.array(label_values, row_labels.type.value_type)
        )
        bins = (
            ngram_ids[pc.list_parent_indices(row_labels).to_numpy()] * num_labels
            + label_ids.to_numpy()
        )
        counts = np.bincount(bins, minlength=len(phrases) * num_labels)
        by_label = pa.ListArray.from_arrays(
            np.arange(len(phrases) + 1) * num_labels, counts
        )
        columns = {
            "phrase": phrases,
            "texts": np.bincount(ngram_ids),
            "by_label": by_label,
        }
        yield pa.record_batch(columns)


def _iter_ngrams(
    texts: pa.Array, lengths: Collection[int], alphabet: range
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each length, yield the distinct n-grams and distinct (row index, n-gram ID) pairs."""
    if 0 in lengths and len(texts):
        yield pa.array([""], texts.type), np.arange(len(texts)), np.zeros(
            len(texts), np.int64
        )
    code_points, text_ends = concat_code_points(texts)
    row_at = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=-1))
    in_alphabet = (code_points >= alphabet.start) & (code_points < alphabet.stop)
    starts = np.flatnonzero(in_alphabet)
    ngram_ids = np.zeros_like(starts)
    for length in range(1, max(lengths) + 1):
        can_extend = in_alphabet[starts + length - 1]
        starts = starts[can_extend]
        ngram_ids = ngram_ids[can_extend]
        # Key each n-gram by its prefix's ID and its last character.
        ngram_ids, uniques = pd.factorize(
            ngram_ids << CODE_POINT_BITS | code_points[starts + length - 1]
        )
        if length in lengths and len(uniques):
            start_by_id = np.empty(len(uniques), np.int64)
            start_by_id[ngram_ids] = starts
            ngrams = code_points[start_by_id[:, None] + np.arange(length)].view(
                f"<U{length}"
            )
            yield pa.array(ngrams[:, 0]).cast(texts.type), *deduplicate_pairs(
                row_at[starts], ngram_ids
            )
