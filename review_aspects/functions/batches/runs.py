"""Serialise the context window of each Han character for a shuffle, and count the n-grams.

A window is a row of 16-bit code points: the character preceding an offset, then the characters
starting at that offset. Non-Han characters are zeroed, as is the rest of the window once the
sequence of Han characters ends.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from review_aspects.functions.batches.characters import concat_code_points

UNIGRAM_LENGTHS = range(1, 2)
_FIRST_HAN, _LAST_HAN = 0x4E00, 0x9FFF
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack_windows(
    texts: pa.Array, lengths: range, num_shards: int, anchored: bool
) -> pa.RecordBatch:
    """Pack the distinct ``windows`` for the given n-gram lengths and their ``counts`` by ``shard``.

    Windows are hash-partitioned by their n-gram of the ``shortest`` length. If ``anchored``, each
    text is a single window; otherwise a window is extracted at every offset.
    """
    if lengths == UNIGRAM_LENGTHS:
        windows, counts = _count_unigrams(texts)
    else:
        windows, counts = _count_distinct_rows(
            _extract_windows(texts, lengths, anchored)
        )
    hashes = np.zeros(len(windows), np.uint64)
    for offset in range(1, lengths.start + 1):
        hashes = (hashes + windows[:, offset]) * _HASH_MULTIPLIER
    shard_ids = ((hashes >> np.uint64(32)) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    sizes = np.bincount(shard_ids)
    used_shards = np.flatnonzero(sizes)
    ends = np.cumsum(sizes[used_shards])

    def pack_by_shard(rows: np.ndarray) -> pa.Array:
        parts = np.split(rows.take(order, axis=0), ends)[:-1]
        return pa.array([part.tobytes() for part in parts], pa.binary())

    keys = {"shortest": np.full(len(used_shards), lengths.start), "shard": used_shards}
    return pa.record_batch(
        {**keys, "windows": pack_by_shard(windows), "counts": pack_by_shard(counts)}
    )


def count_windows(
    shard: pa.Table,
    lengths: range,
    min_count: float,
    max_dependence: float,
    prune_length: int,
) -> pa.Table:
    """Return ``word, count, opens, closes`` for a shard's n-grams with count >= ``min_count``.

    ``opens`` marks a left word boundary: every preceding character accounts for less than
    ``max_dependence`` of the n-gram's occurrences. ``closes`` applies the same test to following
    characters. At ``prune_length``, only n-grams with a left boundary are extended.
    """
    windows = _unpack_buffers(shard["windows"], "<u2").reshape(-1, lengths.stop + 1)
    weights = _unpack_buffers(shard["counts"], "<u4").astype(float)

    def extend(
        rows: np.ndarray, ngram_ids: np.ndarray, offset: int
    ) -> tuple[np.ndarray, ...]:
        """Return IDs and counts of one-character extensions, and the top count per input n-gram."""
        ids, uniques = pd.factorize(ngram_ids << 16 | windows[:, offset].take(rows))
        counts = np.bincount(ids, weights[rows]) * (uniques & 0xFFFF > 0)
        max_counts = np.zeros(ngram_ids.max(initial=-1) + 1)
        np.maximum.at(max_counts, uniques >> 16, counts)
        return ids, counts, max_counts

    rows, ngram_ids = np.arange(len(windows)), np.zeros(len(windows), np.int64)
    for offset in range(1, lengths.start + 1):
        ngram_ids, counts, _ = extend(rows, ngram_ids, offset)
    batches = []
    for length in lengths:
        is_frequent = (counts >= min_count) & (counts > 0)
        mask = is_frequent[ngram_ids]
        rows, ngram_ids, counts = (
            rows[mask],
            (np.cumsum(is_frequent) - 1)[ngram_ids[mask]],
            counts[is_frequent],
        )
        row_by_id = np.empty(len(counts), np.int64)
        row_by_id[ngram_ids] = rows
        has_left_boundary = extend(rows, ngram_ids, 0)[2] < counts * max_dependence
        extended_ids, extended_counts, max_right_counts = extend(
            rows, ngram_ids, length + 1
        )
        columns = {
            "word": _decode_code_points(windows[row_by_id, 1 : length + 1]),
            "count": counts.astype(np.int64),
            "opens": has_left_boundary,
            "closes": max_right_counts < counts * max_dependence,
        }
        batches.append(pa.record_batch(columns))
        if length == prune_length:
            extended_counts[extended_ids[~has_left_boundary[ngram_ids]]] = 0
        ngram_ids, counts = extended_ids, extended_counts
        if not len(rows):
            break
    return pa.Table.from_batches(batches).combine_chunks()


def _mask_non_han(code_points: np.ndarray) -> np.ndarray:
    return (
        code_points * ((code_points >= _FIRST_HAN) & (code_points <= _LAST_HAN))
    ).astype("<u2")


def _count_unigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count unigrams without context, since a single character is never treated as a word."""
    counts = np.bincount(_mask_non_han(concat_code_points(texts)[0])).astype("<u4")
    present = np.flatnonzero(counts[1:]) + 1
    return np.outer(present, [0, 1, 0]).astype("<u2"), counts[present]


def _extract_windows(texts: pa.Array, lengths: range, anchored: bool) -> np.ndarray:
    code_points, text_ends = concat_code_points(texts)
    han = _mask_non_han(code_points)
    width = lengths.stop + 1
    gaps = np.flatnonzero(han == 0)
    distance_to_gap = np.repeat(gaps, np.diff(gaps, prepend=-1)) - np.arange(len(han))
    if anchored:
        starts = np.concatenate([[-1], text_ends])[:-1] + 2
    else:
        starts = np.flatnonzero(distance_to_gap >= lengths.start)
    windows = sliding_window_view(np.pad(han, (1, width)), width)[starts]
    windows *= np.arange(width) <= distance_to_gap[starts, None]
    return windows


def _count_distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    packed = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    ids = packed.dictionary_encode().indices.to_numpy()
    counts = np.bincount(ids).astype("<u4")
    row_by_id = np.empty(len(counts), np.int64)
    row_by_id[ids] = np.arange(len(rows))
    return rows.take(row_by_id, axis=0), counts


def _unpack_buffers(buffers: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _decode_code_points(rows: np.ndarray) -> pa.Array:
    code_points = np.ascontiguousarray(rows, "<u4")
    return pa.array(code_points.view(f"<U{rows.shape[1]}")[:, 0], pa.string())
