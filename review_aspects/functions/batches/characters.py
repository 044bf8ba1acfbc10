"""Helpers for processing a batch of texts as a flat array of code points."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODE_POINT_BITS = 21
CHARACTERS_AT_ONCE = 500_000
_END_OF_TEXT = (
    0x110000  # Sentinel just past the Unicode range, so it cannot occur in a text
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)  # Fibonacci hashing multiplier


def concat_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all code points, with a sentinel after each text, and the sentinel offsets."""
    texts = texts.fill_null("")
    padded = pa.concat_arrays([texts, pa.array([""], texts.type)])
    batch = pa.ListArray.from_arrays([0, len(padded)], padded)
    joined = pc.binary_join(batch, pa.scalar(" ", texts.type))[0].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4").copy()
    text_ends = np.cumsum(pc.utf8_length(texts).to_numpy() + 1, dtype=np.int64) - 1
    code_points[text_ends] = _END_OF_TEXT
    return code_points, text_ends


def split_batch(
    texts: pa.Array, chars_per_chunk: int = CHARACTERS_AT_ONCE
) -> list[slice]:
    """Split a batch into row slices by character count, to limit memory use on long texts."""
    chunk_ids = (
        np.cumsum(pc.utf8_length(texts).fill_null(0).to_numpy()) // chars_per_chunk
    )
    split_points = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return [slice(*bounds) for bounds in pairwise([0, *split_points, len(texts)])]


def deduplicate_pairs(
    rows: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, item ID) pairs in ascending order."""
    pairs = np.sort(rows << 32 | item_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def hash_features(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash character unigrams and bigrams, returning the distinct (row index, bucket) pairs."""
    code_points, text_ends = concat_code_points(texts)
    row_at = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=-1))
    unigram_starts = np.flatnonzero(code_points != _END_OF_TEXT)
    bigram_starts = unigram_starts[code_points[unigram_starts + 1] != _END_OF_TEXT]
    codes = code_points.astype(np.uint64)
    bigrams = (codes[bigram_starts] + 1) << CODE_POINT_BITS | codes[bigram_starts + 1]
    hashes = np.concatenate([codes[unigram_starts], bigrams]) * _GOLDEN_RATIO >> 32
    return deduplicate_pairs(
        row_at[np.concatenate([unigram_starts, bigram_starts])],
        hashes.astype(int) % num_buckets,
    )
