"""Ragged arrays: variable-length rows stored as a flat array of values plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from review_aspects.functions.batches.characters import split_batch

CHARACTERS_AT_ONCE = 1_000_000


def split_batches(
    batches: Iterable[pa.RecordBatch], target_chars: int = CHARACTERS_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``target_chars`` characters of ``text`` each."""
    for batch in batches:
        if batch.num_rows:
            for row_slice in split_batch(batch["text"], target_chars):
                yield batch[row_slice]
    # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, which must not contain nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(rows: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary column, which must not contain nulls."""
    rows = rows.cast(pa.binary())
    _, offsets_buffer, data = rows.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int32)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, lengths_to_offsets(np.diff(byte_offsets) // values.itemsize)
