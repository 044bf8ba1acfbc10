"""Matrix operations for nearest-neighbour search over Arrow batches of unit vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_COSINES_PER_CHUNK = 500_000
_ROUNDING_TOLERANCE = 1e-12
_NEIGHBOUR_TYPE = pa.struct({"neighbour": pa.int64(), "similarity": pa.float64()})


def find_nearest_pivots(vectors: pa.Array, pivots: np.ndarray) -> pa.Array:
    """Return the index of each vector's nearest pivot, which is its cell ID."""
    nearest = [
        cosines.argmax(axis=1) for _, cosines in _iter_cosine_chunks(vectors, pivots)
    ]
    return pa.array(np.concatenate(nearest), pa.int32())


def find_cells_within_radius(
    vectors: pa.Array, cell_ids: pa.Array, radii: pa.Array, pivots: np.ndarray
) -> pa.Array:
    """For each vector, list other cells whose boundary with its own cell is within its radius."""
    sizes, probe_cells = [], []
    for rows, cosines in _iter_cosine_chunks(vectors, pivots):
        own_cell = cell_ids[rows].to_numpy()[:, None]
        margins = np.take_along_axis(cosines, own_cell, axis=1) - cosines
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * pivots[own_cell[:, 0]] @ pivots.T, _ROUNDING_TOLERANCE)
        )
        in_radius = (
            margins / pivot_distances
            <= radii[rows].to_numpy()[:, None] + _ROUNDING_TOLERANCE
        )
        np.put_along_axis(in_radius, own_cell, False, axis=1)
        sizes.append(in_radius.sum(axis=1))
        probe_cells.append(np.nonzero(in_radius)[1])
    return _to_list_array(sizes, pa.array(np.concatenate(probe_cells), pa.int32()))


def find_top_neighbours(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Array:
    """Return up to ``k`` candidates per query, in descending order of similarity.

    Self-matches and similarities at or below the query's ``floor`` are excluded.
    """
    if not len(queries) or not len(candidates):
        return pa.array([[]] * len(queries), pa.list_(_NEIGHBOUR_TYPE))
    candidate_ids = candidates["id"].to_numpy()
    k = min(k, len(candidates))
    sizes, neighbours, similarities = [], [], []
    for rows, cosines in _iter_cosine_chunks(
        queries["unit"], _to_matrix(candidates["unit"])
    ):
        cosines[queries["id"][rows].to_numpy()[:, None] == candidate_ids] = -np.inf
        top = np.argpartition(cosines, -k, axis=1)[:, -k:]
        top = np.take_along_axis(
            top, np.argsort(-np.take_along_axis(cosines, top, axis=1)), axis=1
        )
        similarity = np.take_along_axis(cosines, top, axis=1)
        above_floor = similarity > queries["floor"][rows].to_numpy()[:, None]
        sizes.append(above_floor.sum(axis=1))
        neighbours.append(candidate_ids[top[above_floor]])
        similarities.append(np.minimum(similarity[above_floor], 1.0))
    columns = [np.concatenate(neighbours), np.concatenate(similarities)]
    return _to_list_array(
        sizes, pa.StructArray.from_arrays(columns, fields=list(_NEIGHBOUR_TYPE))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _iter_cosine_chunks(
    vectors: pa.Array | pa.ChunkedArray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices and their cosine similarities to ``targets``, chunked to bound memory."""
    matrix = _to_matrix(vectors)
    chunk_size = max(_MAX_COSINES_PER_CHUNK // len(targets), 1)
    for start in range(0, len(matrix), chunk_size):
        rows = slice(start, start + chunk_size)
        yield rows, matrix[rows] @ targets.T


def _to_list_array(sizes: list[np.ndarray], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], *sizes]).cumsum(), values)
