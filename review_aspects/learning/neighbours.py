"""Approximate nearest-neighbour search by cosine similarity, without an all-pairs comparison.

A bounded set of pivots partitions the vectors into Voronoi cells. Each query searches its own cell
first, then uses the similarities found there to decide which other cells to probe.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from review_aspects.functions.batches import cells
from review_aspects.functions.geometry import divide_elements, norm
from review_aspects.operators.ranking import top_n_per_group
from review_aspects.session import checkpoint

MAX_CELLS = 4_096
_VISITS_PER_TASK = 50_000
_NEIGHBOURS_TYPE = "array<struct<neighbour bigint, similarity double>>"


def find_nearest_neighbours(
    items: DataFrame,
    k: int,
    queries: DataFrame | None = None,
    tolerance: float = 0.02,
    reach: float = 0.45,
) -> DataFrame:
    """Return ``id, rank, neighbour, similarity`` for each query's ``k`` most similar other items.

    Both inputs must have a unique bigint ``id`` and a non-zero ``vector``; ``queries`` defaults to
    ``items``. Reported cosine similarities are exact.

    A query probes other cells only for neighbours that would improve on its current results by more
    than ``tolerance``. These lie in a ball around the query, and every cell whose boundary is
    within ``reach`` times the ball's radius is probed. Little of the ball's volume lies beyond more
    distant boundaries, so in practice the default keeps over 99% of results within the tolerance.
    ``reach=1`` guarantees this for all results, and adding ``tolerance=0`` makes the search exact.
    """
    items = checkpoint(_normalise_vectors(items))
    queries = items if queries is None else _normalise_vectors(queries)
    pivots = _sample_pivots(items)
    if pivots is None:
        return items.selectExpr(
            "id", "0 AS rank", "id AS neighbour", "0D AS similarity"
        )

    @arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return cells.find_nearest_pivots(vectors, pivots)

    @arrow_udf("array<int>")
    def find_probe_cells(
        vectors: pa.Array, cell_ids: pa.Array, radii: pa.Array
    ) -> pa.Array:
        return cells.find_cells_within_radius(vectors, cell_ids, radii, pivots)

    # Identical vectors are interchangeable as neighbours. Keeping only as many as one query can use
    # is lossless and prevents duplicates from skewing cell sizes.
    candidates = top_n_per_group(items, ["unit"], ["id"], k + 1).drop("rank")
    candidates = checkpoint(candidates.withColumn("cell", assign_cell("unit")))
    first_pass = queries.withColumns(
        {"cell": assign_cell("unit"), "floor": lit(-math.inf)}
    )
    first_pass = checkpoint(
        _search_cells(candidates, first_pass, k, ["id", "unit", "cell"])
    )

    kth_similarity = coalesce(get("found", k - 1)["similarity"], lit(-math.inf))
    radius = reach * sqrt(2 * (1 - tolerance - col("floor")))
    probes = (
        first_pass.select("id", "unit", "cell", kth_similarity.alias("floor"))
        .filter(col("floor") < 1 - tolerance)
        .withColumn("cell", explode(find_probe_cells("unit", "cell", radius)))
    )
    matches = first_pass.select("id", "found").unionByName(
        _search_cells(candidates, probes, k, ["id"])
    )
    order = [desc("similarity"), "neighbour"]
    top_k = top_n_per_group(matches.select("id", inline("found")), ["id"], order, k)
    return top_k.select("id", "rank", "neighbour", "similarity")


def _normalise_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        "id", divide_elements(col("vector"), norm(col("vector"))).alias("unit")
    )


def _sample_pivots(items: DataFrame) -> np.ndarray | None:
    """Sample pivot vectors by ID hash, so dense regions get more and smaller cells."""
    num_pivots = min(math.ceil(math.sqrt(items.count()) / 2), MAX_CELLS)
    sample = items.orderBy(xxhash64("id")).select("unit").take(num_pivots)
    return np.unique([row.unit for row in sample], axis=0) if sample else None


def _search_cells(
    candidates: DataFrame, probes: DataFrame, k: int, keep_cols: list[str]
) -> DataFrame:
    """Return each probe's ``keep_cols`` and, as ``found``, its top ``k`` matches above ``floor``.

    Hot cells are salted by ``lane``: probes are split across the salts and candidates are
    replicated to each. Salt counts have one row per cell, so at most ``MAX_CELLS`` are broadcast.
    """
    salt_counts = probes.groupBy("cell").agg(
        ceil(count("*") / _VISITS_PER_TASK).alias("lanes")
    )

    def group_by_salted_cell(df: DataFrame, salt: Column) -> GroupedData:
        with_counts = df.join(broadcast(salt_counts), "cell", "left").fillna(1, "lanes")
        salted = with_counts.withColumn("lane", salt).drop("lanes")
        # Re-alias the columns to avoid ambiguity, since both sides of the cogroup share lineage.
        return salted.toDF(*salted.columns).groupBy("cell", "lane")

    def search_group(queries: pa.Table, items: pa.Table) -> pa.Table:
        return queries.select(keep_cols).append_column(
            "found", cells.find_top_neighbours(queries, items, k)
        )

    probe_salt = pmod(xxhash64("id"), col("lanes"))
    all_salts = expr("explode(sequence(0L, lanes - 1))")
    schema = f"{probes.select(*keep_cols).schema.toDDL()}, found {_NEIGHBOURS_TYPE}"
    cogrouped = group_by_salted_cell(probes, probe_salt).cogroup(
        group_by_salted_cell(candidates, all_salts)
    )
    return cogrouped.applyInArrow(search_group, schema)
