"""Exact set similarity join using Jaccard distance as a metric.

A region too large for one task is partitioned around sampled pivots: each set is assigned to the
Voronoi cell of its nearest pivot. If two linked sets fall into different cells, the triangle
inequality puts each within twice the distance threshold of the boundary, so sets in that window
are replicated into the lower-indexed cell and flagged in ``guest``. Pairs of replicas are compared
elsewhere, so every pair is examined exactly once. Cells are then partitioned recursively.

Pivots cannot split a dense cluster of near duplicates. There, the sets within half the distance
threshold of the cluster centre form a clique, again by the triangle inequality, and need no
comparison. The remaining pairs are compared in tiles of bounded size.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from review_aspects.functions.arrays import evaluate_once
from review_aspects.llm.expressions import let
from review_aspects.llm.kernels.ragged import from_list_array
from review_aspects.llm.kernels.shingles import label_components, overlaps
from review_aspects.llm.runtime import Workspace
from review_aspects.session import broadcast_if_small

_LEVELS = 63  # a set's ``guest`` bitmask has one bit per level
_MEMBER = ("region", "doc_id", "copies", "shingles", "guest")
_ROUNDING = 1e-9


@dataclass(frozen=True)
class MetricJoin:
    """A similarity join that links sets with a Jaccard similarity of at least ``percent`` / 100.

    A task holds about two blocks, each of ``block_sets`` sets or ``block_shingles`` shingles. These
    limits and the number of ``pivots`` affect only performance, never the links.
    """

    percent: int = 80
    pivots: int = 16
    block_sets: int = 512
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be between 1 and 100")

    def links(self, sets_df: DataFrame, scratch: Workspace) -> DataFrame:
        """Self-join materialised rows of ``doc_id``, ``copies`` and ``shingles`` per ``region``.

        Returns rows of ``node``, ``other`` and ``links``. The edges form the same connected
        components as the full similarity graph, and a node's ``links`` sum to the total ``copies``
        of its neighbours.
        """
        members = sets_df.withColumn("guest", lit(0).cast("bigint")).select(*_MEMBER)
        tile_dfs, clique_dfs = [], []
        for level in range(_LEVELS):
            sizes_df = members.groupBy("region").agg(
                self._blocks(lit(True)).alias("blocks")
            )
            oversized_df = broadcast_if_small(
                scratch.keep(sizes_df.filter(col("blocks") > 1))
            )
            single_block_df = members.join(oversized_df, "region", "left_anti")
            tile_dfs.append(
                _assign_tiles(single_block_df, block=lit(0), partners=array(lit(0)))
            )
            if oversized_df.isEmpty():
                break
            located = scratch.keep(
                self._located(members.join(oversized_df, "region"), level)
            )
            splittable_df = _find_splittable_regions(located).filter(
                lit(level < _LEVELS - 1)
            )
            splittable_df = broadcast_if_small(scratch.keep(splittable_df))
            clique_df, tiles_df = self._crowds(
                located.join(splittable_df, "region", "left_anti"), scratch
            )
            clique_dfs.append(clique_df)
            tile_dfs.append(tiles_df)
            if splittable_df.isEmpty():
                break
            members = _in_cells(
                located.join(splittable_df, "region", "left_semi"), level
            )

        percent = self.percent
        grouped_tiles = reduce(DataFrame.unionByName, tile_dfs).groupBy(
            "region", "low", "high"
        )
        tile_links_df = grouped_tiles.applyInArrow(
            lambda tile: _compare_tile(tile, percent),
            "node bigint, other bigint, links bigint",
        )
        return scratch.keep(reduce(DataFrame.unionByName, clique_dfs, tile_links_df))

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by sets matching ``condition``."""
        num_shingles = F.sum(when(condition, size("shingles")).otherwise(0))
        load = greatest(
            count_if(condition) / self.block_sets, num_shingles / self.block_shingles
        )
        return ceil(load).cast("int")

    def _located(self, members: DataFrame, level: int) -> DataFrame:
        """Add each set's nearest cell (``home``), its target ``cells`` and a ``central`` flag."""
        window = 2 * (100 - self.percent) / 100 + _ROUNDING
        sample_hash = xxhash64("doc_id", lit(level))
        samples_df = (
            members.groupBy("region", "blocks", pmod(sample_hash, lit(self.pivots)))
            .agg(min_by("shingles", sample_hash).alias("pivot"))
            .groupBy("region", "blocks")
            .agg(sort_array(collect_list("pivot")).alias("drawn"))
        )

        def is_well_separated(pivot: Column, index: Column) -> Column:
            return forall(
                F.slice("drawn", 1, index),
                lambda other: _jaccard_distance(pivot, other) > window,
            )

        # Salt the join with one copy of the pivots per block of the region to avoid hot keys.
        pivots_df = samples_df.select(
            "region",
            "blocks",
            F.filter("drawn", is_well_separated).alias("pivots"),
            _majority_shingles(col("drawn")).alias("centre"),
        ).select(
            "region",
            "pivots",
            "centre",
            explode(_index_range(col("blocks"))).alias("salt"),
        )

        def distance_to(pivot: Column) -> Column:
            return _jaccard_distance(col("shingles"), pivot)

        distances = col("distances")
        min_distance = array_min("distances")
        nearest_cell = (array_position(distances, min_distance) - 1).cast("int")
        cells = F.filter(
            _index_range(nearest_cell + 1),
            lambda cell: distances[cell] - min_distance <= window,
        )
        is_central = (
            distance_to(col("centre")) <= (100 - self.percent) / 200 - _ROUNDING
        )
        return (
            members.withColumn("salt", pmod(F.hash("doc_id"), col("blocks")))
            .join(pivots_df, ["region", "salt"])
            .select(
                *_MEMBER,
                "centre",
                evaluate_once(transform("pivots", distance_to)).alias("distances"),
            )
            .select(
                *_MEMBER,
                nearest_cell.alias("home"),
                cells.alias("cells"),
                (is_central & (col("guest") == 0)).alias("central"),
            )
        )

    def _crowds(
        self, located: DataFrame, scratch: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the clique links among each region's central sets, and tiles for all other pairs."""
        is_central = col("central")
        region_stats_df = located.groupBy("region").agg(
            self._blocks(~is_central).alias("outer_blocks"),
            self._blocks(is_central).alias("central_blocks"),
            F.min(when(is_central, col("doc_id"))).alias("other"),
            F.sum(when(is_central, col("copies"))).alias("central_copies"),
        )
        members = located.join(
            broadcast_if_small(scratch.keep(region_stats_df)), "region"
        )
        link_count = (col("central_copies") - col("copies")).alias("links")
        clique_df = members.filter(is_central).select(
            col("doc_id").alias("node"), "other", link_count
        )

        num_outer = col("outer_blocks")
        num_central = col("central_blocks")
        doc_hash = F.hash("doc_id")
        block = when(is_central, num_outer + pmod(doc_hash, num_central)).otherwise(
            pmod(doc_hash, num_outer)
        )
        partners = _index_range(
            when(is_central, num_outer).otherwise(num_outer + num_central)
        )
        return clique_df, _assign_tiles(members, block, partners)


def _compare_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Find all links within a tile and aggregate them to one row per linked set."""
    tile = tile.sort_by("doc_id")
    ids, copies, replica_mask, block = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "guest", "block")
    )
    shingles, offsets = from_list_array(tile["shingles"])
    sizes = np.diff(offsets)
    intersections = overlaps(shingles, offsets)
    adjacency = 100 * intersections >= threshold_pct * (
        sizes[:, None] + sizes - intersections
    )
    adjacency &= replica_mask[:, None] & replica_mask == 0
    if tile["low"][0] != tile["high"][0]:
        adjacency &= block[:, None] != block
    np.fill_diagonal(adjacency, False)
    edges = {
        "node": ids,
        "other": ids[label_components(adjacency)],
        "links": adjacency @ copies,
    }
    return pa.table(edges).filter(adjacency.any(axis=1))


def _jaccard_distance(left: Column, right: Column) -> Column:
    total_size = size(left) + size(right)
    return let(
        size(array_intersect(left, right)),
        lambda overlap: 1 - overlap / (total_size - overlap),
    )


def _majority_shingles(sets: Column) -> Column:
    """Return the shingles that occur in more than half of the sets."""
    half = shiftright(size(sets), 1)

    def filter_majority(shingles: Column) -> Column:
        return F.filter(
            shingles, lambda shingle, index: shingle == get(shingles, index + half)
        )

    return array_distinct(let(sort_array(flatten(sets)), filter_majority))


def _index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or null if the range is empty."""
    return when(count > 0, sequence(lit(0), count - 1))


def _find_splittable_regions(located: DataFrame) -> DataFrame:
    """Return the regions where splitting cuts the pair count by at least 10%, replicas included."""
    cells_df = located.select("region", "home", explode("cells").alias("cell"))
    sizes_df = cells_df.groupBy("region", "cell").agg(
        F.count("*").alias("sets"),
        count_if(col("cell") == col("home")).alias("at_home"),
    )
    should_split = F.sum(F.pow("sets", 2)) <= 0.9 * F.pow(F.sum("at_home"), 2)
    return (
        sizes_df.groupBy("region")
        .agg(should_split.alias("pays"))
        .filter("pays")
        .select("region")
    )


def _in_cells(located: DataFrame, level: int) -> DataFrame:
    replica_bit = when(col("cell") == col("home"), 0).otherwise(1 << level)
    updated_cols = {
        "region": xxhash64("region", "cell"),
        "guest": col("guest") + replica_bit,
    }
    return (
        located.withColumn("cell", explode("cells"))
        .withColumns(updated_cols)
        .select(*_MEMBER)
    )


def _assign_tiles(members: DataFrame, block: Column, partners: Column) -> DataFrame:
    """Replicate each set to one tile for each pairing of its block with a partner block."""
    pairs_df = members.select(
        *_MEMBER, block.alias("block"), explode(partners).alias("partner")
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return pairs_df.withColumns(tile_keys).drop("partner")
