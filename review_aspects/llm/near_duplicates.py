"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Nearly all documents are at distance 1 from one another, and so from any pivot. The initial regions
of the metric join are therefore built in three steps, none of which loses a link:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune sets known to have too many unique shingles to match any other set.
3. Apply prefix filtering. Linked sets share one of their rarest shingles, so the connected
   components of that relation form regions with no links between them.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from review_aspects.llm.components import connected_components
from review_aspects.llm.kernels.ragged import to_list_array, split_batches
from review_aspects.llm.kernels.shingles import build_shingle_sets
from review_aspects.llm.metric_join import MetricJoin
from review_aspects.llm.owned_shingles import count_owned_shingles
from review_aspects.llm.runtime import (
    Workspace,
    select_id_and_text,
    with_group_aggregate,
    workspace,
)
from review_aspects.session import broadcast_if_small, checkpoint


def find_near_duplicate_groups(
    docs_df: DataFrame, width: int = 5, metric_join: MetricJoin = MetricJoin()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Text is lower-cased (A-Z only) and split on ASCII space. A shingle set holds the distinct runs
    of ``width`` words, or the whole text as one shingle if it is shorter. ``component_id`` is the
    smallest id in the connected component, and ``n_links`` counts directly linked rows, including
    exact duplicates.

    A null text or one without words has an empty set and no links. A row with a null id has no
    links and a null component. Repeated rows count as duplicates, and different texts must have
    different ids. Other columns are ignored, and empty input yields empty output.
    """
    texts_df = select_id_and_text(docs_df)
    with workspace(docs_df.sparkSession, "near-duplicates") as scratch:
        fingerprints_df = scratch.keep(_fingerprint_texts(texts_df, width))
        distinct_sets_df = scratch.keep(
            fingerprints_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        texts_df = texts_df.filter("doc_id IS NOT NULL")
        candidates_df = scratch.keep(
            _prune_isolated_sets(distinct_sets_df, texts_df, width, metric_join.percent)
        )
        sets_df = scratch.keep(
            _shingle_texts(
                texts_df.join(broadcast_if_small(candidates_df), "doc_id"), width
            )
        )
        regions_df = _assign_initial_regions(sets_df, metric_join.percent, scratch)
        links_df = metric_join.links(
            sets_df.join(broadcast_if_small(regions_df), "doc_id"), scratch
        )

        degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        components_df = connected_components(
            links_df.select("node", "other"), scratch
        ).join(degrees_df, "node")
        groups_df = distinct_sets_df.join(
            components_df, col("doc_id") == col("node"), "left"
        ).select(
            "digest",
            coalesce("component", "doc_id").alias("component"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
        )
        groups_df = broadcast_if_small(scratch.keep(groups_df.filter("links > 0")))
        keyed_df = fingerprints_df.withColumn(
            "digest", expr("IF(doc_id IS NULL, NULL, digest)")
        )
        return checkpoint(
            keyed_df.join(groups_df, "digest", "left").select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
                coalesce("links", lit(0)).alias("n_links"),
            )
        )


def _fingerprint_texts(texts_df: DataFrame, width: int) -> DataFrame:
    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            digests = [
                hashlib.blake2b(shingles[start:end], digest_size=16).digest()
                for start, end in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": digests,
                }
            )

    return texts_df.mapInArrow(
        fingerprint_partition, "doc_id bigint, n_shingles bigint, digest binary"
    )


def _shingle_texts(texts_df: DataFrame, width: int) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = to_list_array(*build_shingle_sets(batch["text"], width))
            yield batch.select(["doc_id", "copies"]).append_column("shingles", shingles)

    deduped_df = texts_df.dropDuplicates(["doc_id"])
    return deduped_df.mapInArrow(
        shingle_partition, "doc_id bigint, copies bigint, shingles array<bigint>"
    )


def _prune_isolated_sets(
    distinct_sets_df: DataFrame, texts_df: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return ``doc_id`` and ``copies`` for the sets that could reach the similarity threshold.

    A shingle unique to one document lowers that set's similarity to every other set.
    """
    total_shingles = (
        distinct_sets_df.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    )
    unique_counts_df = count_owned_shingles(texts_df, width, total_shingles)
    max_overlap = col("n_shingles") - coalesce("owned", lit(0))
    is_candidate = 100 * max_overlap >= threshold_pct * col("n_shingles")
    return (
        distinct_sets_df.join(unique_counts_df, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id", "copies")
    )


def _assign_initial_regions(
    sets_df: DataFrame, threshold_pct: int, scratch: Workspace
) -> DataFrame:
    """Return ``doc_id`` and ``region`` for the sets that share one of their rarest shingles."""
    postings_df = sets_df.select("doc_id", explode("shingles").alias("shingle"))
    sorted_shingles_df = (
        with_group_aggregate(postings_df, "shingle", count("*").alias("holders"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("by_rarity"))
    )
    # A match lacks at most (100 - threshold_pct)% of the shingles, so it overlaps any longer prefix.
    prefix_length = expr(
        f"int(bigint(size(by_rarity)) * {100 - threshold_pct} DIV 100 + 1)"
    )
    prefixes_df = sorted_shingles_df.select(
        "doc_id", inline(F.slice("by_rarity", 1, prefix_length))
    )
    prefixes_df = scratch.keep(prefixes_df.filter("holders > 1").drop("holders"))
    min_ids_df = with_group_aggregate(
        prefixes_df, "shingle", F.min("doc_id").alias("other")
    )
    edges_df = min_ids_df.select(col("doc_id").alias("node"), "other")
    return connected_components(scratch.keep(edges_df.distinct()), scratch).toDF(
        "doc_id", "region"
    )
