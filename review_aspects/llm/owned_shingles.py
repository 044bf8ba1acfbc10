"""Counts the shingles that are unique to each document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from review_aspects.llm.kernels.ragged import (
    to_list_array,
    split_batches,
    mark_run_starts,
    from_list_array,
)
from review_aspects.llm.kernels.shingles import find_shingle_owners, build_shingle_sets
from review_aspects.llm.runtime import get_shuffle_partitions

_SHINGLES_PER_SHARD = 1_000_000
_MULTIPLE_OWNERS = np.iinfo(
    np.int64
).min  # Sentinel owner for shingles found in multiple documents
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHARD_BATCH_SCHEMA = "shard int, keys array<bigint>, values array<bigint>"


def count_owned_shingles(
    texts: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return ``doc_id`` and ``owned``, a lower bound on the shingles unique to that document.

    The bound is the exact count over non-negative hashes only, which halves the shuffle. Both
    shuffles carry batched key-value pairs. The shard count scales with ``total_shingles`` to keep
    the shard size bounded.
    """
    num_shards = max(
        total_shingles // (2 * _SHINGLES_PER_SHARD) + 1,
        get_shuffle_partitions(texts.sparkSession),
    )

    def emit_shingle_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_size)
            owners = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            non_negative = shingles >= 0
            # Combine map-side so that each batch emits a shingle once, however frequent it is.
            yield _pack_by_shard(
                *find_shingle_owners(
                    shingles[non_negative], owners[non_negative], _MULTIPLE_OWNERS
                ),
                num_shards,
            )

    def count_by_owner(shard: pa.Table) -> pa.Table:
        owners = find_shingle_owners(*_unpack_pairs(shard), _MULTIPLE_OWNERS)[1]
        doc_ids, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table(_pack_by_shard(doc_ids, counts, num_shards))

    def sum_counts(shard: pa.Table) -> pa.Table:
        owners, counts = _unpack_pairs(shard)
        doc_ids, doc_indices = np.unique(owners, return_inverse=True)
        return pa.table(
            {
                "doc_id": doc_ids,
                "owned": np.bincount(doc_indices, counts).astype(np.int64),
            }
        )

    def group_by_shard(packed_df: DataFrame) -> GroupedData:
        return packed_df.repartitionById(num_shards, "shard").groupBy("shard")

    partial_counts_df = group_by_shard(
        texts.mapInArrow(emit_shingle_owners, _SHARD_BATCH_SCHEMA)
    ).applyInArrow(count_by_owner, _SHARD_BATCH_SCHEMA)
    return group_by_shard(partial_counts_df).applyInArrow(
        sum_counts, "doc_id bigint, owned bigint"
    )


def _pack_by_shard(
    keys: np.ndarray, values: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Hash-partition key-value pairs by key into one row per non-empty shard."""
    shard_ids = (keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(32)) % num_shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    offsets = np.append(np.flatnonzero(mark_run_starts(shard_ids[order])), len(keys))
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]].astype(np.int32),
            "keys": to_list_array(keys[order], offsets),
            "values": to_list_array(values[order], offsets),
        }
    )


def _unpack_pairs(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return from_list_array(packed["keys"])[0], from_list_array(packed["values"])[0]
