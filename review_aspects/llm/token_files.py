"""Compact binary files of token ids, sorted by ``doc_id``.

Token ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one
byte, and the ranks are encoded with Stream VByte. Parquet is only a container for the byte streams,
used so that Spark's commit protocol makes writes safe under task retries on any file system. Each
output directory contains three tables:

``ranks``
    ``rank`` and ``token_id``, ranked by descending frequency with ties broken by the smaller id.
``blocks``
    One file per shard. Each row holds consecutive documents: ``shard``, the ``offset`` of its first
    token in that shard, ``doc_ids``, their ``lengths``, and the ``control`` and ``data`` bytes.
``shards``
    ``shard`` and ``start``, the number of tokens in all preceding shards. Written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number

from review_aspects.llm.kernels import vbyte
from review_aspects.llm.kernels.ragged import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
)
from review_aspects.llm.runtime import (
    CachedBroadcast,
    checkpoint_after_shuffle,
    select_id_and_text,
    written,
)
from review_aspects.llm.tokenization import encode_texts, count_tokens
from review_aspects.session import broadcast_if_small
from review_aspects.sources.filesystem import escape_glob

# Parquet readers fetch thousands of rows at once, so blocks have to be small.
_IDS_PER_BLOCK = 8192
_RANKS_SCHEMA = "rank int, token_id bigint"
_SHARDS_SCHEMA = "shard int, start bigint"
_BLOCKS_SCHEMA = (
    "shard int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "control binary, data binary"
)


def write_token_files(docs: DataFrame, tokenizer: CachedBroadcast, path: str) -> None:
    """Tokenize ``doc_id`` and ``text`` rows into a directory with no existing token files.

    Null or empty text is stored as just the end token. Duplicate rows are preserved, null ids sort
    first, and rows with the same id are ordered by text. Empty input produces empty tables.
    """
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    id_dtype = tokenizer.value.narrow_id_type()
    # Ranking needs a full pass to count tokens, and checkpointing is cheaper than tokenizing twice.
    tokenized = checkpoint_after_shuffle(encode_texts(sorted_docs, tokenizer, id_dtype))

    frequency_window = Window.orderBy(
        desc("uses"), "token_id"
    )  # bounded by the vocabulary size
    ranks = count_tokens(tokenized, id_dtype).select(
        (row_number().over(frequency_window) - 1).alias("rank"), "token_id"
    )
    rank_to_id = _collect_ids_by_rank(written(ranks, f"{path}/ranks"))
    id_to_rank = np.zeros(int(rank_to_id.max(initial=0)) + 1, "<u4")
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for batch in batches:
            ids, offsets = from_binary_array(batch["ids"], id_dtype)
            yield _blocks(
                shard, shard_offset, batch["doc_id"], id_to_rank.take(ids), offsets
            )
            shard_offset += len(ids)

    blocks = written(
        tokenized.mapInArrow(encode_partition, _BLOCKS_SCHEMA),
        f"{path}/blocks",
        "uncompressed",
    )
    lengths_by_shard = blocks.select(
        "shard", explode("lengths").alias("length")
    ).groupBy("shard")
    start = F.sum("ids").over(Window.orderBy("shard")) - col("ids")  # one row per file
    shards = lengths_by_shard.agg(F.sum("length").alias("ids")).select(
        "shard", start.alias("start")
    )
    written(shards, f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""

    def read_table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{escape_glob(path)}/{name}")

    rank_to_id = _collect_ids_by_rank(read_table("ranks", _RANKS_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                yield _decode_blocks(batch[start : start + 128], rank_to_id)

    blocks = read_table("blocks", _BLOCKS_SCHEMA).join(
        broadcast_if_small(read_table("shards", _SHARDS_SCHEMA)), "shard"
    )
    return blocks.withColumn("start", col("start") + col("offset")).mapInArrow(
        decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _collect_ids_by_rank(ranks: DataFrame) -> np.ndarray:
    return ranks.toArrow().sort_by("rank")["token_id"].to_numpy().astype("<u4")


def _blocks(
    shard: int,
    shard_offset: int,
    doc_ids: pa.Array,
    ranks: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    """Group consecutive documents into blocks and encode each block."""
    block_starts = np.unique(offsets[:-1] // _IDS_PER_BLOCK, return_index=True)[1]
    bounds = np.append(block_starts, len(doc_ids))
    control, data = zip(
        *map(vbyte.encode, np.split(ranks, offsets[block_starts[1:]])), strict=True
    )
    return pa.record_batch(
        {
            "shard": np.full(len(block_starts), shard, np.int32),
            "offset": shard_offset + offsets[block_starts],
            "doc_ids": to_list_array(doc_ids, bounds),
            "lengths": to_list_array(np.diff(offsets), bounds),
            "control": pa.array(control, pa.binary()),
            "data": pa.array(data, pa.binary()),
        }
    )


def _decode_blocks(blocks: pa.RecordBatch, rank_to_id: np.ndarray) -> pa.RecordBatch:
    ranks, starts = [], []
    for block in blocks.select(["start", "lengths", "control", "data"]).to_pylist():
        offsets = lengths_to_offsets(block["lengths"])
        ranks.append(vbyte.decode(block["control"], block["data"], offsets[-1]))
        starts.append(block["start"] + offsets[:-1])
    lengths = blocks["lengths"].flatten().to_numpy()
    return pa.record_batch(
        {
            "doc_id": blocks["doc_ids"].flatten(),
            "start": np.concatenate(starts),
            "n_tokens": lengths,
            "ids": to_binary_array(
                rank_to_id.take(np.concatenate(ranks)), lengths_to_offsets(lengths)
            ),
        }
    )
