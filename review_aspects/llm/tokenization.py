"""Document tokenization.

The ``ids`` column is binary and holds little-endian unsigned 32-bit integers, so a training loop
can read it with ``numpy.frombuffer(ids, "<u4")``.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_aspects.llm.kernels.bpe import ChunkEncoder
from review_aspects.llm.kernels.ragged import (
    to_binary_array,
    split_batches,
    from_binary_array,
)
from review_aspects.llm.runtime import CachedBroadcast, select_id_and_text

BYTES_PER_ID = 4
CHARACTERS_PER_LOOKUP = (
    3_000_000  # batch size; each distinct word is looked up once per batch
)


def load_tokenizer(
    spark: SparkSession, path: str | None = None, end_id: int = 2
) -> CachedBroadcast:
    """Load and broadcast a ``tokenizers`` file, which only needs to exist on the driver.

    Defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. ``end_id`` is appended to
    every document.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return CachedBroadcast(
        spark, ChunkEncoder(tokenizer_path.read_text(encoding="utf-8"), end_id)
    )


def tokenize(docs: DataFrame, tokenizer: CachedBroadcast) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row. Null or empty text yields only the end token."""
    return encode_texts(select_id_and_text(docs), tokenizer, "<u4")


def encode_texts(
    texts: DataFrame, tokenizer: CachedBroadcast, id_dtype: str
) -> DataFrame:
    """Tokenize ``select_id_and_text`` rows into ``ids`` of a NumPy dtype, preserving row order."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, CHARACTERS_PER_LOOKUP):
            values, offsets = tokenizer.value.encode(batch["text"])
            ids = to_binary_array(values.astype(id_dtype, copy=False), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return texts.mapInArrow(encode_partition, "doc_id bigint, ids binary")


def count_tokens(tokenized: DataFrame, id_dtype: str) -> DataFrame:
    """Count tokens in ``ids`` as ``token_id`` and ``uses``, at most one row per vocabulary id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            new_counts = np.bincount(
                from_binary_array(batch["ids"], id_dtype)[0], minlength=len(counts)
            )
            new_counts[: len(counts)] += counts
            counts = new_counts
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "uses": counts[seen_ids]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "token_id bigint, uses bigint"
    )
    return partial_counts.groupBy("token_id").agg(F.sum("uses").alias("uses"))
