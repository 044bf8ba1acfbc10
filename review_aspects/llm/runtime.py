"""Runtime helpers for broadcasting models to tasks and materializing intermediate tables."""

import pickle
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from review_aspects.session import checkpoint, overridden
from review_aspects.sources.filesystem import escape_glob, scratch_folder

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# By default an Arrow batch of documents can reach 64 MB, with several copies held off-heap.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2800k"}


class CachedBroadcast:
    """A bounded-size broadcast that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]


class Workspace:
    """Truncates lineage with Parquet tables in a shared folder, to limit the cost of executor loss."""

    def __init__(self, folder: str):
        self._folder = folder

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows once. The result is readable until the workspace closes."""
        return written(rows, f"{self._folder}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace in a new folder under ``spark.checkpoint.dir`` and delete it on exit."""
    with scratch_folder(spark, purpose) as folder:
        yield Workspace(folder)


def written(rows: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """Write a new Parquet table, clean up its upstream shuffle files, and read it back."""
    spark = rows.sparkSession
    with overridden(spark, _FREE_SHUFFLE_FILES | _SMALL_BATCHES):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Take a reliable checkpoint, using small Arrow batches for Python text processing."""
    with overridden(rows.sparkSession, _SMALL_BATCHES):
        return checkpoint(rows)


def checkpoint_after_shuffle(rows: DataFrame) -> DataFrame:
    """Run ``checkpoint_rows`` and clean up shuffle files, preserving partitions and their order."""
    with overridden(rows.sparkSession, _FREE_SHUFFLE_FILES):
        # A DataFrame captures the cleanup setting at creation, so create a new one.
        return checkpoint_rows(rows.select("*"))


def sample_by_hash(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of a materialized DataFrame by the hash of ``keys``.

    Tasks pre-filter the input to about twice that many rows before the global sort and limit.
    """
    key_hash = xxhash64(*keys)
    candidates_df = rows.filter(
        pmod(key_hash, lit(max(rows.count(), 1))) < 2 * max_rows
    )
    return candidates_df.orderBy(key_hash).limit(max_rows)


def with_group_aggregate(rows: DataFrame, key: str, aggregate: Column) -> DataFrame:
    """Add an aggregate over all rows with the same integer key, tolerating key skew.

    Spark splits a skewed key only if both sides of a join come directly from a shuffle. The join
    key is therefore the bitwise NOT of the grouping key, which forces that shuffle.
    """
    aggregated_df = rows.groupBy(col(key).alias("group")).agg(aggregate)
    return rows.join(aggregated_df, bitwise_not(key) == bitwise_not("group")).drop(
        "group"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions.

    Null text becomes an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
