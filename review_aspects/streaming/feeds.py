"""Streaming sources for review feeds, and replay of stored feeds for backfills."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    percentile_approx,
    unix_seconds,
)
from pyspark.sql.types import StructType

from review_aspects.sources.filesystem import FileSystem, scratch_folder

_ROW_GROUP_BYTES = 2 * 1024 * 1024


def stream_table(
    spark: SparkSession, folder: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` with a fixed schema.

    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(folder)


def stream_review_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream text files recursively from ``folder``, with one ``value`` row per line."""
    reader = spark.readStream.schema("value string").options(
        recursiveFileLookup=True, **options
    )
    return reader.text(folder).select(make_valid_utf8("value").alias("value"))


class Replay:
    """Replay a stored table through ``stream``, one delivery at a time."""

    def __init__(self, feed: DataFrame, folder: str, cutoffs: Sequence[datetime]):
        self._feed = feed
        self._cutoffs = cutoffs
        self._staging = f"{folder}/staging"
        self._landing = f"{folder}/landing"
        self._files = FileSystem(feed.sparkSession, folder)
        self._files.make_folder(self._landing)
        self.stream = stream_table(feed.sparkSession, self._landing, feed.schema)

    def deliveries(self) -> Iterator[datetime | None]:
        """Publish one delivery per iteration and yield its start cutoff (``None`` for the first).

        All deliveries are staged in one distributed write. Publishing a delivery only moves its
        partition into the landing directory.
        """
        flags = [
            (col("received_at") >= lit(cutoff)).cast("int") for cutoff in self._cutoffs
        ]
        deliveries_df = self._feed.withColumn("delivery", sum(flags, lit(0)))
        # A delivery may be written by only a few tasks. Small row groups let all cores read it.
        writer = deliveries_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("delivery").parquet(self._staging)
        for index, start_cutoff in enumerate([None, *self._cutoffs]):
            if self._files.exists(staged_path := f"{self._staging}/delivery={index}"):
                self._files.rename(staged_path, f"{self._landing}/delivery-{index}")
            yield start_cutoff


@contextmanager
def replayed(
    feed: DataFrame, cutoffs: Sequence[datetime] | None = None
) -> Iterator[Replay]:
    """Replay a stored feed in ``received_at`` order from a temporary copy, deleted on exit.

    ``cutoffs`` must be ascending, and each starts a new delivery. By default, the feed is split
    into three deliveries of roughly equal size.
    """
    with scratch_folder(feed.sparkSession, "replay") as folder:
        yield Replay(
            feed,
            folder,
            _compute_quantile_cutoffs(feed, 3) if cutoffs is None else cutoffs,
        )


def _compute_quantile_cutoffs(feed: DataFrame, num_splits: int) -> list[datetime]:
    probabilities = [i / num_splits for i in range(1, num_splits)]
    quantiles = percentile_approx(
        unix_seconds("received_at"), probabilities, accuracy=100
    )
    return [
        datetime.fromtimestamp(ts, UTC) for ts in feed.agg(quantiles).first()[0] or []
    ]
