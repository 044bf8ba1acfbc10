"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from review_aspects.functions.bands import DEFAULT_BANDS, Bands
from review_aspects.operators.lexicon import Lexicon
from review_aspects.session import overridden
from review_aspects.sources.stored_table import StoredTable

STATE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``folder``.

    When started on an existing directory, the job resumes from its checkpoint and Spark retries the
    interrupted micro-batch. Each table either skips that batch or is overwritten with the same
    data, which provides exactly-once semantics.
    """

    spark: SparkSession
    folder: str
    lexicon: Lexicon
    bands: Bands = DEFAULT_BANDS

    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output to the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the latest committed result. Safe to call while the job is running."""

    def settings(self) -> dict[str, str]:
        """Return Spark config overrides that apply only to this job's query."""
        return {}

    def start(self, feed: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query with an optional trigger, e.g. ``processingTime="1 hour"``."""
        writer = (
            self.transform(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
        )
        # A query copies the session config at startup, so a temporary override is enough.
        with overridden(feed.sparkSession, self.settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(feed, availableNow=True).awaitTermination()

    def table(self, name: str, keys: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", keys)
