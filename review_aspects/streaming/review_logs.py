"""Append-only streaming jobs that write one row per review."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from review_aspects.functions.text import digest
from review_aspects.operators.copies import merge_batch_duplicates
from review_aspects.operators.reviews import (
    parse_reviews,
    rated_reviews,
    rejected_lines,
)
from review_aspects.session import persisted
from review_aspects.streaming.job import STATE_PARTITIONS, StreamJob

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class ScoredLines(StreamJob):
    """Append score vectors for valid lines and route malformed lines to a quarantine table."""

    _COLUMNS = ("film_id", "received_at", "review_id", "score", "band", "scores")

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed.select("film_id", "received_at", "value")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self.lexicon.with_scores(parse_reviews(batch_df, self.bands))
        self.table("scored").append(scored_df.select(*self._COLUMNS), batch_id)
        self.table("quarantine").append(rejected_lines(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table("scored").read(
            "film_id bigint, received_at timestamp, review_id string, score int, band string, "
            "scores array<int>"
        )

    def quarantine(self) -> DataFrame:
        """Return the raw quarantined lines, each with its rejection ``reason``."""
        schema = "film_id bigint, received_at timestamp, value string, reason string"
        return self.table("quarantine").read(schema)


@dataclass
class DistinctVersions(StreamJob):
    """Deduplicate review versions and append each with the leaf aspects it mentions.

    A version is identified by ``review_id``, ``score`` and ``comment``. Duplicates can arrive at
    any time, so a fixed-size key per version is kept in state indefinitely. State is stored on disk
    in RocksDB unless the session configures another provider. ``state_partitions`` defaults to the
    session's shuffle partition count and cannot change after the first run.
    """

    state_partitions: int | None = None

    def settings(self) -> dict[str, str]:
        settings = {} if self.spark.conf.get(_STATE_STORE, None) else dict(_ROCKSDB)
        if self.state_partitions:
            settings[STATE_PARTITIONS] = str(self.state_partitions)
        return settings

    def transform(self, feed: DataFrame) -> DataFrame:
        reviews = rated_reviews(feed, self.bands).select(
            "review_id", "score", "comment", "band"
        )
        # Pre-deduplicate to avoid skew: streaming dropDuplicates has no partial aggregation,
        # so all duplicates of a key would be shuffled to one task.
        hashed_df = merge_batch_duplicates(reviews).withColumn(
            "digest", digest(col("comment"))
        )
        return hashed_df.dropDuplicates(["review_id", "score", "digest"]).drop("digest")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table("versions")
        with persisted(batch_df):
            if table.holds(batch_id):
                # Force evaluation: the state store is only updated when the batch is computed.
                batch_df.count()
                return
            tagged_df = self.lexicon.with_leaves(batch_df).withColumnRenamed(
                "leaves", "aspect_ids"
            )
            table.append(tagged_df, batch_id)

    def result(self) -> DataFrame:
        return self.table("versions").read(
            "review_id bigint, score int, comment string, band string, aspect_ids array<bigint>"
        )
