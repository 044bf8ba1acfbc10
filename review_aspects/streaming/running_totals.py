"""Running totals per rating band, maintained by a streaming aggregation."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit, nvl2, when

from review_aspects.functions.bands import DEFAULT_BANDS, Bands
from review_aspects.operators.lexicon import Lexicon, build_edition_matcher
from review_aspects.operators.matching import TermMatcher
from review_aspects.operators.reviews import parse_reviews, rated_reviews
from review_aspects.operators.totals import roll_up, with_all_bands
from review_aspects.streaming.job import STATE_PARTITIONS, StreamJob


class _RunningTotals(StreamJob):
    """Stateful counts per band and leaf aspect, written in full after each micro-batch."""

    output_mode = "complete"

    @property
    @abstractmethod
    def matcher(self) -> TermMatcher:
        """The term matcher used to find aspect mentions."""

    def settings(self) -> dict[str, str]:
        # Each task shuffles only a few dozen partial counts, so more partitions would just add
        # state store files to every micro-batch.
        return {STATE_PARTITIONS: "2"} if self.matcher.is_broadcast else {}

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("totals").replace(batch_df)


class RunningReport(_RunningTotals):
    """Labelled totals per band for a stream of raw lines. Malformed lines are dropped."""

    @property
    def matcher(self) -> TermMatcher:
        return self.lexicon.matcher

    def transform(self, stream_df: DataFrame) -> DataFrame:
        mentions = self.lexicon.mentions(parse_reviews(stream_df, self.bands))
        return mentions.groupBy("band", "aspect_id").agg(count("*").alias("mentions"))

    def result(self) -> DataFrame:
        stored_df = self.table("totals").read(
            "band string, aspect_id bigint, mentions bigint"
        )
        return roll_up(
            with_all_bands(stored_df), self.lexicon.taxonomy, ["band"], ["mentions"]
        )


class LexiconVersion(NamedTuple):
    """A lexicon that applies to reviews received from ``since`` until the next version starts."""

    name: str
    lexicon: Lexicon
    since: datetime | None = None


class LexiconVersionTotals(_RunningTotals):
    """Totals per lexicon version (``edition``), band and leaf aspect for the typed review stream.

    To deploy a new lexicon, stop the job before it takes effect and restart with the new version
    appended. Existing totals stay in state and no reviews are reprocessed. Each review's
    ``received_at`` determines its version, so a micro-batch may span a cutover.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        versions: Sequence[LexiconVersion],
        bands: Bands = DEFAULT_BANDS,
    ):
        start_times = [version.since for version in versions[1:]]
        if None in start_times or start_times != sorted(start_times):
            raise ValueError(
                "each edition after the first needs a start, in ascending order"
            )
        super().__init__(spark, folder, versions[-1].lexicon, bands)
        self.editions = versions

    @cached_property
    def matcher(self) -> TermMatcher:
        return build_edition_matcher(
            {version.name: version.lexicon for version in self.editions}
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        active_version = lit(self.editions[0].name)
        for name, _, since in self.editions[1:]:
            active_version = when(col("received_at") >= lit(since), name).otherwise(
                active_version
            )
        reviews = rated_reviews(stream_df, self.bands).withColumn(
            "edition", active_version
        )
        return (
            self.matcher.explode(reviews, "comment", "entry")
            .filter(col("entry.edition") == col("edition"))
            .groupBy("edition", "band", col("entry.aspect_id").alias("aspect_id"))
            .agg(count("*").alias("mentions"))
        )

    def result(self) -> DataFrame:
        schema = "edition string, band string, aspect_id bigint, mentions bigint"
        all_versions = lit([version.name for version in self.editions])
        # A band's placeholder row has a null edition, so replicate it for every version.
        row_versions = nvl2("edition", array("edition"), all_versions)
        stored_df = with_all_bands(self.table("totals").read(schema))
        taxonomy = self.lexicon.taxonomy
        group_keys = ["edition", "band"]
        exploded_df = stored_df.withColumn("edition", explode(row_versions))
        totals = roll_up(exploded_df, taxonomy, group_keys, ["mentions"])
        return totals.filter(taxonomy.is_leaf()).drop("aspect", "label")
