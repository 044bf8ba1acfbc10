"""Streaming jobs that maintain daily and per-film metrics, including late-arriving reviews.

Each micro-batch is pre-aggregated to counts, and only the affected keys are upserted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    date_from_unix_date,
    explode,
    get,
    lit,
    sequence,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from review_aspects.functions.arrays import explode_once, explode_with_null_row
from review_aspects.functions.bands import LOW
from review_aspects.functions.constants import typed_literal
from review_aspects.operators.incremental import make_additive_merge
from review_aspects.operators.reviews import TEN_POINT_SCALE, rated_reviews
from review_aspects.operators.trends import with_review_date
from review_aspects.operators.vectors import count_reviews_per_aspect
from review_aspects.session import checkpoint
from review_aspects.streaming.job import StreamJob

_MICROSECONDS_PER_DAY = 86_400_000_000


class DailyAspects(StreamJob):
    """Count reviews and late arrivals (over 24 hours) by review date, band and leaf aspect."""

    def transform(self, feed: DataFrame) -> DataFrame:
        reviews = with_review_date(rated_reviews(feed, self.bands))
        is_late = (
            unix_micros("received_at") - unix_micros("review_time")
            > _MICROSECONDS_PER_DAY
        )
        return reviews.select("day", "band", "comment", is_late.alias("late"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        mentions = self.lexicon.with_leaves(batch_df).select(
            "day",
            "band",
            explode_once(col("leaves")).alias("aspect_id"),
            lit(1).alias("reviews"),
            col("late").cast("int").alias("late_reviews"),
        )
        keys = ["day", "band", "aspect_id"]
        sum_counts = make_additive_merge(keys, ["reviews", "late_reviews"])
        self.table("days", keys).merge(sum_counts(mentions), batch_id, sum_counts)

    def result(self) -> DataFrame:
        schema = "day date, band string, aspect_id bigint, reviews bigint, late_reviews bigint"
        return self.table("days").read(schema)


class FilmBands(StreamJob):
    """Maintain each film's review count, mean score, score band and most mentioned leaf aspect."""

    _SCHEMA = (
        "film_id bigint, reviews bigint, mean_score double, band string, top_aspect_id bigint, "
        "top_reviews bigint"
    )

    def transform(self, feed: DataFrame) -> DataFrame:
        reviews = rated_reviews(
            feed.dropna(subset="film_id"), max_score=TEN_POINT_SCALE
        )
        return reviews.select("film_id", "score", "comment")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        taxonomy = self.lexicon.taxonomy
        counts = (
            self.lexicon.with_leaves(batch_df)
            .groupBy("film_id")
            .agg(
                count("*").alias("reviews"),
                F.sum("score").alias("points"),
                count_reviews_per_aspect(taxonomy, taxonomy.leaf_ids).alias("vector"),
            )
        )
        sum_counts = make_additive_merge(
            ["film_id"], ["reviews", "points"], vector=len(taxonomy.leaf_ids)
        )
        films_table = self.table("films", ["film_id"])
        films_table.merge(counts, batch_id, lambda df: self._summary(sum_counts(df)))

    def result(self) -> DataFrame:
        return self.table("films").read(self._SCHEMA).drop("points", "vector")

    def _summary(self, counts: DataFrame) -> DataFrame:
        top_reviews = zeroifnull(array_max("vector"))
        leaf_ids = typed_literal(self.lexicon.taxonomy.leaf_ids, "array<bigint>")
        top_aspect_id = get(
            leaf_ids, array_position("vector", top_reviews).cast("int") - 1
        )
        return counts.withColumns(
            {
                "mean_score": col("points") / col("reviews"),
                "band": self.bands.of_mean(col("points"), col("reviews")),
                "top_aspect_id": when(top_reviews > 0, top_aspect_id),
                "top_reviews": top_reviews,
            }
        )


@dataclass
class ComplaintAlerts(StreamJob):
    """Alert on high complaint rates by film, sliding window of days and leaf aspect.

    A complaint is a low-band review that mentions the aspect. An alert requires at least
    ``min_complaints`` complaints, making up at least ``1 / one_in`` of the film's reviews in the
    window. The alert is retracted if later reviews bring the rate below that threshold.
    """

    window_days: int = 7
    min_complaints: int = 3
    one_in: int = 5

    _ALERT = ("film_id", "window_start", "aspect_id")

    def transform(self, feed: DataFrame) -> DataFrame:
        reviews = with_review_date(
            rated_reviews(feed.dropna(subset="film_id"), self.bands)
        )
        complaint = when(col("band") == LOW, col("comment"))
        return reviews.select("film_id", "day", complaint.alias("complaint"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Count complaints by film, day and aspect. Rows with a null aspect_id count all reviews.
        exploded_df = self.lexicon.with_leaves(batch_df, "complaint").select(
            "film_id",
            "day",
            explode_with_null_row(col("leaves")).alias("aspect_id"),
            lit(1).alias("reviews"),
        )
        keys = ["film_id", "day", "aspect_id"]
        table = self.table("days", keys)
        sum_counts = make_additive_merge(keys, ["reviews"])
        updates = checkpoint(sum_counts(exploded_df))
        table.merge(updates, batch_id, sum_counts)

        # Only windows containing an updated day can change, so read just the dates they cover.
        updated_days = updates.filter("aspect_id IS NULL")
        max_offset = self.window_days - 1
        dates = explode(sequence(col("day") - max_offset, col("day") + max_offset))
        counts = checkpoint(
            table.read(matching=updated_days.select("film_id", dates.alias("day")))
        )
        candidates = self._suspects(counts, self._in_windows(updated_days))
        self.table("alerts", self._ALERT).append(candidates, batch_id)

    def result(self) -> DataFrame:
        candidates = self.table("alerts").read(
            "film_id bigint, window_start date, aspect_id bigint, complaints bigint, "
            "total_reviews bigint, raised boolean"
        )
        return candidates.filter("raised").drop("raised")

    def _in_windows(self, daily_counts: DataFrame) -> DataFrame:
        window_starts = sequence(
            unix_date("day") - (self.window_days - 1), unix_date("day")
        )
        windowed_df = daily_counts.withColumn("window_start", explode(window_starts))
        return windowed_df.withColumn(
            "window_start", date_from_unix_date("window_start")
        )

    def _suspects(self, daily_counts: DataFrame, windows: DataFrame) -> DataFrame:
        """Return alert candidates that meet ``min_complaints``, each with a ``raised`` flag.

        Complaint counts never decrease, so a candidate is emitted again whenever its window
        changes. The new row retracts the alert if the complaint rate has fallen below the threshold.
        """
        start = col("window_start")
        complaints = col("complaints")
        candidates = (
            self._in_windows(daily_counts.dropna(subset="aspect_id"))
            .groupBy(*self._ALERT)
            .agg(F.sum("reviews").alias("complaints"))
            .filter(complaints >= self.min_complaints)
            .join(windows, ["film_id", "window_start"], "semi")
            .withColumn("day", explode(sequence(start, start + (self.window_days - 1))))
        )
        daily_totals = daily_counts.filter(col("aspect_id").isNull()).drop("aspect_id")
        return (
            candidates.join(daily_totals, ["film_id", "day"])
            .groupBy(*self._ALERT, complaints)
            .agg(F.sum("reviews").alias("total_reviews"))
            .withColumn("raised", complaints * self.one_in >= col("total_reviews"))
        )
