"""Backfills that run the streaming jobs over historical feed data.

The history is replayed in several batches. The job stops after each batch and resumes from its
checkpoint for the next, as it does when run by a scheduler.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from review_aspects.plans.deliveries import DEFAULT_CUTOFF
from review_aspects.plans.sql_terms import (
    BAND,
    FILE_ENTRIES,
    LINE_CTES,
    REVIEW_CTES,
    TEN_POINT_REVIEW_CTES,
    utc_date_sql,
)
from review_aspects.session import new_work_folder
from review_aspects.sources.tables import Tables
from review_aspects.streaming.feeds import replayed
from review_aspects.streaming.job import StreamJob
from review_aspects.streaming.monitors import ComplaintAlerts, DailyAspects, FilmBands
from review_aspects.streaming.review_logs import DistinctVersions, ScoredLines
from review_aspects.streaming.running_totals import (
    LexiconVersion,
    LexiconVersionTotals,
    RunningReport,
)

_VERSIONS_PER_STATE_PARTITION = 20_000_000

STREAM_ASPECT_REPORT_SQL = f"{LINE_CTES} SELECT * FROM totals"


def stream_aspect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the labelled band totals from a stream of raw lines."""
    return _backfill(spark, data_dir, "review_lines", RunningReport)


STREAM_SCORED_REVIEWS_SQL = f"""{LINE_CTES}
SELECT film_id, received_at, review_id, score, band, scores
FROM reviews JOIN vectors USING (row_id)"""


def stream_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw lines as they arrive and quarantine malformed ones."""
    return _backfill(spark, data_dir, "review_lines", ScoredLines)


STREAM_DAILY_ASPECTS_SQL = f"""{REVIEW_CTES}
SELECT {utc_date_sql("review_time")} AS day, band, aspect_id, count(*) AS reviews,
       count(*) FILTER (received_at > review_time + INTERVAL 24 HOURS) AS late_reviews
FROM discusses WHERE review_time IS NOT NULL GROUP BY ALL"""


def stream_daily_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily aspect counts by event time, updating past days when late reviews arrive."""
    return _backfill(spark, data_dir, "film_reviews", DailyAspects)


STREAM_DISTINCT_REVIEWS_SQL = f"""{REVIEW_CTES}
SELECT r.review_id, r.score, r.comment, r.band,
       list_sort(list_distinct(list(aspect_id))) AS aspect_ids
FROM reviews r LEFT JOIN discusses USING (row_id) GROUP BY ALL"""


def stream_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered rows and tag each review version exactly once."""
    min_partitions = (
        Tables(spark, data_dir)["film_reviews"].count() // _VERSIONS_PER_STATE_PARTITION
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    return _backfill(
        spark,
        data_dir,
        "film_reviews",
        DistinctVersions,
        state_partitions=num_partitions,
    )


STREAM_FILM_BANDS_SQL = f"""{TEN_POINT_REVIEW_CTES},
means AS (
  SELECT film_id, count(*) AS n, avg(score) AS score
  FROM reviews WHERE film_id IS NOT NULL GROUP BY ALL),
favourites AS (
  SELECT DISTINCT ON (film_id) film_id, aspect_id, count(*) AS top_reviews
  FROM discusses GROUP BY film_id, aspect_id ORDER BY top_reviews DESC, aspect_id)
SELECT film_id, n AS reviews, score AS mean_score, {BAND} AS band, aspect_id AS top_aspect_id,
       coalesce(top_reviews, 0) AS top_reviews
FROM means LEFT JOIN favourites USING (film_id)"""


def stream_film_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each film's mean score, rating band and most mentioned leaf aspect."""
    return _backfill(spark, data_dir, "film_reviews", FilmBands)


STREAM_COMPLAINT_ALERTS_SQL = f"""{REVIEW_CTES},
windows AS (
  SELECT row_id, film_id, {utc_date_sql("review_time")} - unnest(range(7))::INTEGER AS window_start
  FROM reviews WHERE film_id IS NOT NULL AND review_time IS NOT NULL)
SELECT w.film_id, window_start, aspect_id, count(*) AS complaints, total_reviews
FROM (SELECT *, count(*) OVER (PARTITION BY film_id, window_start) AS total_reviews FROM windows) w
JOIN discusses USING (row_id) WHERE score <= 3
GROUP BY ALL HAVING complaints >= 3 AND complaints * 5 >= total_reviews"""


def stream_complaint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on frequent low-scoring reviews per film and leaf aspect in a 7-day sliding window."""
    return _backfill(spark, data_dir, "film_reviews", ComplaintAlerts)


STREAM_DICTIONARY_SWITCH_SQL = f"""{REVIEW_CTES}, {FILE_ENTRIES},
editions AS (SELECT *, 'old' AS edition FROM entries UNION ALL SELECT *, 'new' FROM file_entries),
counted AS (
  SELECT edition, band, aspect_id, term
  FROM reviews JOIN editions ON contains(comment, term)
  WHERE edition = if(received_at < TIMESTAMPTZ '{DEFAULT_CUTOFF}', 'old', 'new'))
SELECT edition, band, aspect_id, count(term) AS mentions
FROM (SELECT unnest(['old', 'new']) AS edition, band, aspect_id FROM leaf_grid)
LEFT JOIN counted USING (edition, band, aspect_id) GROUP BY ALL"""


def stream_dictionary_switch(
    spark: SparkSession, data_dir: str, switch_at: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Switch a streaming report to the next lexicon version, preserving the accumulated totals."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_folder(spark, "backfill")
    job = LexiconVersionTotals(spark, work_dir, [LexiconVersion("old", tables.lexicon)])
    with replayed(tables["film_reviews"], [switch_at]) as replay:
        for batch_start in replay.deliveries():
            if batch_start == switch_at:
                new_version = LexiconVersion("new", tables.next_lexicon, switch_at)
                job = LexiconVersionTotals(
                    spark, work_dir, [*job.editions, new_version]
                )
            job.catch_up(replay.stream)
    return job.result()


def _backfill(
    spark: SparkSession, data_dir: str, feed: str, job_type: type[StreamJob], **options
) -> DataFrame:
    tables = Tables(spark, data_dir)
    job = job_type(spark, new_work_folder(spark, "backfill"), tables.lexicon, **options)
    with replayed(tables[feed]) as replay:
        for _ in replay.deliveries():
            job.catch_up(replay.stream)
    return job.result()
