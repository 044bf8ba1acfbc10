"""Jobs that backfill stored tables from a feed's history and then update them incrementally."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from review_aspects.operators.incremental import CurrentReviews, FilmTotals
from review_aspects.plans.sql_terms import BAND, LEXICON, LINE_CTES
from review_aspects.session import new_work_folder
from review_aspects.sources.filesystem import FileSystem
from review_aspects.sources.stored_table import Arrivals
from review_aspects.sources.tables import Tables

DEFAULT_CUTOFF = datetime(2016, 7, 1, tzinfo=UTC)

FILM_TOTALS_MERGE_SQL = f"""{LINE_CTES}
SELECT film_id, band, aspect_id, count(*) AS mentions FROM mentions GROUP BY ALL"""


def film_totals_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge lines into the stored totals per film and band, in two batches split at ``cutoff``.

    The second batch is loaded twice to simulate a scheduler retry; the load is idempotent.
    """
    tables = Tables(spark, data_dir)
    totals = FilmTotals(
        spark, output or new_work_folder(spark, "film-totals"), tables.lexicon
    )
    initial_batch, incremental_batch = _split_at_cutoff(
        tables["review_lines"], data_dir, cutoff
    )
    for lines, arrivals in (initial_batch, incremental_batch, incremental_batch):
        totals.load(lines, arrivals)
    return totals.read()


SCORED_REVIEWS_UPSERT_SQL = f"""WITH {LEXICON},
latest AS (
  SELECT DISTINCT ON (review_id) * FROM film_reviews
  ORDER BY received_at DESC, score DESC NULLS LAST, comment DESC NULLS LAST)
SELECT review_id, score, comment, received_at, {BAND} AS band, count(term)::INTEGER AS mentions
FROM latest LEFT JOIN entries ON contains(comment, term)
WHERE score BETWEEN 0 AND 99 AND comment <> '' GROUP BY ALL"""


def scored_reviews_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert the latest version of each review, in two batches split at ``cutoff``."""
    tables = Tables(spark, data_dir)
    path = output or new_work_folder(spark, "current-reviews")
    current_reviews = CurrentReviews(spark, path, tables.lexicon)
    for batch, arrivals in _split_at_cutoff(tables["film_reviews"], data_dir, cutoff):
        current_reviews.load(batch, arrivals)
    return current_reviews.read()


def _split_at_cutoff(
    feed: DataFrame, source: str, cutoff: datetime
) -> list[tuple[DataFrame, Arrivals]]:
    """Split the feed into batches received before and at or after ``cutoff``.

    Each batch is paired with its identifying metadata, so a table accepts another source or a later
    range, and rejects a range that overlaps one already loaded.
    """
    before_cutoff = col("received_at") < lit(cutoff)
    source = FileSystem(feed.sparkSession, source).qualified(source)
    return [
        (batch, Arrivals.of(batch, source))
        for batch in (feed.filter(before_cutoff), feed.filter(~before_cutoff))
    ]
