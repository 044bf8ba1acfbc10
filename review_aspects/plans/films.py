"""Jobs that aggregate aspect metrics by film, genre and time period."""

from pyspark.sql import DataFrame, SparkSession

from review_aspects.operators import films, trends
from review_aspects.operators.reviews import (
    TEN_POINT_SCALE,
    parse_reviews,
    rated_reviews,
)
from review_aspects.plans.sql_terms import (
    BAND,
    LINE_CTES,
    REVIEW_CTES,
    TEN_POINT_REVIEW_CTES,
    REVIEW_DATE,
    utc_date_sql,
)
from review_aspects.sources.tables import Tables

_FILM_SIZES = """
sizes AS (
  SELECT film_id, count(*) AS total_reviews FROM reviews WHERE film_id IS NOT NULL GROUP BY ALL)"""


def _leaf_shares_sql(members: str, keys: str) -> str:
    """Build SQL for each leaf aspect's share of the reviews in ``members``, grouped by ``keys``."""
    return f"""
SELECT {keys}, aspect_id, count(d.comment) AS reviews, count(*) AS total_reviews,
       count(d.comment) / count(*) AS share
FROM (SELECT *, unnest((SELECT list(aspect_id) FROM leaves)) AS aspect_id FROM {members}) m
LEFT JOIN (SELECT row_id, aspect_id, comment FROM discusses) d USING (row_id, aspect_id)
GROUP BY ALL"""


FILM_BAND_REPORT_SQL = f"""{LINE_CTES},
banded AS (
  SELECT film_id, {BAND} AS band
  FROM (SELECT film_id, avg(score) AS score FROM reviews WHERE film_id IS NOT NULL GROUP BY ALL))
SELECT band, aspect_id, label, (SELECT count(*) FROM banded b WHERE b.band = g.band) AS films,
       (SELECT count(*) FROM mentions m JOIN banded b USING (film_id)
        WHERE b.band = g.band AND m.aspect_id = g.aspect_id) AS mentions
FROM grid g"""


def film_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aspect mentions per rating band, assigning films to bands by their mean score."""
    tables = Tables(spark, data_dir)
    return films.compute_totals_by_film_band(
        parse_reviews(tables["review_lines"]), tables.lexicon
    )


FILM_ASPECT_PROFILE_SQL = f"""{REVIEW_CTES}, {_FILM_SIZES}
SELECT film_id, aspect_id, title, count(*) AS reviews, count(*) / total_reviews AS share,
       share * (SELECT sum(total_reviews) FROM sizes)
         / sum(count(*)) OVER (PARTITION BY aspect_id) AS lift
FROM discusses_any_level JOIN sizes USING (film_id) LEFT JOIN films USING (film_id)
GROUP BY film_id, aspect_id, title, total_reviews"""


def film_aspect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's aspect mention rates and their lift relative to all films."""
    tables = Tables(spark, data_dir)
    reviews_df = rated_reviews(tables["film_reviews"])
    return films.build_aspect_profiles(reviews_df, tables.lexicon, tables["films"])


ASPECT_TOP_FILMS_SQL = f"""{REVIEW_CTES}, {_FILM_SIZES}
SELECT aspect_id,
       row_number() OVER (PARTITION BY aspect_id
                          ORDER BY n / total_reviews DESC, n DESC, film_id)::INTEGER AS rank,
       film_id, title, n AS reviews, total_reviews, n / total_reviews AS share
FROM (SELECT film_id, aspect_id, count(*) AS n FROM discusses GROUP BY ALL)
JOIN sizes USING (film_id) LEFT JOIN films USING (film_id)
WHERE total_reviews >= 20 QUALIFY rank <= 10"""


def aspect_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten films with the highest mention rate for each leaf aspect."""
    tables = Tables(spark, data_dir)
    return films.find_top_films(
        rated_reviews(tables["film_reviews"]), tables.lexicon, tables["films"]
    )


FILM_ASPECT_SCORES_SQL = f"""{TEN_POINT_REVIEW_CTES},
sides AS (
  SELECT film_id, aspect_id, score, d.row_id IS NOT NULL AS yes
  FROM reviews r JOIN (SELECT DISTINCT film_id, aspect_id FROM discusses) USING (film_id)
  LEFT JOIN (SELECT row_id, aspect_id FROM discusses) d USING (row_id, aspect_id))
SELECT film_id, aspect_id, count(*) FILTER (yes) AS reviews, avg(score) FILTER (yes) AS mean_score,
       count(*) FILTER (NOT yes) AS other_reviews, avg(score) FILTER (NOT yes) AS other_mean_score,
       CASE sign(mean_score - other_mean_score)
         WHEN 1 THEN 'strength' WHEN -1 THEN 'weakness' ELSE 'even' END AS verdict
FROM sides GROUP BY film_id, aspect_id HAVING count(*) FILTER (yes) >= 5 AND other_reviews >= 5"""


def film_aspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each film's strengths and weaknesses.

    Compares the mean score of reviews that mention a leaf aspect with the film's other reviews.
    """
    tables = Tables(spark, data_dir)
    reviews_df = rated_reviews(tables["film_reviews"], max_score=TEN_POINT_SCALE)
    return films.find_strengths_and_weaknesses(reviews_df, tables.lexicon)


GENRE_ASPECT_RATES_SQL = f"""{REVIEW_CTES},
members AS (
  SELECT row_id, band, genre
  FROM reviews
  LEFT JOIN (SELECT film_id, unnest(list_distinct(genres)) AS genre FROM films) USING (film_id))
{_leaf_shares_sql("members", "genre, band")}"""


def genre_aspect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leaf aspect mention rates per film genre and rating band."""
    tables = Tables(spark, data_dir)
    return films.compute_genre_rates(
        rated_reviews(tables["film_reviews"]), tables.lexicon, tables["films"]
    )


RELEASE_WEEK_ASPECTS_SQL = f"""{REVIEW_CTES},
members AS (
  SELECT row_id, floor(({utc_date_sql("review_time")} - release_date) / 7)::INTEGER AS week
  FROM reviews JOIN films USING (film_id) WHERE week IS NOT NULL)
{_leaf_shares_sql("members", "week")}"""


def release_week_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leaf aspect mention rates per week relative to each film's release date."""
    tables = Tables(spark, data_dir)
    reviews_df = rated_reviews(tables["film_reviews"])
    return trends.compute_release_week_rates(
        reviews_df, tables.lexicon, tables["films"]
    )


MONTHLY_ASPECT_TREND_SQL = f"""{LINE_CTES},
dated AS (SELECT row_id, band, date_trunc('month', {REVIEW_DATE})::DATE AS month FROM reviews),
counts AS (
  SELECT month, band, aspect_id, count(*) AS n
  FROM dated JOIN mentions USING (row_id, band) GROUP BY ALL),
cells AS (
  SELECT month, band, aspect_id, coalesce(n, 0) AS mentions
  FROM (SELECT DISTINCT month, band FROM dated WHERE month IS NOT NULL) JOIN grid USING (band)
  LEFT JOIN counts USING (month, band, aspect_id))
SELECT c.*, p.mentions AS previous_mentions
FROM cells c LEFT JOIN cells p
  ON p.month = c.month - INTERVAL 1 MONTH AND p.band = c.band AND p.aspect_id = c.aspect_id"""


def monthly_aspect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mention totals per band and aspect, using each line's review date."""
    tables = Tables(spark, data_dir)
    return trends.compute_monthly_totals(
        parse_reviews(tables["review_lines"]), tables.lexicon
    )


FILM_ASPECT_SPIKES_SQL = f"""{REVIEW_CTES},
days AS (
  SELECT film_id, aspect_id, {utc_date_sql("review_time")} AS day, count(*) AS n
  FROM discusses WHERE film_id IS NOT NULL AND review_time IS NOT NULL GROUP BY ALL)
SELECT d.film_id, d.aspect_id, d.day, d.n AS reviews, coalesce(sum(p.n), 0)::BIGINT AS prior_reviews
FROM days d LEFT JOIN days p
  ON p.film_id = d.film_id AND p.aspect_id = d.aspect_id AND d.day - p.day BETWEEN 1 AND 28
GROUP BY ALL HAVING d.n >= 3 AND d.n * 28 > prior_reviews * 4"""


def film_aspect_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in the daily review count per film and leaf aspect."""
    tables = Tables(spark, data_dir)
    return trends.detect_daily_spikes(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )
