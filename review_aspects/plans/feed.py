"""Jobs for reading, parsing, banding and monitoring the raw review feed."""

from pyspark.sql import DataFrame, SparkSession

from review_aspects.functions.bands import HIGH, HIGH_MIN, LOW, LOW_MAX, MIDDLE, Bands
from review_aspects.operators import feed_quality, reviews
from review_aspects.plans.sql_terms import (
    FILE_LINES,
    REVIEW_DATE,
    valid_reviews_sql,
    utc_date_sql,
)
from review_aspects.session import checkpoint, new_work_folder
from review_aspects.sources.filesystem import scratch_folder
from review_aspects.sources.result_tables import replace_table
from review_aspects.sources.review_files import read_review_lines, write_review_lines
from review_aspects.sources.tables import Tables

_WITH_REVIEWS = f"WITH {valid_reviews_sql('review_lines')}"

REVIEW_SCAN_SQL = f"WITH {FILE_LINES} SELECT value FROM file_lines"


def review_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw feed as text files and read them back, one row per line."""
    with scratch_folder(spark, "export") as export_dir:
        write_review_lines(
            Tables(spark, data_dir)["review_lines"], f"{export_dir}/reviews"
        )
        return checkpoint(read_review_lines(spark, f"{export_dir}/reviews"))


REVIEW_SPLIT_SQL = """
SELECT len(f)::INTEGER AS n_fields, f[1] AS review_id, f[2] AS score_text, f[3] AS review_time,
       f[4] AS comment
FROM (SELECT if(regexp_full_match(value, ',+'), [], string_split(rtrim(value, ','), ',')) AS f
      FROM review_lines)"""


def review_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all raw lines, including malformed ones, into positional fields."""
    return reviews.split_lines(_read_review_lines(spark, data_dir))


REVIEW_VALIDATE_SQL = f"""{_WITH_REVIEWS}
SELECT review_id, score_text, review_time, comment FROM reviews"""


def review_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four fields of each valid line."""
    return reviews.parse_valid_records(_read_review_lines(spark, data_dir))


REVIEW_PROJECT_SQL = f"{_WITH_REVIEWS} SELECT score, comment FROM reviews"


def review_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer score and comment of each valid line."""
    return reviews.parse_reviews(_read_review_lines(spark, data_dir)).select(
        "score", "comment"
    )


BAND_COMMENTS_SQL = f"{_WITH_REVIEWS} SELECT band, score, comment FROM reviews"


def band_comments(
    spark: SparkSession, data_dir: str, low_max: int = LOW_MAX, high_min: int = HIGH_MIN
) -> DataFrame:
    """Return the rating band, score and comment of each valid line."""
    parsed_df = reviews.parse_reviews(
        _read_review_lines(spark, data_dir), Bands(low_max, high_min)
    )
    return parsed_df.select("band", "score", "comment")


BAND_HIGH_SQL = f"{REVIEW_PROJECT_SQL} WHERE score >= 8"


def band_high(
    spark: SparkSession, data_dir: str, low_max: int = LOW_MAX, high_min: int = HIGH_MIN
) -> DataFrame:
    """Return the scores and comments in the high rating band."""
    return reviews.in_band(
        band_comments(spark, data_dir, low_max, high_min), HIGH
    ).drop("band")


BAND_MIDDLE_SQL = f"{REVIEW_PROJECT_SQL} WHERE score BETWEEN 4 AND 7"


def band_middle(
    spark: SparkSession, data_dir: str, low_max: int = LOW_MAX, high_min: int = HIGH_MIN
) -> DataFrame:
    """Return the scores and comments in the middle rating band."""
    return reviews.in_band(
        band_comments(spark, data_dir, low_max, high_min), MIDDLE
    ).drop("band")


BAND_LOW_SQL = f"{REVIEW_PROJECT_SQL} WHERE score <= 3"


def band_low(
    spark: SparkSession, data_dir: str, low_max: int = LOW_MAX, high_min: int = HIGH_MIN
) -> DataFrame:
    """Return the scores and comments in the low rating band."""
    return reviews.in_band(band_comments(spark, data_dir, low_max, high_min), LOW).drop(
        "band"
    )


REVIEW_REJECTS_SQL = """
SELECT film_id, received_at, value,
       CASE WHEN f = [''] THEN 'blank'
            WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN len(f) > 4 THEN 'too_many_fields'
            WHEN NOT regexp_full_match(f[2], '[0-9]{1,2}') THEN 'bad_score' END AS reason
FROM (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM review_lines)
WHERE reason IS NOT NULL"""


def review_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid lines and their rejection reasons to a quarantine table."""
    rejected_df = reviews.rejected_lines(Tables(spark, data_dir)["review_lines"])
    return replace_table(rejected_df, output or new_work_folder(spark, "quarantine"))


DAILY_FEED_QUALITY_SQL = f"""{_WITH_REVIEWS},
arrivals AS (SELECT {utc_date_sql("received_at")} AS day, value FROM review_lines),
first_arrivals AS (SELECT min(day) AS day FROM arrivals GROUP BY value),
dated AS (SELECT {utc_date_sql("received_at")} AS day, {REVIEW_DATE} AS written FROM reviews)
SELECT day, lines,
       (SELECT count(*) FROM dated d WHERE d.day = a.day) AS valid_lines,
       lines - (SELECT count(*) FROM first_arrivals f WHERE f.day = a.day) AS repeated_lines,
       (SELECT count(*) FROM dated d WHERE d.day = a.day AND written IS NULL) AS undated_lines,
       (SELECT count(*) FROM dated d WHERE d.day = a.day AND d.day - written > 7) AS late_lines
FROM (SELECT day, count(*) AS lines FROM arrivals GROUP BY day) a"""


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, duplicate, undated and late lines per ingestion date."""
    return feed_quality.compute_daily_quality(Tables(spark, data_dir)["review_lines"])


SCORE_DISTRIBUTION_SQL = f"""{_WITH_REVIEWS}
SELECT score, band, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY score) / sum(count(*)) OVER () AS cumulative_share
FROM reviews GROUP BY score, band"""


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines per score to show the size of each rating band."""
    return feed_quality.compute_score_distribution(
        reviews.parse_reviews(_read_review_lines(spark, data_dir))
    )


def _read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["review_lines"].select("value")
