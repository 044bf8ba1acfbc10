"""Trends in aspect mentions over time.

Reviews are aggregated by day or month first, so the date range bounds the size of every window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, trunc, unix_date, zeroifnull

from review_aspects.functions.arrays import explode_once
from review_aspects.functions.dates import to_month_index, to_utc_date
from review_aspects.functions.lines import parse_review_date
from review_aspects.operators.discussions import (
    count_discussions,
    compute_discussion_shares,
)
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.totals import count_leaf_mentions, roll_up


def with_review_date(reviews: DataFrame) -> DataFrame:
    """Keep typed reviews with a non-null ``review_time`` and add its UTC date as ``day``."""
    review_time = col("review_time")
    return reviews.filter(review_time.isNotNull()).withColumn(
        "day", to_utc_date(review_time)
    )


def compute_monthly_totals(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute totals per review month and band from parsed lines, with the prior month's totals."""
    dated = reviews.withColumn(
        "month", trunc(parse_review_date(col("review_time")), "month")
    )
    keys = ["month", "band"]
    counts = count_leaf_mentions(dated.dropna(subset="month"), lexicon, keys)
    previous_month_window = (
        Window.partitionBy("band", "aspect_id")
        .orderBy(to_month_index(col("month")))
        .rangeBetween(-1, -1)
    )
    return roll_up(counts, lexicon.taxonomy, keys, ["mentions"]).select(
        *keys,
        "aspect_id",
        "mentions",
        F.sum("mentions").over(previous_month_window).alias("previous_mentions"),
    )


def compute_release_week_rates(
    reviews: DataFrame, lexicon: Lexicon, films: DataFrame
) -> DataFrame:
    """Compute the share of reviews that discuss each leaf, by week since the film's release.

    Week 0 starts on the release date, and earlier weeks are negative.
    """
    leaf_ids = lexicon.taxonomy.leaf_ids
    counts = count_discussions(
        with_review_date(reviews), lexicon, ["film_id", "day"], leaf_ids
    )
    release_dates = films.select("film_id", "release_date").dropna()
    week = floor(datediff("day", "release_date") / 7).cast("int")
    counts_with_week = counts.join(release_dates, "film_id").withColumn("week", week)
    return compute_discussion_shares(counts_with_week, ["week"], leaf_ids)


def detect_daily_spikes(
    reviews: DataFrame,
    lexicon: Lexicon,
    min_reviews: int = 3,
    lookback_days: int = 28,
    factor: int = 4,
) -> DataFrame:
    """Find days when the review count for a film and leaf exceeds ``factor`` times its daily mean
    over the preceding ``lookback_days``. Days without reviews count as 0."""
    dated = with_review_date(reviews.dropna(subset="film_id"))
    counts = (
        lexicon.with_leaves(dated)
        .withColumn("aspect_id", explode_once(col("leaves")))
        .groupBy("film_id", "aspect_id", "day")
        .agg(F.count("*").alias("reviews"))
    )
    lookback_window = (
        Window.partitionBy("film_id", "aspect_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    count = col("reviews")
    return counts.withColumn(
        "prior_reviews", zeroifnull(F.sum(count).over(lookback_window))
    ).filter(
        (count >= min_reviews) & (count * lookback_days > col("prior_reviews") * factor)
    )
