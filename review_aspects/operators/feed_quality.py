"""Data quality metrics for the raw feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when, zeroifnull

from review_aspects.functions.dates import to_utc_date
from review_aspects.functions.lines import get_field, is_valid_review, parse_review_date
from review_aspects.functions.text import digest
from review_aspects.operators.reviews import FIELDS, with_fields


def compute_daily_quality(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Count total, valid, duplicate, undated and late lines per UTC day of ``received_at``.

    A line is a duplicate unless it is the earliest arrival of its exact text. Only that count needs
    a shuffle of the line digests, which are first deduplicated within each task.
    """
    fields = col(FIELDS)
    day = col("day")
    review_date = col("written")
    arrivals = lines.select(to_utc_date(col("received_at")).alias("day"), "value")
    validated = (
        with_fields(arrivals)
        .withColumn("valid", is_valid_review(fields))
        .withColumn(
            "written",
            when(col("valid"), parse_review_date(get_field(fields, "review_time"))),
        )
    )
    daily_counts = validated.groupBy("day").agg(
        count("*").alias("lines"),
        count_if("valid").alias("valid_lines"),
        count(review_date).alias("dated_lines"),
        count_if(datediff(day, review_date) > late_after_days).alias("late_lines"),
    )
    first_arrivals = arrivals.groupBy(digest(col("value"))).agg(F.min(day).alias("day"))
    new_line_counts = first_arrivals.groupBy("day").agg(count("*").alias("new_lines"))
    return daily_counts.join(new_line_counts, "day", "left").select(
        "day",
        "lines",
        "valid_lines",
        (col("lines") - zeroifnull("new_lines")).alias("repeated_lines"),
        (col("valid_lines") - col("dated_lines")).alias("undated_lines"),
        "late_lines",
    )


def compute_score_distribution(reviews: DataFrame) -> DataFrame:
    """Return each score's band, review count, and share and cumulative share of all reviews."""
    counts = reviews.groupBy("score", "band").agg(count("*").alias("reviews"))
    # Unpartitioned windows are safe: there is one row per score, and scores have at most two digits.
    cumulative_window = Window.orderBy("score")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("reviews").over(global_window)
    return counts.withColumns(
        {
            "share": col("reviews") / total,
            "cumulative_share": F.sum("reviews").over(cumulative_window) / total,
        }
    )
