"""Parse and validate raw lines or typed rows into reviews with a score, a band and a comment.

Lines have no unique key and duplicate reviews all count, so no operator here deduplicates.
Columns other than the line's ``value`` are passed through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from review_aspects.functions.arrays import evaluate_once
from review_aspects.functions.bands import BAND_NAMES, DEFAULT_BANDS, Bands
from review_aspects.functions.lines import (
    FIELD_NAMES,
    get_field,
    is_valid_review,
    get_reject_reason,
    split_fields,
)

FIELDS = "_fields"
MAX_SCORE = 99
TEN_POINT_SCALE = 10


def with_fields(lines: DataFrame, allow_commas: bool = False) -> DataFrame:
    """Split each line into an array of fields, added as the ``FIELDS`` column."""
    return lines.withColumn(
        FIELDS, evaluate_once(split_fields(col("value"), allow_commas))
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Return ``n_fields`` and the first four fields of every line. Missing fields are null."""
    return _with_named_fields(with_fields(lines).withColumn("n_fields", size(FIELDS)))


def parse_valid_records(lines: DataFrame, allow_commas: bool = False) -> DataFrame:
    """Parse well-formed lines into four string columns and drop malformed lines.

    A comma in the comment makes a line malformed, unless ``allow_commas`` is set.
    """
    return _with_named_fields(
        with_fields(lines, allow_commas).filter(is_valid_review(col(FIELDS)))
    )


def parse_reviews(
    lines: DataFrame, bands: Bands = DEFAULT_BANDS, allow_commas: bool = False
) -> DataFrame:
    """Parse the valid records and add an integer ``score`` and its ``band``."""
    # Use try_cast because Spark may evaluate a downstream score filter before the validation.
    score = col("score_text").try_cast("int")
    records = parse_valid_records(lines, allow_commas).withColumn("score", score)
    return records.withColumn("band", bands.of(col("score")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines that ``parse_valid_records`` drops, unchanged, with a ``reason``."""
    fields = col(FIELDS)
    rejected = with_fields(lines).filter(~is_valid_review(fields))
    return rejected.withColumn("reason", get_reject_reason(fields)).drop(FIELDS)


def is_rated_review(max_score: int = MAX_SCORE) -> Column:
    """Return whether a typed row has a ``score`` in range and a non-empty ``comment``."""
    return col("score").between(0, max_score) & (col("comment") != "")


def rated_reviews(
    df: DataFrame, bands: Bands = DEFAULT_BANDS, max_score: int = MAX_SCORE
) -> DataFrame:
    """Filter typed rows to rated reviews and add their ``band``.

    Jobs that average scores pass ``TEN_POINT_SCALE``, so that an outlier like 99 cannot skew a mean.
    """
    return df.filter(is_rated_review(max_score)).withColumn(
        "band", bands.of(col("score"))
    )


def in_band(reviews: DataFrame, band: str) -> DataFrame:
    """Filter reviews to the given band."""
    if band not in BAND_NAMES:
        raise ValueError(f"unknown band {band!r}; expected one of {BAND_NAMES}")
    return reviews.filter(col("band") == band)


def _with_named_fields(df: DataFrame) -> DataFrame:
    columns = {name: get_field(col(FIELDS), name) for name in FIELD_NAMES}
    return df.withColumns(columns).drop("value", FIELDS)
