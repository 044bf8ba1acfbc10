"""Learn positive and negative sentiment lexicons using only comments and their ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size, when

from review_aspects.functions.bands import HIGH, LOW
from review_aspects.learning.vocabulary import discover_words, extract_distinct_clauses
from review_aspects.operators.matching import build_term_matcher
from review_aspects.session import checkpoint, ensure_min_partitions

POSITIVE, NEGATIVE = "positive", "negative"


def learn_polarity(
    reviews: DataFrame, min_comments: int = 20, min_ratio: int = 4
) -> DataFrame:
    """Return ``term, polarity, high_comments, low_comments, ratio`` for each sentiment term.

    Terms are discovered in the distinct comments of the high and low bands. A term is assigned a
    polarity if it appears in at least ``min_comments`` of them and its smoothed rate in one band is
    at least ``min_ratio`` times its rate in the other. Terms that contain another term of the same
    polarity are redundant and are dropped.
    """
    band = col("band")
    comments = reviews.filter(band.isin(HIGH, LOW)).select("band", "comment").distinct()
    comments = ensure_min_partitions(checkpoint(comments))
    band_counts = [
        count_if(band == name).alias(f"{name}_comments") for name in (HIGH, LOW)
    ]
    total_high, total_low = comments.agg(*band_counts).first()

    terms = checkpoint(discover_words(extract_distinct_clauses(comments))).toDF("term")
    matches = build_term_matcher(terms, col("term")).explode(
        comments, "comment", "term"
    )
    # Cross-multiply to compare the rates as integers, so a ratio exactly at the threshold passes.
    high = (col("high_comments") + 1).cast("decimal(18, 0)") * (total_low + 2)
    low = (col("low_comments") + 1).cast("decimal(18, 0)") * (total_high + 2)
    polarity = when(high >= low * min_ratio, POSITIVE).when(
        low >= high * min_ratio, NEGATIVE
    )
    polar_terms = checkpoint(
        matches.groupBy("term")
        .agg(*band_counts)
        .filter(col("high_comments") + col("low_comments") >= min_comments)
        .select(
            "term",
            polarity.alias("polarity"),
            "high_comments",
            "low_comments",
            (high.cast("double") / low.cast("double")).alias("ratio"),
        )
        .dropna(subset="polarity")
    )
    with_subterms = build_term_matcher(polar_terms, col("polarity")).tag(
        polar_terms, "term", "inside"
    )
    same_polarity = F.filter("inside", lambda x: x == col("polarity"))
    return with_subterms.filter(size(same_polarity) == 1).drop("inside")
