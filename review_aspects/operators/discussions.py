"""Per-group counts and shares of the reviews that discuss each aspect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.vectors import (
    explode_by_aspect,
    count_reviews_per_aspect,
    sum_vectors,
)


def count_discussions(
    reviews: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str],
    aspect_ids: Sequence[int],
    *aggregates: Column,
) -> DataFrame:
    """Return ``total_reviews`` and a ``reviews`` count vector over ``aspect_ids`` per group."""
    return (
        lexicon.with_leaves(reviews)
        .groupBy(*keys)
        .agg(
            count("*").alias("total_reviews"),
            count_reviews_per_aspect(lexicon.taxonomy, aspect_ids).alias("reviews"),
            *aggregates,
        )
    )


def compute_discussion_shares(
    counts: DataFrame, keys: Sequence[str], aspect_ids: Sequence[int]
) -> DataFrame:
    """Re-aggregate ``count_discussions`` output by ``keys`` into one row per group and aspect."""
    group_counts = counts.groupBy(*keys).agg(
        F.sum("total_reviews").alias("total_reviews"),
        sum_vectors("reviews", len(aspect_ids)),
    )
    aspect_counts = explode_by_aspect(group_counts, aspect_ids, "reviews")
    return aspect_counts.select(*keys, "aspect_id", "reviews", "total_reviews", share())


def share() -> Column:
    """Return ``reviews`` as a fraction of ``total_reviews``."""
    return (col("reviews") / col("total_reviews")).alias("share")
