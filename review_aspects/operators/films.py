"""Aspect metrics by film and by genre.

Reviews can be heavily skewed towards one film. Every operator therefore reduces them to per-film
counts, using partial aggregation, before any join or ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count_if,
    desc,
    explode_outer,
    get,
    least,
    posexplode,
    size,
    transform,
    when,
)

from review_aspects.functions.bands import DEFAULT_BANDS, Bands
from review_aspects.operators.discussions import (
    count_discussions,
    compute_discussion_shares,
    share,
)
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.ranking import top_n_per_group
from review_aspects.operators.totals import with_all_bands
from review_aspects.operators.vectors import (
    explode_by_aspect,
    count_reviews_per_aspect,
    sum_vectors,
)


def compute_totals_by_film_band(
    reviews: DataFrame, lexicon: Lexicon, bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Band films by mean score and return labelled mention totals and the film count per band."""
    taxonomy = lexicon.taxonomy
    score_sums = sum_vectors("scores", len(taxonomy.ids))
    film_totals = (
        lexicon.with_scores(_drop_null_film_ids(reviews))
        .groupBy("film_id")
        .agg(bands.of_mean(F.sum("score"), F.count("*")).alias("band"), score_sums)
    )
    band_totals = (
        with_all_bands(film_totals)
        .groupBy("band")
        .agg(F.count("film_id").alias("films"), score_sums)
    )
    exploded = band_totals.select(
        "*", posexplode(taxonomy.to_column()).alias("slot", "aspect")
    )
    mentions = get("scores", "slot").alias("mentions")
    return exploded.select(
        "band", "aspect.aspect_id", "aspect.label", "films", mentions
    )


def build_aspect_profiles(
    reviews: DataFrame, lexicon: Lexicon, films: DataFrame
) -> DataFrame:
    """Return the ``reviews`` count and ``share`` per film and discussed aspect, with the ``lift``
    relative to the share across all films."""
    aspect_ids = lexicon.taxonomy.ids
    counts = _count_film_discussions(reviews, lexicon, aspect_ids)
    total_reviews = F.sum("total_reviews")
    overall_shares = counts.agg(
        transform(sum_vectors("reviews", len(aspect_ids)), lambda n: n / total_reviews)
    )
    enriched = _with_title(counts, films).withColumn(
        "overall_share", overall_shares.scalar()
    )
    exploded = explode_by_aspect(
        enriched, aspect_ids, "reviews", "overall_share"
    ).filter(col("reviews") > 0)
    lift = (share() / col("overall_share")).alias("lift")
    return exploded.select("film_id", "aspect_id", "title", "reviews", share(), lift)


def find_top_films(
    reviews: DataFrame,
    lexicon: Lexicon,
    films: DataFrame,
    n: int = 10,
    min_reviews: int = 20,
) -> DataFrame:
    """Return the top ``n`` films per leaf, ranked by the share of reviews that discuss it."""
    leaf_ids = lexicon.taxonomy.leaf_ids
    counts = _count_film_discussions(reviews, lexicon, leaf_ids).filter(
        col("total_reviews") >= min_reviews
    )
    exploded = explode_by_aspect(
        _with_title(counts, films), leaf_ids, "reviews"
    ).filter(col("reviews") > 0)
    order_by = [desc("share"), desc("reviews"), "film_id"]
    top_films = top_n_per_group(
        exploded.select("*", share()), ["aspect_id"], order_by, n
    )
    return top_films.select(
        "aspect_id", "rank", "film_id", "title", "reviews", "total_reviews", "share"
    )


def find_strengths_and_weaknesses(
    reviews: DataFrame, lexicon: Lexicon, min_reviews: int = 5
) -> DataFrame:
    """Compare, per film and leaf, the mean scores of reviews that do and do not discuss the leaf.

    The ``verdict`` is ``strength``, ``weakness`` or ``even``. Each group needs ``min_reviews``.
    """
    taxonomy = lexicon.taxonomy
    counts = _count_film_discussions(
        reviews,
        lexicon,
        taxonomy.leaf_ids,
        F.sum("score").alias("total_points"),
        count_reviews_per_aspect(taxonomy, taxonomy.leaf_ids, "score").alias("points"),
    )
    count = col("reviews")
    other_count = col("total_reviews") - col("reviews")
    score_sum = col("points")
    other_score_sum = col("total_points") - col("points")
    # Cross-multiply to compare the means exactly. Use decimals, as the products can overflow 64 bits.
    scaled_diff = (
        score_sum.cast("decimal(19)") * other_count
        - other_score_sum.cast("decimal(19)") * count
    )
    verdict = (
        when(scaled_diff > 0, "strength")
        .when(scaled_diff < 0, "weakness")
        .otherwise("even")
    )
    exploded = explode_by_aspect(counts, taxonomy.leaf_ids, "reviews", "points")
    return exploded.filter(least(count, other_count) >= max(min_reviews, 1)).select(
        "film_id",
        "aspect_id",
        count,
        (score_sum / count).alias("mean_score"),
        other_count.alias("other_reviews"),
        (other_score_sum / other_count).alias("other_mean_score"),
        verdict.alias("verdict"),
    )


def compute_genre_rates(
    reviews: DataFrame, lexicon: Lexicon, films: DataFrame
) -> DataFrame:
    """Compute the share of reviews that discuss each leaf, per genre and band.

    A review counts once in each genre of its film, or in the null genre if there is none.
    """
    leaf_ids = lexicon.taxonomy.leaf_ids
    counts = count_discussions(reviews, lexicon, ["film_id", "band"], leaf_ids)
    counts_with_genre = counts.join(
        films.select("film_id", "genres"), "film_id", "left"
    ).withColumn("genre", explode_outer(array_distinct(array_compact("genres"))))
    return compute_discussion_shares(counts_with_genre, ["genre", "band"], leaf_ids)


def build_leaf_vectors(
    reviews: DataFrame, lexicon: Lexicon, min_reviews: int = 10
) -> DataFrame:
    """Build a ``vector`` of review counts per leaf for each film with at least ``min_reviews``
    reviews that discuss any leaf."""
    on_topic_count = count_if(size("leaves") > 0).alias("on_topic")
    counts = _count_film_discussions(
        reviews, lexicon, lexicon.taxonomy.leaf_ids, on_topic_count
    )
    return counts.filter(col("on_topic") >= max(min_reviews, 1)).select(
        "film_id", col("on_topic").alias("reviews"), col("reviews").alias("vector")
    )


def _drop_null_film_ids(reviews: DataFrame) -> DataFrame:
    return reviews.filter(col("film_id").isNotNull())


def _count_film_discussions(
    reviews: DataFrame, lexicon: Lexicon, aspect_ids: list[int], *aggregates: Column
) -> DataFrame:
    return count_discussions(
        _drop_null_film_ids(reviews), lexicon, ["film_id"], aspect_ids, *aggregates
    )


def _with_title(counts: DataFrame, films: DataFrame) -> DataFrame:
    return counts.join(films.select("film_id", "title"), "film_id", "left")
