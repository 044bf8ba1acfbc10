"""Aspect statistics by rating band. The input must have ``band`` and ``comment`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    rank,
    spark_partition_id,
    sqrt,
    transform,
    try_divide,
    when,
)

from review_aspects.functions.arrays import explode_once
from review_aspects.functions.bands import HIGH, LOW
from review_aspects.functions.constants import typed_literal
from review_aspects.operators.copies import merge_batch_duplicates
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.ranking import top_n_per_group
from review_aspects.operators.totals import with_all_bands
from review_aspects.operators.vectors import explode_by_aspect, count_reviews_per_aspect

ALL_BANDS = "all"
_MERGE_SALT_BUCKETS = 64


def compute_discussion_rates(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the ``reviews`` count, ``share``, ``lift`` and ``rank`` for each band and aspect.

    Lift is relative to the share across all bands. Leaves and parents are ranked separately.
    """
    counts = _count_band_discussions(reviews, lexicon, lexicon.taxonomy.ids)
    share = try_divide("reviews", "band_size")
    level_window = Window.partitionBy("band", lexicon.taxonomy.is_leaf())
    return counts.select(
        "band",
        "aspect_id",
        "reviews",
        share.alias("share"),
        try_divide(share, "overall_share").alias("lift"),
        rank().over(level_window.orderBy(desc("reviews"))).alias("rank"),
    )


def compute_band_association(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Measure the strength and direction of the association between each leaf and the band.

    ``chi_square`` is Pearson's statistic over the non-empty bands and ``cramers_v`` its effect
    size. ``odds_ratio`` compares the high band with the low one, after adding 0.5 to each count.
    """
    observed = col("reviews")
    size = col("band_size")
    rate = col("overall_share")
    band_stats = _count_band_discussions(
        reviews, lexicon, lexicon.taxonomy.leaf_ids
    ).withColumns(
        {
            # A band's two contingency cells have equal squared residuals, so one term covers both.
            "term": try_divide((observed - size * rate) ** 2, size * rate * (1 - rate)),
            "odds": (observed + 0.5) / (size - observed + 0.5),
        }
    )

    def get_band_odds(band: str) -> Column:
        return F.max(when(col("band") == band, col("odds")))

    return band_stats.groupBy("aspect_id").agg(
        F.sum(observed).alias("reviews"),
        F.sum("term").alias("chi_square"),
        sqrt(try_divide(F.sum("term"), F.sum(size))).alias("cramers_v"),
        (get_band_odds(HIGH) / get_band_odds(LOW)).alias("odds_ratio"),
    )


def select_example_comments(
    reviews: DataFrame, lexicon: Lexicon, top_n: int = 3
) -> DataFrame:
    """Select the top distinct comments per band and leaf by matched term count, then shortest.

    A comment in the global top N is also in the top N of every partition that contains it, so only
    each partition's top comments are shuffled.
    """
    keys = ["band", "aspect_id"]
    order_by = [desc("terms"), "length", "comment"]
    term_count = F.size("mentioned") - F.size(
        array_remove("mentioned", col("aspect_id"))
    )
    comments = merge_batch_duplicates(
        reviews.select("band", "comment", "review_id"), ["review_id"]
    )
    candidates = (
        lexicon.distinct()
        .with_mentions(comments)
        .withColumns({"length": length("comment"), "task": spark_partition_id()})
        .withColumn("aspect_id", explode(array_distinct("mentioned")))
        .withColumn("terms", term_count)
    )
    partition_window = Window.partitionBy("aspect_id", "band", "task").orderBy(
        *order_by
    )
    local_top_n = (
        candidates.withColumn("rank", dense_rank().over(partition_window))
        .filter(col("rank") <= top_n)
        .groupBy(*keys, "terms", "length", "comment")
        .agg(F.min("review_id").alias("review_id"))
    )
    global_top_n = top_n_per_group(local_top_n, keys, order_by, top_n)
    return global_top_n.select(*keys, "rank", "review_id", "terms", "comment")


def estimate_reach(
    reviews: DataFrame, lexicon: Lexicon, sketch_bits: int = 14
) -> DataFrame:
    """Count reviews and distinct reviewers and films per aspect, by band and across ``all`` bands.

    Distinct counts are estimated with HyperLogLog sketches, whose size does not grow with the data.
    The default ``sketch_bits`` gives a standard error of 0.8%. Sketches are merged in two stages
    using a salt, so that no task receives a sketch from every other task.
    """
    taxonomy = lexicon.taxonomy
    tagged = with_all_bands(lexicon.with_leaves(reviews))
    discussed_ids = array_distinct(flatten(transform("leaves", taxonomy.credited)))
    # A band's placeholder row has null leaves, so it explodes to every aspect but is not counted.
    aspect_ids = coalesce(discussed_ids, typed_literal(taxonomy.ids, "array<bigint>"))
    sketches = (
        tagged.withColumn("aspect_id", explode(aspect_ids))
        .withColumn("lane", spark_partition_id() % _MERGE_SALT_BUCKETS)
        .groupBy("band", "aspect_id", "lane")
        .agg(
            count("leaves").alias("reviews"),
            hll_sketch_agg("reviewer_id", sketch_bits).alias("reviewers"),
            hll_sketch_agg("film_id", sketch_bits).alias("films"),
        )
    )
    return (
        sketches.withColumn("band", explode(array("band", lit(ALL_BANDS))))
        .groupBy("band", "aspect_id")
        .agg(
            F.sum("reviews").alias("reviews"),
            hll_sketch_estimate(hll_union_agg("reviewers")).alias("reviewers"),
            hll_sketch_estimate(hll_union_agg("films")).alias("films"),
        )
    )


def compute_length_quantiles(
    reviews: DataFrame, lexicon: Lexicon, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute comment length percentiles per band and discussed leaf, in columns such as ``p50``.

    Lengths have low enough cardinality for a full histogram, which is cheaper to merge than a
    quantile sketch and gives exact quantiles.
    """
    keys = ["band", "aspect_id"]
    histogram = (
        lexicon.with_leaves(reviews)
        .withColumn("length", length("comment"))
        .withColumn("aspect_id", explode_once(col("leaves")))
        .groupBy(*keys, "length")
        .count()
    )
    window = Window.partitionBy(*keys)
    review_count = F.sum("count")
    cumulative = histogram.withColumns(
        {
            "so_far": review_count.over(window.orderBy("length")),
            "total": review_count.over(window),
        }
    )

    def compute_quantile(percentile: int) -> Column:
        reaches_percentile = col("so_far") * 100 >= col("total") * percentile
        return F.min(when(reaches_percentile, col("length"))).alias(f"p{percentile}")

    return cumulative.groupBy(*keys).agg(
        review_count.alias("reviews"), *map(compute_quantile, percentiles)
    )


def _count_band_discussions(
    reviews: DataFrame, lexicon: Lexicon, aspect_ids: list[int]
) -> DataFrame:
    """Return ``reviews``, ``band_size`` and the aspect's ``overall_share`` per band and aspect."""
    band_counts = (
        with_all_bands(lexicon.with_leaves(reviews))
        .groupBy("band")
        .agg(
            count("leaves").alias("band_size"),
            count_reviews_per_aspect(lexicon.taxonomy, aspect_ids).alias("reviews"),
        )
    )
    # Only three rows remain, so coalesce to one partition to avoid downstream shuffles.
    counts = explode_by_aspect(band_counts.coalesce(1), aspect_ids, "reviews")
    aspect_window = Window.partitionBy("aspect_id")
    overall_share = try_divide(
        F.sum("reviews").over(aspect_window), F.sum("band_size").over(aspect_window)
    )
    return counts.withColumn("overall_share", overall_share)
