"""Aspect co-occurrence counts and frequent itemset mining."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    asc_nulls_first,
    col,
    count,
    explode,
    expr,
    first,
    size,
)

from review_aspects.functions.arrays import explode_with_null_row
from review_aspects.functions.constants import typed_literal
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.vectors import explode_by_aspect, count_reviews_per_aspect
from review_aspects.session import checkpoint


def count_cooccurrences(
    reviews: DataFrame, lexicon: Lexicon, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute each group's leaf co-occurrence matrix, with one row per ``leaf``.

    Each row has the number of ``reviews`` that discuss its leaf, a ``together`` vector counting how
    many of those discuss each leaf, and any extra ``aggregates`` over them. The row with a null
    leaf holds the totals for the whole group. Leaf pairs are never materialised.
    """
    taxonomy = lexicon.taxonomy
    exploded = lexicon.with_leaves(reviews).withColumn(
        "leaf", explode_with_null_row(col("leaves"))
    )
    return exploded.groupBy(*keys, "leaf").agg(
        count("*").alias("reviews"),
        count_reviews_per_aspect(taxonomy, taxonomy.leaf_ids).alias("together"),
        *aggregates,
    )


def count_leaf_pairs(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute joint and marginal review counts and lift for each band and pair of leaves."""
    band_window = Window.partitionBy("band").orderBy(asc_nulls_first("leaf"))
    matrix = count_cooccurrences(reviews, lexicon, ["band"]).select(
        "band",
        col("leaf").alias("aspect_a"),
        col("reviews").alias("reviews_a"),
        "together",
        first("together").over(band_window).alias("reviews_b"),
        first("reviews").over(band_window).alias("band_size"),
    )
    pairs = explode_by_aspect(
        matrix, lexicon.taxonomy.leaf_ids, "together", "reviews_b"
    )
    joint_count = col("together")
    lift = (joint_count.cast("double") * col("band_size")) / expr(
        "double(reviews_a) * reviews_b"
    )
    return pairs.filter(
        (col("aspect_a") < col("aspect_id")) & (joint_count > 0)
    ).select(
        "band",
        "aspect_a",
        col("aspect_id").alias("aspect_b"),
        joint_count.alias("reviews"),
        "reviews_a",
        "reviews_b",
        lift.alias("lift"),
    )


def mine_frequent_itemsets(
    reviews: DataFrame,
    lexicon: Lexicon,
    min_reviews: int = 10,
    support_denominator: int = 500,
) -> DataFrame:
    """Find the sets of leaves that co-occur in at least ``min_reviews`` of a band's reviews and in
    at least ``1 / support_denominator`` of them.

    Reviews are scanned once and aggregated into weighted baskets, one per band and distinct set of
    leaves. Itemsets grow by one leaf per level and infrequent ones are pruned, so a long review
    that mentions every leaf is never expanded into all its subsets.
    """
    baskets = checkpoint(lexicon.with_leaves(reviews).groupBy("band", "leaves").count())
    band_sizes = dict(baskets.groupBy("band").sum("count").collect())
    band_size = typed_literal(band_sizes, "map<string, bigint>")[col("band")]
    support = col("reviews")
    is_frequent = (support >= max(min_reviews, 1)) & (
        support * support_denominator >= band_size
    )

    # Each row pairs a basket with one frequent itemset it contains, starting with the empty set.
    basket_itemsets = baskets.withColumn("aspect_ids", array().cast("array<bigint>"))
    keys, levels = ["band", "aspect_ids"], []
    while True:
        counts = (
            _extend_itemsets(basket_itemsets)
            .groupBy(*keys)
            .agg(F.sum("count").alias("reviews"))
        )
        levels.append(checkpoint(counts.filter(is_frequent)))
        if levels[-1].isEmpty():
            return reduce(DataFrame.unionByName, levels).withColumn(
                "share", support / band_size
            )
        basket_itemsets = checkpoint(
            _extend_itemsets(basket_itemsets).join(levels[-1], keys, "semi")
        )


def _extend_itemsets(basket_itemsets: DataFrame) -> DataFrame:
    """Generate candidates by extending each itemset with each higher leaf id in its basket."""
    itemset, leaf = col("aspect_ids"), col("leaf")
    return (
        basket_itemsets.withColumn("leaf", explode("leaves"))
        .filter((size(itemset) == 0) | (leaf > array_max(itemset)))
        .withColumn("aspect_ids", array_append(itemset, leaf))
        .drop("leaf")
    )
