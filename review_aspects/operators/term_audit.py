"""Audits of dictionary term usage, coverage and accuracy against review text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_union,
    col,
    count_if,
    desc,
    equal_null,
    explode,
    greatest,
    instr,
    length,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from review_aspects.functions.arrays import explode_once
from review_aspects.functions.bands import HIGH, LOW, MIDDLE
from review_aspects.operators.lexicon import Lexicon, build_edition_matcher
from review_aspects.operators.matching import build_term_matcher
from review_aspects.operators.ranking import top_n_per_group
from review_aspects.operators.totals import densify_band_totals, roll_up


def compute_term_usage(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return usage per leaf and distinct term, including unused terms: its entry count in the leaf
    (``copies``), the number of ``leaves`` that list it, and its review count per band.
    """
    entry_counts = (
        lexicon.entries.groupBy("aspect_id", "term")
        .agg(F.count("*").alias("copies"))
        .withColumn("leaves", F.count("*").over(Window.partitionBy("term")))
    )
    terms = lexicon.entries.select("term").distinct()
    matches = build_term_matcher(terms, col("term")).explode(reviews, "comment", "term")
    band_columns = {band: f"{band}_reviews" for band in (LOW, MIDDLE, HIGH)}
    review_counts = matches.groupBy("term").agg(
        *[
            count_if(col("band") == band).alias(name)
            for band, name in band_columns.items()
        ]
    )
    return entry_counts.join(review_counts, "term", "left").select(
        *entry_counts.columns,
        *[zeroifnull(name).alias(name) for name in band_columns.values()],
    )


def get_top_terms(reviews: DataFrame, lexicon: Lexicon, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` terms by review count for each band and leaf."""
    matches = _explode_matches(reviews, lexicon)
    counts = matches.groupBy("band", "aspect_id", "term").agg(
        F.count("*").alias("reviews")
    )
    top_terms = top_n_per_group(
        counts, ["band", "aspect_id"], [desc("reviews"), "term"], top_n
    )
    return top_terms.select("band", "aspect_id", "rank", "term", "reviews")


def find_redundant_terms(
    reviews: DataFrame, lexicon: Lexicon, min_reviews: int = 5, min_percent: int = 90
) -> DataFrame:
    """Find terms that co-occur with a same-leaf term in at least ``min_percent`` of their reviews.

    Reviews are first aggregated into distinct term combinations per leaf. Pairs are generated only
    within those, so the number of pairs is bounded by the dictionaries rather than the feed size.
    """
    leaf_id = col("aspect_id")
    leaf_terms = F.filter("matches", lambda match: match.aspect_id == leaf_id).term
    combinations = (
        lexicon.with_matches(reviews.select("comment"))
        .withColumn("aspect_id", explode(array_distinct("matches.aspect_id")))
        .groupBy(leaf_id, sort_array(leaf_terms).alias("terms"))
        .count()
    )
    pairs = (
        combinations.withColumn("term", explode_once(col("terms")))
        .withColumn("covered_by", explode_once(col("terms")))
        .groupBy(leaf_id, "term", "covered_by")
        .agg(F.sum("count").alias("shared_reviews"))
    )
    # A term's self-pair counts all of its reviews, so the maximum pair count is the term's total.
    term_window = Window.partitionBy(leaf_id, "term")
    pairs = pairs.withColumn("reviews", F.max("shared_reviews").over(term_window))
    total = col("reviews")
    shared = col("shared_reviews")
    return pairs.filter(
        (col("term") != col("covered_by"))
        & (total >= min_reviews)
        & (shared * 100 >= total * min_percent)
    ).select(
        leaf_id, "term", "covered_by", total, shared, (shared / total).alias("share")
    )


def extract_snippets(
    reviews: DataFrame, lexicon: Lexicon, context_chars: int = 10
) -> DataFrame:
    """Return one row per review, leaf and matched term, with the term's first ``position`` and a
    ``snippet`` that includes up to ``context_chars`` characters on either side."""
    position = col("position")
    start = greatest(position - context_chars, lit(1))
    end = position + length("term") + context_chars
    return (
        _explode_matches(reviews, lexicon)
        .withColumn("position", instr("comment", col("term")))
        .withColumn("snippet", substr("comment", start, end - start))
        .drop("comment")
    )


def compute_coverage(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute review count, share and mean length per band and number of matched ``leaves``."""
    groups = (
        lexicon.with_leaves(reviews)
        .groupBy("band", size("leaves").alias("leaves"))
        .agg(
            F.count("*").alias("reviews"), F.sum(length("comment")).alias("characters")
        )
    )
    review_count = col("reviews")
    return groups.select(
        "band",
        "leaves",
        review_count,
        (review_count / F.sum(review_count).over(Window.partitionBy("band"))).alias(
            "share"
        ),
        (col("characters") / review_count).alias("mean_length"),
    )


def compute_precision_recall(
    labelled_clauses: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute precision and recall per leaf on clauses manually labelled with an ``aspect_id``."""
    taxonomy = lexicon.taxonomy
    examples = labelled_clauses.filter(col("clause") != "").withColumnRenamed(
        "aspect_id", "truth"
    )
    clause_aspects = lexicon.with_leaves(examples, "clause").withColumn(
        "aspect_id", explode(array_union("leaves", array("truth")))
    )
    leaf_id = col("aspect_id")
    is_actual = leaf_id == col("truth")
    is_predicted = array_contains("leaves", leaf_id)
    counts = (
        clause_aspects.filter(taxonomy.is_leaf())
        .groupBy(leaf_id)
        .agg(
            count_if(is_actual).alias("tagged"),
            count_if(is_predicted).alias("matched"),
            count_if(is_actual & is_predicted).alias("correct"),
        )
    )
    measures = ["tagged", "matched", "correct"]
    return (
        roll_up(counts, taxonomy, [], measures)
        .filter(taxonomy.is_leaf())
        .select(
            leaf_id,
            *measures,
            try_divide("correct", "matched").alias("precision"),
            try_divide("correct", "tagged").alias("recall"),
        )
    )


def compute_precision_by_term(
    labelled_clauses: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute precision per leaf and matched term on manually labelled clauses.

    ``usual_aspect_id`` is the most frequent label (null for no aspect). Ties go to the term's leaf.
    """
    examples = labelled_clauses.select("clause", col("aspect_id").alias("truth"))
    label_counts = (
        _explode_matches(examples, lexicon, "clause")
        .groupBy("aspect_id", "term", "truth")
        .count()
    )
    count = col("count")
    is_mismatch = ~equal_null("truth", "aspect_id")
    correct_count = F.sum(when(is_mismatch, 0).otherwise(count))
    return label_counts.groupBy("aspect_id", "term").agg(
        F.sum(count).alias("matched"),
        correct_count.alias("correct"),
        (correct_count / F.sum(count)).alias("precision"),
        min_by("truth", struct(-count, is_mismatch, "truth")).alias("usual_aspect_id"),
    )


def compute_change_impact(reviews: DataFrame, old: Lexicon, new: Lexicon) -> DataFrame:
    """Count old and new mentions, and reviews whose mention count changed, per band and leaf.

    Both lexicon editions are matched in one pass, so comparing a review's counts needs no join.
    """
    matched = build_edition_matcher({"old": old, "new": new}).tag(
        reviews, "comment", "found"
    )
    review_leaves = matched.select(
        "band",
        F.filter("found", lambda tag: tag.edition == "old").aspect_id.alias("old"),
        F.filter("found", lambda tag: tag.edition == "new").aspect_id.alias("new"),
    ).withColumn("aspect_id", explode(array_union("old", "new")))

    def count_mentions(edition: str) -> Column:
        return size(edition) - size(array_remove(edition, col("aspect_id")))

    counts = review_leaves.groupBy("band", "aspect_id").agg(
        F.sum(count_mentions("old")).alias("old_mentions"),
        F.sum(count_mentions("new")).alias("new_mentions"),
        count_if(count_mentions("old") != count_mentions("new")).alias(
            "changed_reviews"
        ),
    )
    return densify_band_totals(counts, old.taxonomy, leaves_only=True)


def _explode_matches(
    reviews: DataFrame, lexicon: Lexicon, text_col: str = "comment"
) -> DataFrame:
    matches = lexicon.with_matches(reviews, text_col).withColumn(
        "match", explode_once(col("matches"))
    )
    return matches.select(*reviews.columns, "match.*")
