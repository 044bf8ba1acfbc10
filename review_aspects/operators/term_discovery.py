"""Discovery of phrases that are missing from the dictionaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    desc,
    exists,
    explode,
    get,
    lit,
    size,
    when,
)

from review_aspects.functions.arrays import explode_with_null_row
from review_aspects.functions.geometry import element_sum
from review_aspects.functions.text import split_clauses, extract_han_ngrams
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.matching import TermMatcher, build_term_matcher
from review_aspects.operators.phrases import count_phrases
from review_aspects.operators.ranking import top_n_per_group
from review_aspects.operators.vectors import explode_by_aspect, sum_vectors
from review_aspects.session import checkpoint, ensure_min_partitions
from review_aspects.taxonomy import Taxonomy


def find_candidate_phrases(
    reviews: DataFrame,
    lexicon: Lexicon,
    top_n: int = 20,
    min_shared: int = 3,
    smoothing: int = 20,
) -> DataFrame:
    """Return the ``top_n`` phrases from unmatched clauses most strongly associated with each leaf.

    ``strength`` is the share of a phrase's reviews that discuss the leaf, with ``smoothing`` added
    to the denominator so that rare phrases do not rank highly by chance.
    """
    taxonomy = lexicon.taxonomy
    unmatched = F.filter(
        split_clauses(col("comment")),
        lambda clause: ~exists("matches", lambda match: clause.contains(match.term)),
    )
    matched = lexicon.with_matches(ensure_min_partitions(reviews.select("comment")))
    leaves = array_distinct("matches.aspect_id")
    phrase_counts = (
        count_phrases(
            matched, array_join(unmatched, " "), (2, 3, 4), leaves, taxonomy.leaf_ids
        )
        .toDF("phrase", "reviews", "shared_reviews")
        .filter(col("reviews") >= min_shared)
    )
    shared_reviews = col("shared_reviews")
    candidates = (
        explode_by_aspect(phrase_counts, taxonomy.leaf_ids, "shared_reviews")
        .filter(shared_reviews >= min_shared)
        .withColumn("strength", shared_reviews / (col("reviews") + smoothing))
    )
    ranked = top_n_per_group(
        candidates, ["aspect_id"], [desc("strength"), "phrase"], top_n
    )
    return ranked.select(
        "aspect_id", "rank", "phrase", "reviews", "shared_reviews", "strength"
    )


def find_unmatched_phrases(
    reviews: DataFrame, lexicon: Lexicon, support_divisor: int = 100
) -> DataFrame:
    """Find character bigrams in at least ``1 / support_divisor`` of the reviews matching no leaf.

    Counts are partially aggregated before the shuffle, and the character set bounds the number of
    distinct bigrams. That makes exact counts about as cheap as a sketch.
    """
    # Filtering on the leaves would match every comment twice; a null array yields no rows instead.
    phrases = when(size("leaves") == 0, extract_han_ngrams(col("comment"), [2]))
    counts = checkpoint(
        lexicon.with_leaves(reviews)
        .select(explode_with_null_row(phrases).alias("phrase"))
        .groupBy("phrase")
        .agg(count("*").alias("reviews"))
    )
    unmatched_count = counts.filter(col("phrase").isNull()).select("reviews").scalar()
    return (
        counts.dropna(subset="phrase")
        .withColumn("unmatched_reviews", unmatched_count)
        .filter(col("reviews") * support_divisor >= col("unmatched_reviews"))
    )


def propagate_labels(
    comments: DataFrame,
    lexicon: Lexicon,
    max_rounds: int = 5,
    min_clauses: int = 5,
    min_percent: int = 90,
) -> DataFrame:
    """Propagate labels to unmatched clauses through the phrases they share with labelled clauses.

    Distinct clauses that match exactly one leaf are the seed set. A character bigram predicts a
    leaf if it occurs in at least ``min_clauses`` labelled clauses and at least ``min_percent`` of
    them have that leaf. An unlabelled clause whose predictions agree is assigned that leaf and
    contributes to the label counts in later rounds.
    Returns ``clause, aspect_id, round_no`` for the clauses labelled in this way.

    Each round builds a matcher from the predictive phrases, so unlabelled clauses are tagged
    without a shuffle, and the counts are updated incrementally from newly labelled clauses only.
    """
    taxonomy = lexicon.taxonomy
    has_one_leaf = size("leaves") == 1
    clauses = comments.select(
        explode(split_clauses(col("comment"))).alias("clause")
    ).distinct()
    tagged = checkpoint(lexicon.with_leaves(clauses, "clause"))
    unlabelled = tagged.filter(size("leaves") == 0)
    label_counts = _count_phrase_labels(tagged.filter(has_one_leaf), taxonomy)
    propagated = tagged.limit(0).withColumn("round_no", lit(0))
    for round_no in range(1, max_rounds + 1):
        label_counts = checkpoint(label_counts)
        matcher = _build_phrase_matcher(
            label_counts, taxonomy, min_clauses, min_percent
        )
        tagged = matcher.tag(unlabelled.select("clause"), "clause", "leaves")
        tagged = checkpoint(tagged.withColumn("leaves", array_distinct("leaves")))
        labelled = tagged.filter(has_one_leaf)
        unlabelled = tagged.filter(~has_one_leaf)
        if labelled.isEmpty():
            break
        propagated = propagated.unionByName(
            labelled.withColumn("round_no", lit(round_no))
        )
        all_counts = label_counts.unionByName(_count_phrase_labels(labelled, taxonomy))
        label_counts = all_counts.groupBy("term").agg(
            sum_vectors("votes", len(taxonomy.leaf_ids))
        )
    return propagated.select("clause", get("leaves", 0).alias("aspect_id"), "round_no")


def _count_phrase_labels(labelled: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return each phrase as ``term``, with its vector of clause counts per leaf as ``votes``."""
    counts = count_phrases(labelled, "clause", [2], "leaves", taxonomy.leaf_ids)
    return counts.selectExpr("phrase AS term", "by_label AS votes")


def _build_phrase_matcher(
    label_counts: DataFrame, taxonomy: Taxonomy, min_clauses: int, min_percent: int
) -> TermMatcher:
    """Build a matcher that tags text with the leaves predicted by its phrases."""
    total = col("total")
    frequent = label_counts.withColumn("total", element_sum(col("votes"))).filter(
        total >= min_clauses
    )
    is_confident = col("votes") * 100 >= total * min_percent
    predictive_phrases = explode_by_aspect(frequent, taxonomy.leaf_ids, "votes").filter(
        is_confident
    )
    return build_term_matcher(predictive_phrases, col("aspect_id"))
