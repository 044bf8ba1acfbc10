"""Unsupervised topic discovery in comments, without a lexicon."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    lit,
    sort_array,
    struct,
)

from review_aspects.functions.arrays import explode_with_null_row
from review_aspects.functions.geometry import divide_elements, norm
from review_aspects.learning.clusters import k_means
from review_aspects.learning.vocabulary import discover_words, extract_distinct_clauses
from review_aspects.learning.word_vectors import word_vectors
from review_aspects.operators.matching import build_term_matcher
from review_aspects.operators.ranking import top_n_per_group
from review_aspects.session import checkpoint, ensure_min_partitions


def learn_word_topics(comments: DataFrame, num_topics: int = 32) -> DataFrame:
    """Cluster words into topics and return ``word, topic, coherence``.

    Comments are too short for a document-level topic model, so a topic is a cluster of word
    vectors (Sia, Dalmia and Mielke, 2020). Coherence is the mean pairwise cosine similarity of a
    topic's words, or 1 for a single-word topic.
    """
    clauses = extract_distinct_clauses(comments)
    vectors = word_vectors(clauses, discover_words(clauses))
    unit_vectors = vectors.withColumn(
        "vector", divide_elements(col("vector"), norm(col("vector")))
    )
    word_topics = k_means(unit_vectors, "word", "vector", num_topics).withColumnRenamed(
        "cluster", "topic"
    )

    topic_window = Window.partitionBy("topic")
    topic_size = count("*").over(topic_window)
    # For unit vectors, the sample variance is 1 minus the mean pairwise cosine similarity.
    coherence = 1 - F.sum(col("distance") ** 2).over(topic_window) / greatest(
        topic_size - 1, lit(1)
    )
    return checkpoint(word_topics.select("word", "topic", coherence.alias("coherence")))


def summarise_band_topics(
    reviews: DataFrame, word_topics: DataFrame, top_words: int = 10
) -> DataFrame:
    """Summarise each band using the topics from ``learn_word_topics``, which all bands share.

    Returns one row per band and topic with its most frequent ``words``, the number of ``reviews``
    that mention it, their ``share`` of the band, the ``lift`` relative to all bands, and the
    topic's ``coherence``.
    """
    counts = checkpoint(_count_reviews(reviews, word_topics))
    keys = ["band", "topic"]
    review_count = col("reviews")

    word_counts = counts.dropna(subset="word").drop("topic").join(word_topics, "word")
    topic_keywords = (
        top_n_per_group(word_counts, keys, [desc(review_count), "word"], top_words)
        .groupBy(*keys, "coherence")
        .agg(sort_array(collect_list(struct("rank", "word"))).word.alias("words"))
    )
    band_sizes = counts.filter("topic IS NULL AND word IS NULL").selectExpr(
        "band", "reviews size"
    )
    total_reviews = band_sizes.agg(F.sum("size")).scalar()
    share = review_count / col("size")
    lift = share * total_reviews / F.sum(review_count).over(Window.partitionBy("topic"))
    return (
        topic_keywords.join(counts, keys)
        .join(band_sizes, "band")
        .select(
            *keys,
            "words",
            review_count,
            share.alias("share"),
            lift.alias("lift"),
            "coherence"
        )
    )


def _count_reviews(reviews: DataFrame, word_topics: DataFrame) -> DataFrame:
    """Count each band's reviews per ``word``, per ``topic`` and in total; unused keys are null."""
    # Key words by their 64-bit hash and topics by their number, so one array can hold both.
    terms = word_topics.selectExpr("word AS term", "topic", "xxhash64(word) AS id")
    matcher = build_term_matcher(terms, struct("topic", "id"))
    keys = concat(array_distinct("found.id"), array_distinct("found.topic"))
    key_lookup = terms.selectExpr(
        "stack(2, id, int(null), term, bigint(topic), topic, string(null)) AS (key, topic, word)"
    )
    return (
        matcher.tag_longest(
            ensure_min_partitions(reviews.select("band", "comment")), "comment", "found"
        )
        .select("band", explode_with_null_row(keys).alias("key"))
        .groupBy("band", "key")
        .agg(count("*").alias("reviews"))
        .join(key_lookup.distinct(), "key", "left")
        .select("band", "topic", "word", "reviews")
    )
