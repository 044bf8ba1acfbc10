"""Count-based word embeddings: words that occur in similar contexts get similar vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    get,
    lit,
    log,
    log1p,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from review_aspects.operators.matching import build_term_matcher
from review_aspects.session import broadcast_if_small, checkpoint


def word_vectors(
    texts: DataFrame,
    words: DataFrame,
    sided: bool = False,
    vector_size: int = 512,
    window_size: int = 2,
    shift: float = 2.0,
) -> DataFrame:
    """Return ``word, vector`` for the ``words`` with informative contexts in the ``clause`` column.

    Each word is represented by its shifted positive pointwise mutual information (PMI) with every
    word within ``window_size`` tokens (Levy and Goldberg, 2014). Signed feature hashing reduces
    these contexts to ``vector_size`` dimensions while approximately preserving cosine similarity
    (Weinberger et al., 2009). This takes one counting pass and is deterministic.

    With ``sided``, left and right contexts are separate features. This favours interchangeable
    words over words that only share a topic.
    """
    left_context = "'<' || first" if sided else "first"
    pairs = (
        _count_ordered_pairs(texts, words, window_size)
        .selectExpr(
            f"stack(2, first, second, second, {left_context}) AS (word, context)",
            "count",
        )
        .groupBy("word", "context")
        .agg(F.sum("count").alias("count"))
    )
    pairs = checkpoint(pairs)
    word_totals = checkpoint(pairs.groupBy("word").agg(F.sum("count").alias("total")))
    context_totals = pairs.groupBy("context").agg(F.sum("count").alias("context_total"))
    expected = (
        col("total") / word_totals.agg(F.sum("total")).scalar() * col("context_total")
    )
    # Down-weight chance co-occurrences of rare words: apply add-one smoothing to the ratio and
    # weight each pair by its log count.
    weighted_pmi = log((col("count") + 1) / (shift * expected + 1)) * log1p("count")
    sign = when(xxhash64("context") < 0, -1).otherwise(1)
    return (
        pairs.join(broadcast_if_small(checkpoint(context_totals)), "context")
        .join(broadcast_if_small(word_totals), "word")
        .withColumn("value", weighted_pmi)
        .filter(col("value") > 0)
        .groupBy("word", pmod(F.hash("context"), lit(vector_size)).alias("slot"))
        .agg(
            F.sum((sign * col("value")).cast("decimal(18, 9)"))
            .cast("double")
            .alias("value")
        )
        .filter(col("value") != 0)
        .groupBy("word")
        .agg(sort_array(collect_list(struct("slot", "value"))).alias("filled"))
        .select("word", _to_dense_vector(col("filled"), vector_size).alias("vector"))
    )


def _count_ordered_pairs(
    texts: DataFrame, words: DataFrame, window_size: int
) -> DataFrame:
    """Count how often one word follows another within ``window_size`` tokens.

    Returns ``first, second, count``. Pairs are aggregated by the words' 64-bit hashes, so only the
    distinct pairs are joined back to their text.
    """
    terms = checkpoint(words.selectExpr("word AS term", "xxhash64(word) AS id"))
    tokens = build_term_matcher(terms, col("id")).tag_longest(texts, "clause", "ids")
    following_id = explode(F.slice("ids", col("place") + 2, window_size))
    term_lookup = broadcast_if_small(terms.distinct())
    return (
        tokens.select("ids", posexplode_outer("ids").alias("place", "first_id"))
        .select("first_id", following_id.alias("second_id"))
        .groupBy("first_id", "second_id")
        .count()
        .join(term_lookup.toDF("first", "first_id"), "first_id")
        .join(term_lookup.toDF("second", "second_id"), "second_id")
        .select("first", "second", "count")
    )


def _to_dense_vector(sparse_entries: Column, size: int) -> Column:
    """Convert a non-empty ``slot, value`` array, in ascending slot order, to a dense vector."""

    def with_leading_zeros(entry: Column, index: Column) -> Column:
        gap = entry.slot - coalesce(get(sparse_entries, index - 1).slot, lit(-1)) - 1
        return array_append(array_repeat(lit(0.0), gap), entry.value)

    trailing_zeros = array_repeat(
        lit(0.0), size - 1 - element_at(sparse_entries, -1).slot
    )
    return concat(
        flatten(transform(sparse_entries, with_leading_zeros)), trailing_zeros
    )
