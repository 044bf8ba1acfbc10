"""Clause-level sentiment for each leaf aspect.

Both operators count, per band and leaf, the ``positive_clauses``, ``negative_clauses`` and
``neutral_clauses``. They differ in how they compute the polarity of a clause.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from review_aspects.functions.arrays import explode_once
from review_aspects.functions.geometry import element_sum
from review_aspects.functions.text import split_clauses
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.matching import build_term_matcher
from review_aspects.operators.opinions import follows_negation
from review_aspects.operators.totals import densify_band_totals


def clause_sentiment(
    reviews: DataFrame, lexicon: Lexicon, polarity_terms: DataFrame
) -> DataFrame:
    """Count clauses by polarity: the number of distinct positive terms minus negative ones.

    Aspect and polarity terms share one matcher, so each clause is scanned once.
    """
    term_polarities = _get_term_polarities(polarity_terms)
    entries = lexicon.distinct().entries.unionByName(
        term_polarities, allowMissingColumns=True
    )
    matcher = build_term_matcher(
        entries, struct("aspect_id", zeroifnull("tone").alias("tone"))
    )
    tagged = matcher.tag(_explode_clauses(reviews), "clause", "found")
    return _count_sentiments(
        tagged, lexicon, array_distinct("found.aspect_id"), col("found.tone")
    )


def clause_sentiment_with_negation(
    reviews: DataFrame,
    lexicon: Lexicon,
    polarity_terms: DataFrame,
    negation_terms: DataFrame,
) -> DataFrame:
    """Like ``clause_sentiment``, but invert the polarity of a term directly after a negation.

    A term counts at most once non-negated and once negated, so without negations the two agree.
    """
    entry_dfs = [
        lexicon.distinct().entries,
        _get_term_polarities(polarity_terms),
        negation_terms.select("term", lit(True).alias("negates")).distinct(),
    ]
    entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entry_dfs
    )
    matcher = build_term_matcher(
        entries, struct("aspect_id", "term", "tone", "negates")
    )

    def flag_negation(match: Column) -> Column:
        is_negated = follows_negation(match, col("found"))
        return struct(match["tag"].alias("tag"), is_negated.alias("negated"))

    def get_polarity(opinion: Column) -> Column:
        return when(opinion["negated"], -1).otherwise(1) * opinion["tag"]["tone"]

    opinions = F.filter("found", lambda match: match["tag"]["tone"].isNotNull())
    polarities = transform(
        array_distinct(transform(opinions, flag_negation)), get_polarity
    )
    leaves = array_distinct(array_compact("found.tag.aspect_id"))
    tagged = matcher.locate(_explode_clauses(reviews), "clause", "found")
    return _count_sentiments(tagged, lexicon, leaves, polarities)


def _get_term_polarities(polarity_terms: DataFrame) -> DataFrame:
    """Return the distinct non-empty terms, with a ``tone`` of 1 (positive) or -1 (negative)."""
    polarity = col("polarity")
    sign = (
        when(polarity == "positive", 1).when(polarity == "negative", -1).alias("tone")
    )
    return (
        polarity_terms.filter(col("term") != "")
        .select("term", sign)
        .dropna()
        .distinct()
    )


def _explode_clauses(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "band", explode(split_clauses(col("comment"))).alias("clause")
    )


def _count_sentiments(
    tagged: DataFrame, lexicon: Lexicon, leaves: Column, polarities: Column
) -> DataFrame:
    scored_clauses = tagged.withColumn("tone", element_sum(polarities)).withColumn(
        "aspect_id", explode_once(leaves)
    )
    polarity = col("tone")
    counts = scored_clauses.groupBy("band", "aspect_id").agg(
        count_if(polarity > 0).alias("positive_clauses"),
        count_if(polarity < 0).alias("negative_clauses"),
        count_if(polarity == 0).alias("neutral_clauses"),
    )
    return densify_band_totals(counts, lexicon.taxonomy, leaves_only=True)
