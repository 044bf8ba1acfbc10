"""Opinion extraction per film: positive and negative terms linked to their target leaf aspect."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
)

from review_aspects.functions.text import split_clauses
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.matching import build_term_matcher


def extract_opinion_tags(
    reviews: DataFrame,
    lexicon: Lexicon,
    polarity_terms: DataFrame,
    negation_terms: DataFrame,
) -> DataFrame:
    """Return a ``reviews`` count and a ``quote`` per ``film_id, aspect_id, opinion, negated``.

    Each occurrence of a polarity term is assigned to the nearest preceding aspect term in its
    clause, the longest on ties. It is negated if it immediately follows a negation. Reviews are
    deduplicated by id, so edits and duplicates count once. The quote is the shortest clause.
    """
    entry_dfs = [
        lexicon.distinct()
        .entries.groupBy("term")
        .agg(collect_list("aspect_id").alias("leaves")),
        polarity_terms.select("term", col("term").alias("opinion")).distinct(),
        negation_terms.select("term", lit(True).alias("negates")).distinct(),
    ]
    entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entry_dfs
    )
    matcher = build_term_matcher(entries, struct("leaves", "opinion", "negates"))
    clauses = reviews.dropna(subset="film_id").select(
        "film_id", "review_id", explode(split_clauses(col("comment"))).alias("clause")
    )

    def resolve_opinion(opinion: Column) -> Column:
        def to_candidate_target(match: Column) -> Column:
            leaves = match["tag"]["leaves"]
            sort_key = struct(match["end"], -match["start"], leaves.alias("leaves"))
            return when(
                leaves.isNotNull() & (match["end"] <= opinion["start"]), sort_key
            )

        return struct(
            opinion["tag"]["opinion"].alias("opinion"),
            follows_negation(opinion, col("found")).alias("negated"),
            array_max(transform("found", to_candidate_target))["leaves"].alias(
                "leaves"
            ),
        )

    opinions = F.filter("found", lambda match: match["tag"]["opinion"].isNotNull())
    group_keys = ["film_id", "aspect_id", "opinion", "negated"]
    return (
        matcher.locate(clauses, "clause", "found")
        .select(
            "film_id",
            "review_id",
            "clause",
            inline(transform(opinions, resolve_opinion)),
        )
        .withColumn("aspect_id", explode("leaves"))
        .groupBy(*group_keys, "review_id")
        .agg(F.min(struct(length("clause"), "clause")).alias("shortest"))
        .groupBy(*group_keys)
        .agg(count("*").alias("reviews"), F.min("shortest")["clause"].alias("quote"))
    )


def follows_negation(occurrence: Column, matches: Column) -> Column:
    """Return whether any match tagged ``negates`` ends exactly where the occurrence starts."""

    def is_adjacent_negation(match: Column) -> Column:
        return match["tag"]["negates"].isNotNull() & (
            match["end"] == occurrence["start"]
        )

    return exists(matches, is_adjacent_negation)
