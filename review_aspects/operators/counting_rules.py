"""Band totals under alternative counting rules, for sensitivity analysis of the report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    sort_array,
    trim,
    xxhash64,
)

from review_aspects.functions.arrays import explode_once
from review_aspects.functions.bands import DEFAULT_BANDS, Bands, score_to_band
from review_aspects.functions.constants import typed_literal
from review_aspects.functions.text import digest, normalise_width_and_case
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.reviews import TEN_POINT_SCALE, parse_reviews
from review_aspects.operators.totals import densify_band_totals, roll_up, with_all_bands


def sweep_thresholds(
    reviews: DataFrame, lexicon: Lexicon, max_score: int = TEN_POINT_SCALE
) -> DataFrame:
    """Compute totals for every threshold pair up to ``max_score`` that leaves a middle band.

    Reviews are matched once, and the thresholds are applied to totals pre-aggregated by score.
    """
    threshold_pairs = [
        {"low_max": low_max, "high_min": high_min}
        for high_min in range(max_score + 1)
        for low_max in range(high_min - 1)
    ]
    score_counts = lexicon.mentions(reviews).groupBy("score", "aspect_id").count()
    counts_with_thresholds = with_all_bands(score_counts).select(
        "*",
        inline(
            typed_literal(threshold_pairs, "array<struct<low_max int, high_min int>>")
        ),
    )
    band = coalesce(
        "band", score_to_band(col("score"), col("low_max"), col("high_min"))
    )
    keys = ["low_max", "high_min", "band"]
    totals = (
        counts_with_thresholds.withColumn("band", band)
        .groupBy(*keys, "aspect_id")
        .agg(F.sum("count").alias("mentions"))
    )
    return roll_up(totals, lexicon.taxonomy, keys, ["mentions"]).drop("aspect", "label")


def compute_deduplicated_totals(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute totals over all parsed lines, distinct records and distinct comments.

    Deduplication runs in two stages, so that no task has to hold all the ids of a very common
    comment. Comments are matched first, and only their digests and mentions are shuffled.
    """
    matched = lexicon.with_mentions(reviews).withColumns(
        {"digest": digest(col("comment")), "mentioned": sort_array("mentioned")}
    )
    keys = ["band", "digest", "mentioned"]
    distinct_records = matched.groupBy(
        *keys, "review_id", "score_text", "review_time"
    ).count()
    distinct_comments = distinct_records.groupBy(*keys).agg(
        F.sum("count").alias("lines"), count("*").alias("records")
    )
    return _aggregate_band_totals(
        distinct_comments.withColumn("aspect_id", explode_once(col("mentioned"))),
        lexicon,
        mentions=F.sum("lines"),
        distinct_mentions=F.sum("records"),
        distinct_comment_mentions=count("*"),
    )


def compute_totals_with_commas(
    lines: DataFrame, lexicon: Lexicon, bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Compute strict totals, totals recovered by allowing commas in comments, and their sum."""
    reviews = parse_reviews(lines, bands, allow_commas=True)
    return _aggregate_band_totals(
        lexicon.mentions(reviews.withColumn("recovered", col("comment").contains(","))),
        lexicon,
        strict_mentions=count_if(~col("recovered")),
        recovered_mentions=count_if("recovered"),
        mentions=count("*"),
    )


def compute_occurrence_totals(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute totals counting each lexicon entry once per occurrence instead of once per review."""
    tagged = lexicon.matcher.tag_occurrences(reviews, "comment", "found")
    matches = tagged.withColumn("aspect_id", explode_once(col("found")))
    return _aggregate_band_totals(matches, lexicon, occurrences=count("*"))


def compute_longest_match_totals(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute totals using leftmost-longest term matching on each comment."""
    tagged = lexicon.distinct().matcher.tag_longest(reviews, "comment", "found")
    matches = tagged.withColumn("aspect_id", explode_once(col("found")))
    return _aggregate_band_totals(matches, lexicon, matches=count("*"))


def compute_normalised_totals(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute totals with case and width normalised, and entries trimmed and deduplicated."""
    entries = lexicon.entries.withColumn(
        "term", trim(normalise_width_and_case(col("term")))
    )
    normalised_reviews = reviews.withColumn(
        "comment", normalise_width_and_case(col("comment"))
    )
    mentions = (
        Lexicon(entries, lexicon.taxonomy).distinct().mentions(normalised_reviews)
    )
    return _aggregate_band_totals(mentions, lexicon, mentions=count("*"))


def compute_sampled_totals(
    lines: DataFrame,
    lexicon: Lexicon,
    line_key: Column,
    sampling_factor: int = 10,
    seed: int = 0,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """Compute totals on a random ``1 / sampling_factor`` sample and extrapolate to all lines.

    ``line_key`` must be unique per line, even for duplicate lines. Sampling hashes this key, so it
    is deterministic across clusters and task retries.
    """
    sample = lines.filter(
        pmod(xxhash64(lit(seed), line_key), lit(sampling_factor)) == 0
    )
    mentions = lexicon.mentions(parse_reviews(sample, bands))
    totals = _aggregate_band_totals(mentions, lexicon, sample_mentions=count("*"))
    return totals.withColumn("estimate", col("sample_mentions") * sampling_factor)


def _aggregate_band_totals(
    df: DataFrame, lexicon: Lexicon, **measures: Column
) -> DataFrame:
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return densify_band_totals(
        df.groupBy("band", "aspect_id").agg(*aggregates), lexicon.taxonomy
    )
