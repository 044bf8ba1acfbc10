"""Totals per group and aspect.

Mentions are partially aggregated per group and leaf before the shuffle. Parent totals, labels and
zero rows are added afterwards, when at most one row per group and leaf remains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    expr,
    inline,
    posexplode_outer,
    struct,
    zeroifnull,
)

from review_aspects.functions.bands import BAND_NAMES, DEFAULT_BANDS, Bands
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.reviews import parse_reviews
from review_aspects.taxonomy import Taxonomy


def report_totals(
    lines: DataFrame, lexicon: Lexicon, bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Run the full analysis on raw lines and return ``band, aspect_id, aspect, label, mentions``."""
    return band_totals(parse_reviews(lines, bands), lexicon).drop("reviews")


def band_totals(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return labelled ``mentions`` for every band and aspect, with the band's ``reviews`` count."""
    counts = count_leaf_mentions(reviews, lexicon, ["band"])
    return roll_up(
        with_all_bands(counts), lexicon.taxonomy, ["band"], ["mentions"], ["reviews"]
    )


def count_leaf_mentions(
    reviews: DataFrame, lexicon: Lexicon, keys: Sequence[str]
) -> DataFrame:
    """Count ``mentions`` per group and leaf, using a null leaf for reviews with no mentions.

    Each review is also counted in the ``reviews`` column of exactly one row of its group.
    """
    mentions = lexicon.with_mentions(reviews).select(
        *keys, posexplode_outer("mentioned").alias("place", "aspect_id")
    )
    return mentions.groupBy(*keys, "aspect_id").agg(
        count("aspect_id").alias("mentions"),
        count_if(zeroifnull("place") == 0).alias("reviews"),
    )


def roll_up(
    leaf_totals: DataFrame,
    taxonomy: Taxonomy,
    keys: Sequence[str],
    measures: Sequence[str],
    group_measures: Sequence[str] = (),
) -> DataFrame:
    """Roll up totals per group and leaf into one labelled row per group and aspect.

    ``measures`` are summed from leaves to parents, with 0 for missing leaves. ``group_measures``
    are summed over the whole group. The input must already be aggregated per group and leaf.
    """
    groups = leaf_totals.groupBy(*keys).agg(
        collect_list(struct("aspect_id", *measures)).alias("leaf_totals"),
        *[zeroifnull(F.sum(name)).alias(name) for name in group_measures],
    )
    members_sql = "filter(leaf_totals, leaf -> array_contains(members, leaf.aspect_id))"
    sums = [
        expr(
            f"aggregate({members_sql}, 0L, (total, leaf) -> total + leaf.{name})"
        ).alias(name)
        for name in measures
    ]
    per_aspect = groups.select("*", inline(taxonomy.to_column()))
    return per_aspect.select(
        *keys, "aspect_id", "aspect", "label", *sums, *group_measures
    )


def densify_band_totals(
    leaf_totals: DataFrame, taxonomy: Taxonomy, leaves_only: bool = False
) -> DataFrame:
    """Roll up and zero-fill leaf totals to one row per ``band`` and aspect (or leaf only)."""
    measures = [
        name for name in leaf_totals.columns if name not in ("band", "aspect_id")
    ]
    dense_totals = roll_up(with_all_bands(leaf_totals), taxonomy, ["band"], measures)
    if leaves_only:
        dense_totals = dense_totals.filter(taxonomy.is_leaf())
    return dense_totals.drop("aspect", "label")


def with_all_bands(df: DataFrame) -> DataFrame:
    """Append a null-filled row per band, so that grouping by band also yields empty bands."""
    values_sql = ", ".join(f"('{name}')" for name in BAND_NAMES)
    bands = df.sparkSession.sql(
        f"SELECT /*+ COALESCE(1) */ * FROM VALUES {values_sql} AS bands(band)"
    )
    return df.unionByName(bands, allowMissingColumns=True)
