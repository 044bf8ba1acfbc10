"""Lookups between aspect ids and labels. Both directions preserve the row count.

The taxonomy is safe to broadcast because ``Taxonomy`` is limited to ``MAX_ASPECTS`` rows.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from review_aspects.taxonomy import FILM_ASPECTS, Taxonomy


def with_labels(df: DataFrame, taxonomy: Taxonomy = FILM_ASPECTS) -> DataFrame:
    """Add ``aspect, label, parent_id, parent_label`` by ``aspect_id``; null for an unknown id."""
    return df.join(broadcast(taxonomy.to_frame(df.sparkSession)), "aspect_id", "left")


def with_aspect_ids(df: DataFrame, taxonomy: Taxonomy = FILM_ASPECTS) -> DataFrame:
    """Add ``aspect_id`` by ``label``; null for an unknown label."""
    label_counts = Counter(aspect.label for aspect in taxonomy.aspects)
    if duplicate_labels := sorted(
        label for label, count in label_counts.items() if count > 1
    ):
        raise ValueError(
            f"labels shared by several aspects cannot be resolved: {duplicate_labels}"
        )
    id_lookup = taxonomy.to_frame(df.sparkSession).select("label", "aspect_id")
    return df.join(broadcast(id_lookup), "label", "left")
