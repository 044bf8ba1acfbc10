"""Predict rating bands and aspects from text alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, when

from review_aspects.functions.bands import DEFAULT_BANDS, MIDDLE, Bands
from review_aspects.functions.text import split_clauses
from review_aspects.learning.text_classifier import TextClassifier
from review_aspects.operators.reviews import is_rated_review
from review_aspects.operators.totals import roll_up, with_all_bands
from review_aspects.taxonomy import Taxonomy


def predict_bands(
    df: DataFrame, bands: Bands = DEFAULT_BANDS, hold_out_every: int = 5
) -> DataFrame:
    """Return the typed rows that have a comment, adding ``band`` (if rated) and ``predicted_band``.

    Rows whose ``review_id`` is a multiple of ``hold_out_every`` are flagged ``held_out`` and
    reserved for evaluation. All versions of a review are assigned to the same split.
    """
    commented = df.filter(col("comment") != "").withColumns(
        {
            "band": when(is_rated_review(), bands.of(col("score"))),
            "held_out": _is_held_out("review_id", hold_out_every),
        }
    )
    train_df = commented.filter(col("band").isNotNull() & ~col("held_out"))
    model = TextClassifier.train(train_df, "comment", "band", fallback=MIDDLE)
    return commented.withColumn("predicted_band", model.predict("comment"))


def predict_clause_aspects(
    tagged_clauses: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Return the non-empty tagged clauses with a ``predicted_aspect_id`` (null for no aspect).

    Clauses whose ``clause_id`` is a multiple of ``hold_out_every`` are flagged ``held_out`` and
    excluded from training.
    """
    held_out = _is_held_out("clause_id", hold_out_every)
    tagged = _drop_empty_clauses(tagged_clauses).withColumn("held_out", held_out)
    tagger = train_tagger(tagged.filter(~col("held_out")))
    return tagged.withColumn("predicted_aspect_id", tagger.predict("clause"))


def train_tagger(tagged_clauses: DataFrame) -> TextClassifier:
    """Train a classifier that predicts ``aspect_id`` from ``clause``."""
    return TextClassifier.train(
        _drop_empty_clauses(tagged_clauses), "clause", "aspect_id"
    )


def compute_tagged_totals(
    reviews: DataFrame, tagger: TextClassifier, taxonomy: Taxonomy
) -> DataFrame:
    """Compute labelled band totals, counting each clause tagged with a leaf aspect as a mention."""
    clauses = reviews.select(
        "band", explode(split_clauses(col("comment"))).alias("clause")
    )
    tagged = clauses.select("band", tagger.predict("clause").alias("aspect_id"))
    counts = tagged.groupBy("band", "aspect_id").agg(count("*").alias("mentions"))
    return roll_up(with_all_bands(counts), taxonomy, ["band"], ["mentions"])


def _drop_empty_clauses(tagged_clauses: DataFrame) -> DataFrame:
    return tagged_clauses.filter(col("clause") != "")


def _is_held_out(id_col: str, hold_out_every: int) -> Column:
    return col(id_col) % hold_out_every == 0
