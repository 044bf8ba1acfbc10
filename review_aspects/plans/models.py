"""Machine learning jobs for the review data."""

from pyspark.sql import DataFrame, SparkSession

from review_aspects.learning import predictions
from review_aspects.learning.clusters import cluster_films
from review_aspects.learning.neighbours import find_nearest_neighbours
from review_aspects.learning.score_model import fit_leaf_weights
from review_aspects.learning.synonyms import propose_synonyms
from review_aspects.learning.topics import summarise_band_topics, learn_word_topics
from review_aspects.operators.films import build_leaf_vectors
from review_aspects.operators.reviews import (
    TEN_POINT_SCALE,
    parse_reviews,
    rated_reviews,
)
from review_aspects.sources.tables import Tables


def similar_films(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each film's ``count`` nearest neighbours by leaf aspect vector."""
    tables = Tables(spark, data_dir)
    vectors_df = build_leaf_vectors(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.withColumnRenamed("film_id", "id"), count
    )
    return neighbours_df.withColumnsRenamed(
        {"id": "film_id", "neighbour": "similar_film_id"}
    )


def film_aspect_clusters(
    spark: SparkSession, data_dir: str, kinds: int = 6
) -> DataFrame:
    """Group films into ``kinds`` clusters by their leaf aspect vectors."""
    tables = Tables(spark, data_dir)
    return cluster_films(
        build_leaf_vectors(rated_reviews(tables["film_reviews"]), tables.lexicon), kinds
    )


def aspect_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the association between mentioning each leaf aspect and the review score."""
    tables = Tables(spark, data_dir)
    reviews_df = rated_reviews(tables["film_reviews"], max_score=TEN_POINT_SCALE)
    return fit_leaf_weights(reviews_df, tables.lexicon)


def band_from_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rating bands from comments, so the report can include unrated reviews."""
    predictions_df = predictions.predict_bands(Tables(spark, data_dir)["film_reviews"])
    return predictions_df.select(
        "review_id", "comment", "band", "held_out", "predicted_band"
    )


def clause_aspect_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on tagged clauses to detect leaf aspects that the dictionaries miss."""
    predictions_df = predictions.predict_clause_aspects(
        Tables(spark, data_dir)["tagged_clauses"]
    )
    return predictions_df.select(
        "clause_id", "aspect_id", "held_out", "predicted_aspect_id"
    )


def learned_aspect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the band-by-aspect report using a trained clause tagger instead of the dictionaries."""
    tables = Tables(spark, data_dir)
    tagger = predictions.train_tagger(tables["tagged_clauses"])
    return predictions.compute_tagged_totals(
        parse_reviews(tables["review_lines"]), tagger, tables.taxonomy
    )


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each band's topics without dictionaries to find aspects missing from the taxonomy."""
    reviews_df = rated_reviews(Tables(spark, data_dir)["film_reviews"])
    return summarise_band_topics(reviews_df, learn_word_topics(reviews_df))


def term_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest synonyms and spelling variants of each dictionary term, learnt from all comments."""
    tables = Tables(spark, data_dir)
    return propose_synonyms(tables["film_reviews"], tables.lexicon)
