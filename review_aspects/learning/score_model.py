"""Ridge regression of a review's score on the leaf aspects it mentions."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_aspects.functions.constants import create_local_df
from review_aspects.operators.aspect_sets import count_cooccurrences
from review_aspects.operators.lexicon import Lexicon

_SCHEMA = "aspect_id bigint, reviews bigint, weight double, intercept double"


def fit_leaf_weights(
    reviews: DataFrame, lexicon: Lexicon, penalty: float = 0.001
) -> DataFrame:
    """Fit an intercept and a regression coefficient (``weight``, in score points) per leaf aspect.

    Minimises the mean squared error plus ``penalty`` times the sum of squared weights. The normal
    equations, with one row per leaf and one for the intercept, are aggregated in a single pass
    using exact integer arithmetic.
    """
    leaf_ids = lexicon.taxonomy.leaf_ids
    cooccurrences = count_cooccurrences(
        reviews, lexicon, [], F.sum("score").alias("points")
    ).collect()
    if not cooccurrences:
        return create_local_df(reviews.sparkSession, [], _SCHEMA)

    feature_ids = [None, *leaf_ids]
    gram = np.zeros((len(feature_ids), len(feature_ids)), np.int64)
    score_sums = np.zeros(len(feature_ids))
    for row in cooccurrences:
        index = feature_ids.index(row.leaf)
        gram[index], score_sums[index] = [row.reviews, *row.together], row.points
    total_reviews, *review_counts = gram[0].tolist()
    ridge = np.diag([0.0] + [penalty * total_reviews] * len(leaf_ids))
    intercept, *weights = np.linalg.solve(gram + ridge, score_sums).tolist()
    rows = [
        (*leaf, intercept)
        for leaf in zip(leaf_ids, review_counts, weights, strict=True)
    ]
    return create_local_df(reviews.sparkSession, rows, _SCHEMA)
