"""Repeatable k-means, and the kinds of film that it finds."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, when

from review_aspects.functions.geometry import distance, divide_elements, element_sum
from review_aspects.session import checkpoint

_POINTS_PER_TASK = 50_000
_ROUNDING_TOLERANCE = 1e-12


def k_means(
    points: DataFrame, key: str, vector: str, k: int, seed: int = 0
) -> DataFrame:
    """Adds each point's ``cluster``, below ``k``, and its ``distance`` from the cluster's mean.

    All clusters are used if there are that many distinct points. Seeding samples rows by position,
    so the points are first laid out by their unique ``key``; a rerun then agrees on any cluster.
    """
    points = checkpoint(points)
    size = points.count()
    if size == 0:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    laid_out = points.repartition(
        math.ceil(size / _POINTS_PER_TASK), key
    ).sortWithinPartitions(key)
    features = laid_out.withColumn("features", array_to_vector(col(vector)))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=k, seed=seed, maxIter=50, predictionCol="cluster", solver="row"
    ).fit(features)
    assigned = model.transform(features)

    used = {
        cluster for cluster, members in enumerate(model.summary.clusterSizes) if members
    }
    for spare in sorted(set(range(k)) - used):
        outlier = (
            _with_centroid_distance(assigned, vector)
            .orderBy(desc("distance"), key)
            .first()
        )
        if outlier.distance < _ROUNDING_TOLERANCE:
            break
        moved = when(col(vector) == lit(outlier[vector]), spare).otherwise(
            col("cluster")
        )
        assigned = assigned.withColumn("cluster", moved)
    return _with_centroid_distance(assigned, vector).select(
        *points.columns, "cluster", "distance"
    )


def cluster_films(leaf_vectors: DataFrame, kinds: int = 6) -> DataFrame:
    """Clusters films by their ``profile``: their counts per leaf, scaled to sum to 1."""
    vector = col("vector")
    profile = divide_elements(vector, element_sum(vector)).alias("profile")
    return k_means(
        leaf_vectors.select("film_id", "reviews", profile), "film_id", "profile", kinds
    )


def _with_centroid_distance(assigned: DataFrame, vector: str) -> DataFrame:
    mean = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    one_row_per_cluster = assigned.groupBy("cluster").agg(mean)
    return assigned.join(broadcast(one_row_per_cluster), "cluster").withColumn(
        "distance", distance(col(vector), col("mean"))
    )
