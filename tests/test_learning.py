"""Validate models against exact search, closed-form results, held-out rows and synthetic data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from review_aspects.functions.constants import create_local_df
from review_aspects.learning.clusters import k_means
from review_aspects.learning.neighbours import find_nearest_neighbours
from review_aspects.learning.predictions import predict_bands, predict_clause_aspects
from review_aspects.plans import models
from review_aspects.session import overridden
from review_aspects.sources.tables import Tables
from tests import brute_force
from tests.support import parametrize_warehouses, collect_sorted_rows, read_table_rows
from tests.warehouse import july_timestamp, write_warehouse


def compute_gaps_to_exact_search(
    rows: list[tuple], vectors: dict[int, np.ndarray], top_k: int = 5
) -> np.ndarray:
    """Validate the neighbour rows and return each row's cosine similarity gap to exact search."""
    index_by_key = {key: index for index, key in enumerate(vectors)}
    top_k = min(top_k, len(vectors) - 1)
    assert [row[:2] for row in rows] == [
        (k, r + 1) for k in sorted(vectors) for r in range(top_k)
    ]
    assert len(
        {(key, neighbour) for key, _, neighbour, _ in rows if key != neighbour}
    ) == len(rows)
    if not rows:
        return np.zeros(1)
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    sorted_cosines = -np.sort(-cosines, axis=1)
    actual = np.array([row[3] for row in rows])
    assert actual == pytest.approx(
        [cosines[index_by_key[row[0]], index_by_key[row[2]]] for row in rows]
    )
    assert (np.diff(actual.reshape(-1, top_k)) <= 0).all()
    return (
        np.array(
            [sorted_cosines[index_by_key[key], rank - 1] for key, rank, _, _ in rows]
        )
        - actual
    )


def make_vectors_df(spark, vectors: dict[int, np.ndarray]):
    rows = [(key, list(map(float, vector))) for key, vector in vectors.items()]
    return create_local_df(spark, rows, "id bigint, vector array<double>")


@parametrize_warehouses
def test_similar_films(spark, warehouse):
    vectors = {
        film: vector
        for film, (_, vector) in brute_force.build_film_vectors(warehouse).items()
    }
    rows = collect_sorted_rows(models.similar_films(spark, warehouse))
    assert np.mean(compute_gaps_to_exact_search(rows, vectors) <= 0.02) >= 0.95


@pytest.mark.parametrize("dimensions", [6, 19])
def test_neighbour_search_handles_duplicate_vectors(spark, dimensions, monkeypatch):
    monkeypatch.setattr("review_aspects.learning.neighbours._VISITS_PER_TASK", 300)
    rng = np.random.default_rng(dimensions)
    vectors = dict(
        enumerate(rng.multinomial(30, rng.dirichlet([0.6] * dimensions, 2_400)))
    )
    vectors |= dict.fromkeys(range(0, 2_400, 3), vectors[0])
    vectors_df = make_vectors_df(spark, vectors)
    assert (
        np.mean(
            compute_gaps_to_exact_search(
                collect_sorted_rows(find_nearest_neighbours(vectors_df, 5)), vectors
            )
            <= 0.02
        )
        >= 0.99
    )
    exact_df = find_nearest_neighbours(vectors_df, 5, tolerance=0, reach=1)
    assert (
        compute_gaps_to_exact_search(collect_sorted_rows(exact_df), vectors).max()
        < 1e-9
    )


@pytest.mark.parametrize("size", [1, 2, 7])
def test_neighbour_search_handles_small_sets_of_orthogonal_vectors(spark, size):
    vectors = dict(enumerate(np.eye(size)))
    rows = collect_sorted_rows(
        find_nearest_neighbours(make_vectors_df(spark, vectors), 5)
    )
    assert compute_gaps_to_exact_search(rows, vectors).max() == 0


def test_neighbour_search_handles_rounding_error_in_parallel_vectors(spark):
    vectors = {scale: np.array([1, 3, 7, 0]) * scale for scale in range(1, 400)}
    vectors[0] = np.array([0, 1, 0, 5])
    rows = collect_sorted_rows(
        find_nearest_neighbours(make_vectors_df(spark, vectors), 5)
    )
    assert compute_gaps_to_exact_search(rows, vectors).max() < 1e-9


@pytest.mark.parametrize("warehouse", ["ordinary", "awkward"], indirect=True)
def test_film_clusters(spark, warehouse):
    films = brute_force.build_film_vectors(warehouse)
    rows = sorted(models.film_aspect_clusters(spark, warehouse).collect())
    assert [row[:2] for row in rows] == sorted(
        (film, count) for film, (count, _) in films.items()
    )
    profiles = np.array([r.profile for r in rows])
    clusters = np.array([r.cluster for r in rows])
    counts = np.array([films[row.film_id][1] for row in rows])
    assert profiles == pytest.approx(counts / counts.sum(axis=1, keepdims=True))
    assert set(clusters) == set(range(6))

    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, conf_overrides):
        assert sorted(models.film_aspect_clusters(spark, warehouse).collect()) == rows


@pytest.mark.parametrize("distinct", [0, 1, 4, 6])
def test_cluster_count_matches_distinct_point_count(spark, distinct):
    points = [np.array([1_000.0**-n, 1]) for n in range(distinct - 2)] + [
        *np.eye(2)[:distinct] * 5
    ]
    points_df = make_vectors_df(spark, dict(enumerate(points + points[:1] * 200)))
    assert (
        k_means(points_df, "id", "vector", 6).select("cluster").distinct().count()
        == distinct
    )


@parametrize_warehouses
def test_score_weights_minimise_ridge_loss(spark, warehouse):
    reviews = brute_force.rated_reviews(warehouse, max_score=10)
    rows = sorted(models.aspect_score_drivers(spark, warehouse).collect())
    assert [row.aspect_id for row in rows] == list(
        brute_force.parent_of(warehouse)
    ) * bool(reviews)
    if reviews:
        design_matrix = np.array(
            [[row.aspect_id in r.leaves for row in rows] for r in reviews], float
        )
        weights, (intercept,) = np.array([r.weight for r in rows]), {
            r.intercept for r in rows
        }
        errors = (
            intercept + design_matrix @ weights - [review.score for review in reviews]
        )
        assert [row.reviews for row in rows] == list(design_matrix.sum(axis=0))
        assert errors.mean() == pytest.approx(0, abs=1e-9)
        assert design_matrix.T @ errors / len(
            reviews
        ) + 0.001 * weights == pytest.approx(0, abs=1e-9)


@parametrize_warehouses
def test_predicts_band_for_every_row_with_a_comment(spark, warehouse):
    rows = models.band_from_comment(spark, warehouse).collect()
    reviews = [
        row for row in read_table_rows(warehouse, "film_reviews") if row["comment"]
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        (r["review_id"], r["comment"]) for r in reviews
    )
    expected_bands = sorted(
        (r.review_id, r.band) for r in brute_force.rated_reviews(warehouse)
    )
    assert (
        sorted((row.review_id, row.band) for row in rows if row.band) == expected_bands
    )
    assert all(row.held_out == (row.review_id % 5 == 0) for row in rows)
    assert {row.predicted_band for row in rows} <= {"high", "middle", "low"}
    assert len({(r.comment, r.predicted_band) for r in rows}) == len(
        {r.comment for r in rows}
    )


def test_band_predictions_are_accurate_without_label_leakage(spark, ordinary):
    reviews_df = Tables(spark, ordinary)["film_reviews"]
    predictions_df = predict_bands(reviews_df)
    held_out = predictions_df.filter("held_out AND band IS NOT NULL").collect()
    assert np.mean([row.band == row.predicted_band for row in held_out]) >= 0.7

    perturbed_df = reviews_df.withColumn(
        "score", expr("if(review_id % 5 = 0, 0, score)")
    ).repartition(3)
    columns = ["review_id", "comment", "predicted_band"]
    assert collect_sorted_rows(
        predict_bands(perturbed_df).select(columns)
    ) == collect_sorted_rows(predictions_df.select(columns))


def test_predicts_middle_band_without_training_data(spark):
    unrated_df = create_local_df(
        spark, [(1, None, "好")], "review_id bigint, score int, comment string"
    )
    assert predict_bands(unrated_df).first().predicted_band == "middle"


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_clause_tagger_accuracy_on_held_out_clauses(spark, data_root, scale, accuracy):
    tagged_df = models.clause_aspect_tagger(spark, str(data_root / scale))
    held_out = tagged_df.filter("held_out").collect()
    assert (
        np.mean([row.aspect_id == row.predicted_aspect_id for row in held_out])
        >= accuracy
    )


def test_clause_tagger_predicts_only_training_classes(spark, awkward):
    tagged_df = Tables(spark, awkward)["tagged_clauses"]
    perturbed_df = tagged_df.withColumn(
        "aspect_id", expr("if(clause_id % 5 = 0, 1234, aspect_id)")
    )
    rows = predict_clause_aspects(perturbed_df).collect()
    assert len(rows) == tagged_df.filter("clause <> ''").count()
    assert {r.predicted_aspect_id for r in rows} <= {
        r.aspect_id for r in rows if not r.held_out
    }


def test_learned_report_generalises_to_unseen_clauses(spark, tmp_path):
    examples = [("配乐动听", 18), ("旋律好听", 18), ("导演用心", 3), (None, 3)]
    examples += [("周末路过", None), ("周末下雨", None)]
    lines = ["1,9,t,真动听。周末去看，旋律", "2,1,t,这导演", "坏行"]
    data_dir = write_warehouse(
        tmp_path,
        tagged_clauses=[
            (clause_id, *example) for clause_id, example in enumerate(examples)
        ],
        review_lines=[(1, july_timestamp(1), line) for line in lines],
    )
    rows = models.learned_aspect_report(spark, data_dir).collect()
    assert len(rows) == 72
    assert {(row.band, row.aspect): row.mentions for row in rows if row.mentions} == {
        ("high", "music"): 2,
        ("high", "audiovisual"): 2,
        ("low", "director"): 1,
        ("low", "production"): 1,
    }


def test_synonyms_recover_removed_dictionary_terms(spark, ordinary, tmp_path):
    removed = {
        "执导": 3,
        "剧本": 4,
        "氛围": 6,
        "情节": 10,
        "结尾": 11,
        "打斗": 15,
        "剪辑": 17,
        "音乐": 18,
    }
    terms = [
        (leaf, term)
        for leaf, term in brute_force.entries(ordinary)
        if not any(word in term for word in removed)
    ]
    reviews = [tuple(row.values()) for row in read_table_rows(ordinary, "film_reviews")]
    data_dir = write_warehouse(tmp_path, film_reviews=reviews, aspect_terms=terms)
    rows = models.term_synonyms(spark, data_dir).collect()

    for word, leaf in removed.items():
        candidates = [row for row in rows if row.synonym == word]
        assert max(candidates, key=lambda row: row.similarity).aspect_id == leaf
    assert ("BGM", "bgm", "variant") in {
        (row.term, row.synonym, row.kind) for row in rows
    }
    assert not {row.synonym for row in rows} & {term for _, term in terms}
    assert len({row[:3] for row in rows}) == len(rows)


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    # Synthetic vocabulary and reviews: each clause samples its words from one of eight topics.
    rng = random.Random(3)
    chars = iter(map(chr, range(0x5000, 0x6000)))
    topics = [[next(chars) + next(chars) for _ in range(30)] for _ in range(8)]
    reviews = []
    for review_id in range(3_000):
        topic = rng.randrange(8)
        comment = " ".join(rng.sample(topics[topic], 4))
        reviews.append(
            (review_id, 1, None, 9 if topic else 1, None, comment, july_timestamp(1))
        )
    reviews += [
        (0, None, None, 5, None, comment, july_timestamp(1))
        for comment in [None, "", "。", "😂"]
    ]
    rows = models.comment_topics(
        spark, write_warehouse(tmp_path, film_reviews=reviews)
    ).collect()

    topic_by_word = {word: i for i, words in enumerate(topics) for word in words}
    low_count = sum(review[3] == 1 for review in reviews)
    band_sizes = {"low": low_count, "high": 3_000 - low_count}
    total_reviews = 3_002
    topics_by_band = defaultdict(set)
    for row in rows:
        (topic,) = {topic_by_word[word] for word in row.words}
        topics_by_band[row.band].add(topic)
        assert row.share == pytest.approx(row.reviews / band_sizes[row.band])
        assert row.lift == pytest.approx(total_reviews / band_sizes[row.band])
        assert 0.5 < row.coherence < 1 if len(row.words) > 1 else row.coherence == 1
    assert topics_by_band == {"low": {0}, "high": set(range(1, 8))}


@pytest.mark.parametrize("warehouse", ["awkward", "no_reviews"], indirect=True)
@pytest.mark.parametrize("job", [models.comment_topics, models.term_synonyms])
def test_word_models_handle_small_or_empty_corpus(spark, warehouse, job):
    assert all(None not in row for row in job(spark, warehouse).collect())
