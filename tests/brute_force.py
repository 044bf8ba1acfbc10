"""Pure Python reference implementations for jobs that have no SQL specification."""

import re
from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import numpy as np

from tests.support import read_table_rows


def score_to_band(score: int) -> str:
    return "high" if score >= 8 else "middle" if score > 3 else "low"


def split_clauses(comment: str) -> list[str]:
    return [clause for clause in re.split("[，。！？；,!?;]", comment) if clause]


@cache
def parent_of(data_dir: str) -> dict[int, int]:
    """Map each leaf aspect ID to its parent ID, ordered by leaf ID."""
    leaves = [
        row
        for row in read_table_rows(data_dir, "aspects")
        if row["parent_id"] is not None
    ]
    return dict(sorted((leaf["aspect_id"], leaf["parent_id"]) for leaf in leaves))


@cache
def entries(data_dir: str) -> list[tuple[int, str]]:
    rows = [
        (row["aspect_id"], row["term"])
        for row in read_table_rows(data_dir, "aspect_terms")
    ]
    return [
        (leaf, term)
        for leaf, term in rows
        if leaf in parent_of(data_dir) and term is not None
    ]


def find_matches(data_dir: str, text: str) -> set[tuple[int, str]]:
    return {(leaf, term) for leaf, term in entries(data_dir) if term and term in text}


@cache
def rated_reviews(data_dir: str, max_score: int = 99) -> list[SimpleNamespace]:
    """Return the rated ``film_reviews`` rows with ``band``, ``terms`` and ``leaves`` added."""
    reviews = []
    for row in read_table_rows(data_dir, "film_reviews"):
        if (
            row["comment"]
            and row["score"] is not None
            and 0 <= row["score"] <= max_score
        ):
            matches = find_matches(data_dir, row["comment"])
            leaves = {leaf for leaf, _ in matches}
            terms = {term for _, term in matches}
            band = score_to_band(row["score"])
            reviews.append(
                SimpleNamespace(**row, band=band, leaves=leaves, terms=terms)
            )
    return reviews


def build_film_vectors(data_dir: str) -> dict[int, tuple[int, np.ndarray]]:
    """Count reviews that mention a leaf, in total and per leaf, for films with at least ten."""
    by_film = defaultdict(list)
    for review in rated_reviews(data_dir):
        if review.film_id is not None and review.leaves:
            by_film[review.film_id].append(
                [leaf in review.leaves for leaf in parent_of(data_dir)]
            )
    return {
        film: (len(rows), np.sum(rows, axis=0))
        for film, rows in by_film.items()
        if len(rows) >= 10
    }
