"""Check job output against hand-calculated results for synthetic reviews."""

import math
from datetime import date

import pytest

from review_aspects.plans.catalog import JOBS
from tests.support import collect_sorted_rows
from tests.warehouse import july_timestamp, write_warehouse

TERMS = [(18, "配乐"), (3, "导演")]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[job_name](
                spark, write_warehouse(tmp_path, aspect_terms=TERMS, **tables)
            )
        )

    return run_job


def reviews(
    copies: int, comment: str, score: int = 9, film: int = 7, day: int = 1
) -> list[tuple]:
    return [
        (1, film, None, score, july_timestamp(day), comment, july_timestamp(99))
    ] * copies


def test_term_precision_reports_manually_tagged_leaf_aspect(run):
    tags = [
        ("配乐好", 18),
        ("配乐配乐", 18),
        ("导演选的配乐", None),
        ("导演写的", 4),
        ("导演改的", 4),
    ]
    rows = run(
        "term_precision", tagged_clauses=[(n, *tag) for n, tag in enumerate(tags)]
    )
    assert rows == [
        (3, "导演", 3, 0, 0.0, 4),
        (18, "配乐", 3, 2, pytest.approx(2 / 3), 18),
    ]


def test_association_for_aspect_overrepresented_in_high_score_band(run):
    high_band = reviews(3, "配乐") + reviews(1, "还行")
    low_band = reviews(1, "配乐", score=1) + reviews(3, "还行", score=1)
    stats_by_aspect = {
        row[0]: row[1:]
        for row in run("aspect_band_association", film_reviews=high_band + low_band)
    }
    # Each cell of the 2x2 contingency table has an expected count of 2 and deviates by 1.
    assert stats_by_aspect[18] == pytest.approx(
        (4, 4 * 1 / 2, math.sqrt(2 / 8), (3.5 / 1.5) / (1.5 / 3.5))
    )
    assert stats_by_aspect[3] == (0, None, None, 1.0)


def test_spike_must_exceed_four_times_the_trailing_28_day_mean(run):
    def make_film_reviews(
        film_id: int, baseline_count: int, baseline_day: int
    ) -> list[tuple]:
        return reviews(
            baseline_count, "配乐", film=film_id, day=baseline_day
        ) + reviews(3, "配乐", film=film_id, day=30)

    rows = run(
        "film_aspect_spikes",
        film_reviews=make_film_reviews(1, 20, 2)
        + make_film_reviews(2, 21, 2)
        + make_film_reviews(3, 21, 1),
    )
    assert [row for row in rows if row[2] == date(2016, 7, 30)] == [
        (1, 18, date(2016, 7, 30), 3, 20),
        (3, 18, date(2016, 7, 30), 3, 0),
    ]


def test_feed_quality_counts_duplicates_on_their_arrival_date(run):
    first_day = [
        "1,9,T16-7-1,好",
        "1,9,T16-7-1,好",
        "2,9,T16-6-24,好",
        "3,9,T16-2-30,好",
        "坏行",
    ]
    second_day = ["2,9,T16-6-24,好", "坏行 "]
    lines = [(1, july_timestamp(1), line) for line in first_day] + [
        (2, july_timestamp(2), line) for line in second_day
    ]
    assert run("daily_feed_quality", review_lines=lines) == [
        (date(2016, 7, 1), 5, 4, 1, 1, 0),
        (date(2016, 7, 2), 2, 1, 1, 0, 1),
    ]
