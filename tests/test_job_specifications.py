"""Check that each job with an SQL specification returns exactly the same result as that query."""

import sys

import pytest

from review_aspects.plans.catalog import JOBS
from tests.support import assert_same_table, connect_duckdb, parametrize_warehouses

SPECIFICATIONS = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}


def assert_matches_specification(spark, name: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(SPECIFICATIONS[name]).to_arrow_table()
    assert_same_table(JOBS[name](spark, data_dir).toArrow(), expected)


@parametrize_warehouses
@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_job_matches_specification(spark, name, warehouse):
    assert_matches_specification(spark, name, warehouse)


@pytest.mark.parametrize(
    "name",
    [
        "aspect_report",
        "aspect_vector",
        "term_frequency_totals",
        "longest_match_totals",
        "aspect_sentiment",
        "aspect_sentiment_with_negation",
        "film_opinion_tags",
        "term_usage",
        "term_snippets",
        "scored_reviews_upsert",
        "stream_dictionary_switch",
        "stream_distinct_reviews",
    ],
)
@pytest.mark.usefixtures("without_broadcast")
def test_job_matches_specification_without_dictionary_broadcast(spark, name, awkward):
    assert_matches_specification(spark, name, awkward)
