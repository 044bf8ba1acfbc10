"""Test that approximate aggregates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from review_aspects.plans.bands import approx_aspect_reach, approx_length_quantiles
from review_aspects.plans.counting_rules import sampled_aspect_report
from review_aspects.plans.sql_terms import LINE_CTES
from review_aspects.session import overridden
from tests import brute_force
from tests.support import (
    connect_duckdb,
    parametrize_warehouses,
    collect_sorted_rows,
    read_table_rows,
)
from tests.warehouse import july_timestamp, write_warehouse


@parametrize_warehouses
def test_approx_reach_is_within_error_bounds(spark, warehouse):
    reviews_by_group = defaultdict(list)
    for review in brute_force.rated_reviews(warehouse):
        parents = {brute_force.parent_of(warehouse)[leaf] for leaf in review.leaves}
        for aspect_id in review.leaves | parents:
            reviews_by_group[review.band, aspect_id].append(review)
            reviews_by_group["all", aspect_id].append(review)
    rows = approx_aspect_reach(spark, warehouse).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 4 * len(read_table_rows(warehouse, "aspects"))
    )
    for row in rows:
        reviews = reviews_by_group[row.band, row.aspect_id]
        assert row.reviews == len(reviews)
        for estimate, column in (
            (row.reviewers, "reviewer_id"),
            (row.films, "film_id"),
        ):
            exact_count = len({getattr(review, column) for review in reviews} - {None})
            assert abs(estimate - exact_count) <= min(
                exact_count, max(0.05 * exact_count, 2)
            )


@parametrize_warehouses
def test_approx_length_quantiles_are_within_error_bounds(spark, warehouse):
    lengths_by_group = defaultdict(list)
    for review in brute_force.rated_reviews(warehouse):
        for leaf in review.leaves:
            lengths_by_group[review.band, leaf].append(len(review.comment))
    rows = approx_length_quantiles(spark, warehouse).collect()
    assert Counter(row[:3] for row in rows) == {
        (*key, len(group)): 1 for key, group in lengths_by_group.items()
    }
    for row in rows:
        lengths = lengths_by_group[row.band, row.aspect_id]
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in lengths
            assert (
                sum(n < value for n in lengths) <= (quantile + 0.01) * len(lengths) + 1
            )
            assert (
                sum(n <= value for n in lengths) >= (quantile - 0.01) * len(lengths) - 1
            )


@parametrize_warehouses
def test_sampled_totals_are_deterministic_and_within_error_bounds(spark, warehouse):
    exact_rows = connect_duckdb(warehouse).sql(f"""{LINE_CTES}
        SELECT band, aspect_id, coalesce(sum(n), 0), coalesce(sum(n * n), 0)
        FROM grid
        LEFT JOIN (SELECT row_id, band, aspect_id, count(*) AS n FROM mentions GROUP BY ALL)
          USING (band, aspect_id)
        GROUP BY ALL ORDER BY ALL""").fetchall()
    rows = collect_sorted_rows(sampled_aspect_report(spark, warehouse))
    for (*key, sample_count, estimate), (*expected_key, total, sum_of_squares) in zip(
        rows, exact_rows, strict=True
    ):
        assert key == expected_key
        assert estimate == 10 * sample_count
        assert abs(estimate - total) <= 18 * math.sqrt(sum_of_squares)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert collect_sorted_rows(sampled_aspect_report(spark, warehouse)) == rows


def test_duplicate_lines_are_sampled_independently(spark, tmp_path):
    lines = [(1, july_timestamp(1), "1,9,t,配乐")] * 20_000
    data_dir = write_warehouse(
        tmp_path, review_lines=lines, aspect_terms=[(18, "配乐")]
    )
    music_df = sampled_aspect_report(spark, data_dir).filter(
        "band = 'high' AND aspect_id = 18"
    )
    assert music_df.first().estimate == pytest.approx(20_000, rel=0.1)
