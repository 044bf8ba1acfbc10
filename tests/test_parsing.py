"""Test raw line parsing and rating band assignment. The malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from review_aspects import Bands, in_band, parse_reviews, rated_reviews, rejected_lines
from review_aspects.functions.constants import create_local_df
from review_aspects.functions.lines import parse_review_date
from review_aspects.operators.reviews import split_lines
from review_aspects.session import overridden
from tests.support import make_lines_df, collect_sorted_rows

VALID_LINES = {
    "1,8,t,a": (8, "high", "a"),
    "1,7,t,a": (7, "middle", "a"),
    "1,4,t,a": (4, "middle", "a"),
    "1,3,t,a": (3, "low", "a"),
    "1,0,t,a": (0, "low", "a"),
    "1,08,t,a": (8, "high", "a"),
    "1,99,t,a": (99, "high", "a"),
    "1,8,t,a,,": (8, "high", "a"),
    ",8,,a": (8, "high", "a"),
    "1,8,t, ": (8, "high", " "),
    "1,8,t,a，b": (8, "high", "a，b"),
    '1,8,t,"a\\"': (8, "high", '"a\\"'),
}
REJECTED_LINES = {
    "": "blank",
    ",,,": "blank",
    " ": "too_few_fields",
    "1,8,t,": "too_few_fields",
    "1,8,t,a,b": "too_many_fields",
    '1,8,t,"a,b"': "too_many_fields",
    "1,8,t,,a": "too_many_fields",
    "1,,t,a": "bad_score",
    "1,100,t,a": "bad_score",
    "1,-1,t,a": "bad_score",
    "1,+8,t,a": "bad_score",
    "1, 8,t,a": "bad_score",
    "1,8.5,t,a": "bad_score",
    "1,８,t,a": "bad_score",
    "1,8\u2028,t,a": "bad_score",
    "id,score,time,comment": "bad_score",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_every_line_is_parsed_or_rejected(spark, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        lines_df = make_lines_df(spark, [*VALID_LINES, *REJECTED_LINES]).withColumn(
            "line", col("value")
        )
        parsed = {
            r.line: (r.score, r.band, r.comment)
            for r in parse_reviews(lines_df).collect()
        }
        assert parsed == VALID_LINES
        assert {
            row.value: row.reason for row in rejected_lines(lines_df).collect()
        } == REJECTED_LINES


def test_split_drops_only_trailing_empty_fields(spark):
    assert collect_sorted_rows(
        split_lines(make_lines_df(spark, [",,", "", ",a,,", "a,,c,d,e,,"]))
    ) == [
        (0, None, None, None, None),
        (1, "", None, None, None),
        (2, "", "a", None, None),
        (5, "a", "", "c", "d"),
    ]


def test_custom_thresholds_change_band_assignment(spark):
    lines_df = make_lines_df(spark, [f"1,{score},t,a" for score in range(11)])
    reviews_df = parse_reviews(lines_df, Bands(low_max=1, high_min=9))
    band_sizes = {
        band: in_band(reviews_df, band).count() for band in ("low", "middle", "high")
    }
    assert band_sizes == {"low": 2, "middle": 7, "high": 2}


def test_rejects_overlapping_thresholds_and_unknown_bands(spark):
    with pytest.raises(ValueError, match="below"):
        Bands(low_max=5, high_min=5)
    with pytest.raises(ValueError, match="unknown band"):
        in_band(parse_reviews(make_lines_df(spark, [])), "top")


def test_rated_reviews_require_valid_score_and_non_empty_comment(spark):
    rows = [(0, " "), (99, "a"), (100, "a"), (-1, "a"), (None, "a"), (5, ""), (5, None)]
    reviews_df = create_local_df(spark, rows, "score int, comment string")
    assert collect_sorted_rows(rated_reviews(reviews_df)) == [
        (0, " ", "low"),
        (99, "a", "high"),
    ]


def test_parses_only_valid_dates_in_feed_format(spark):
    dates = {"T16-2-29": date(2016, 2, 29), "T00-01-01": date(2000, 1, 1)}
    dates |= dict.fromkeys(
        ["T15-2-29", "T16-13-1", "2016-07-04", "T16-7-4 ", "T2016-7-4", ""]
    )
    parsed_df = make_lines_df(spark, dates).select(
        "value", parse_review_date(col("value"))
    )
    assert dict(parsed_df.collect()) == dates
