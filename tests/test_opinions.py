"""Test sentiment jobs on hand-labelled synthetic reviews, and polarity learning from ratings."""

from collections import Counter

import pytest

from review_aspects.plans import bands
from review_aspects.plans.opinions import film_opinion_tags, polarity_lexicon_build
from tests.support import parametrize_warehouses, collect_sorted_rows, read_table_rows
from tests.warehouse import july_timestamp, write_warehouse

DICTIONARIES = {
    "aspect_terms": [
        (18, "配乐"),
        (18, "配乐"),
        (20, "男主角"),
        (23, "主角"),
        (21, "主角"),
        (14, "视听"),
    ],
    "polarity_terms": [
        ("好", "positive"),
        ("好好", "positive"),
        ("烂", "negative"),
        ("", "negative"),
    ],
    "negation_terms": [("不",), ("并不",), ("",), (None,)],
}


def write_opinion_warehouse(
    tmp_path, *reviews: tuple[int, int | None, str], **tables
) -> str:
    rows = [
        (review_id, film_id, None, 9, None, comment, july_timestamp(1))
        for review_id, film_id, comment in reviews
    ]
    return write_warehouse(tmp_path, film_reviews=rows, **DICTIONARIES | tables)


def test_opinion_is_assigned_to_nearest_longest_preceding_aspect_term(spark, tmp_path):
    data_dir = write_opinion_warehouse(
        tmp_path,
        (1, 7, "配乐和男主角都不烂，烂在配乐"),
        (1, 7, "男主角并不烂"),
        (2, 7, "男主角也不烂!视听好"),
        (3, 7, "女主角好好好"),
        (4, None, "配乐好"),
    )
    assert collect_sorted_rows(film_opinion_tags(spark, data_dir)) == [
        (7, 20, "烂", True, 2, "男主角也不烂"),
        *[
            (7, leaf, term, False, 1, "女主角好好好")
            for leaf in (21, 23)
            for term in ("好", "好好")
        ],
    ]


@pytest.mark.parametrize(
    ("clause", "tones"),
    [
        ("配乐好呀好但烂", (0, 0, 1)),
        ("配乐并不烂", (1, 0, 0)),
        ("配乐不好", (0, 1, 0)),
        ("配乐好不好", (0, 0, 1)),
    ],
)
def test_plain_and_negated_forms_of_a_term_each_count_once(
    spark, tmp_path, clause, tones
):
    counts_df = bands.aspect_sentiment_with_negation(
        spark, write_opinion_warehouse(tmp_path, (1, 7, clause))
    )
    assert [row for row in collect_sorted_rows(counts_df) if any(row[2:])] == [
        ("high", 18, *tones)
    ]


def test_sentiment_jobs_match_without_negation_terms(spark, tmp_path):
    data_dir = write_opinion_warehouse(
        tmp_path, (1, 7, "配乐好好好但烂，主角不好"), negation_terms=[]
    )
    baseline_df = bands.aspect_sentiment(spark, data_dir)
    assert collect_sorted_rows(
        bands.aspect_sentiment_with_negation(spark, data_dir)
    ) == collect_sorted_rows(baseline_df)


@parametrize_warehouses
def test_learned_lexicon_assigns_polarity_and_recovers_known_terms(
    spark, warehouse, tmp_path
):
    reviews = [r for r in read_table_rows(warehouse, "film_reviews") if r["comment"]]
    high_comments, low_comments = (
        {r["comment"] for r in reviews if r["score"] in scores}
        for scores in (range(8, 100), range(4))
    )

    def compute_term_stats(term: str) -> tuple:
        high_count, low_count = (
            sum(term in comment for comment in band)
            for band in (high_comments, low_comments)
        )
        ratio = (
            (high_count + 1)
            / (len(high_comments) + 2)
            / ((low_count + 1) / (len(low_comments) + 2))
        )
        polarity = "positive" if ratio >= 4 else "negative" if ratio <= 0.25 else None
        return (
            polarity if high_count + low_count >= 20 else None,
            high_count,
            low_count,
            pytest.approx(ratio),
        )

    known_terms = {
        tuple(row.values())
        for row in read_table_rows(warehouse, "polarity_terms")
        if row["term"]
    }
    rows = polarity_lexicon_build(spark, warehouse, str(tmp_path)).collect()
    for row in rows:
        assert row[1:] == (*compute_term_stats(row.term), row[:2] in known_terms)
        assert [
            r for r in rows if r.polarity == row.polarity and r.term in row.term
        ] == [row]
    for polarity in ("positive", "negative"):
        content = "".join(
            file.read_text("utf-8") for file in (tmp_path / polarity).glob("part-*")
        )
        assert Counter(content.splitlines()) == Counter(
            r.term for r in rows if r.polarity == polarity
        )
    expected = {
        (term, polarity)
        for term, polarity in known_terms
        if compute_term_stats(term)[0] == polarity
    }
    assert len(expected) < 20 or len(expected & {row[:2] for row in rows}) >= 0.7 * len(
        expected
    )
