"""Compare the broadcast and join matching strategies with naive reference implementations."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from review_aspects.functions.batches.trie import TermTrie
from review_aspects.functions.constants import create_local_df
from review_aspects.operators.matching import (
    MAX_BROADCAST_ENTRIES_KEY,
    build_term_matcher,
)
from review_aspects.session import overridden
from tests.support import get_final_plan, collect_sorted_rows

ALPHABET = "aab 帅😂\x00"


def contained(entries, text):
    return sorted(tag for term, tag in entries if text is not None and term in text)


def repeated(entries, text):
    return sorted(
        tag for term, tag in entries if term for _ in range((text or "").count(term))
    )


def longest(entries, text):
    tags, remaining = [], text or ""
    while remaining:
        longest_term = max(
            (term for term, _ in entries if remaining.startswith(term)),
            key=len,
            default="",
        )
        tags += [tag for term, tag in entries if longest_term and term == longest_term]
        remaining = remaining[len(longest_term) or 1 :]
    return tags


def located(entries, text):
    offsets = range(len(text or ""))
    matches = [
        (start, term, tag)
        for start in offsets
        for term, tag in entries
        if text.startswith(term, start)
    ]
    return sorted(
        (start, start + len(term), tag) for start, term, tag in matches if term
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    terms=st.lists(st.text(ALPHABET, max_size=4), max_size=8, unique=True),
    texts=st.lists(st.none() | st.text(ALPHABET, max_size=14), max_size=6),
    text_type=st.sampled_from([pa.string(), pa.large_string()]),
)
def test_trie_matches_reference(terms, texts, text_type):
    tags = [[i] * (1 + i % 2) for i in range(len(terms))]
    entries = [(term, tag) for term, term_tags in zip(terms, tags) for tag in term_tags]
    trie = TermTrie(terms, pa.array(tags, pa.list_(pa.int32())))
    batch = pa.array(["sliced off", *texts], text_type)[1:]

    for search, reference in [(trie.contained, contained), (trie.repeated, repeated)]:
        actual = search(batch).to_pylist()
        assert list(map(sorted, actual)) == [reference(entries, text) for text in texts]
    assert trie.longest(batch).to_pylist() == [longest(entries, text) for text in texts]
    counts = [
        [contained(entries, text).count(tag) for tag in range(8)] for text in texts
    ]
    assert trie.counted(batch, 8).to_pylist() == counts
    spans = [
        sorted(tuple(match.values()) for match in matches)
        for matches in trie.located(batch).to_pylist()
    ]
    assert spans == [located(entries, text) for text in texts]


@pytest.mark.usefixtures("either_strategy")
def test_matcher_matches_reference(spark):
    rng = random.Random(1)
    terms = sorted(
        {"".join(rng.choices(ALPHABET, k=rng.randint(0, 4))) for _ in range(40)}
    )
    entries = [(term, i % 7) for i, term in enumerate(terms)] * 2
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 30))) for _ in range(150)]
    texts += [None, "", "aaaaa", "aaaaa", "x" * 12_000 + terms[-1]]
    texts_df = create_local_df(spark, enumerate(texts), "id int, text string")
    entries_df = create_local_df(
        spark, [*entries, (None, 0)], "term string, number int"
    )
    matcher = build_term_matcher(entries_df, col("number"))

    def collect_matches(tagged_df):
        return [matches for _, _, matches in collect_sorted_rows(tagged_df)]

    expected = [contained(entries, text) for text in texts]
    assert (
        list(map(sorted, collect_matches(matcher.tag(texts_df, "text", "found"))))
        == expected
    )
    exploded = [(row_id, tag) for row_id, tags in enumerate(expected) for tag in tags]
    assert collect_sorted_rows(matcher.explode(texts_df, "text", "found")) == exploded
    counts = [[tags.count(tag) for tag in range(7)] for tags in expected]
    assert collect_matches(matcher.count_tags(texts_df, "text", "found", 7)) == counts
    occurrences = collect_matches(matcher.tag_occurrences(texts_df, "text", "found"))
    assert list(map(sorted, occurrences)) == [repeated(entries, text) for text in texts]
    longest_matches = collect_matches(matcher.tag_longest(texts_df, "text", "found"))
    assert longest_matches == [longest(entries, text) for text in texts]
    spans = collect_matches(matcher.locate(texts_df, "text", "found"))
    assert list(map(sorted, spans)) == [located(entries, text) for text in texts]


def test_broadcasts_only_dictionaries_within_size_limits(spark):
    def is_broadcast(*terms):
        entries_df = create_local_df(spark, [(term,) for term in terms], "term string")
        return build_term_matcher(entries_df, lit(1)).is_broadcast

    with overridden(spark, {MAX_BROADCAST_ENTRIES_KEY: "20"}):
        assert is_broadcast()
        assert is_broadcast(*"a" * 20, None)
        assert not is_broadcast(*"a" * 21)
        assert is_broadcast("a", "b" * 199)
        assert not is_broadcast("a", "b" * 200)
        assert not is_broadcast(*["a" * 60] * 4)


@pytest.mark.usefixtures("without_broadcast")
def test_join_strategy_splits_skewed_partitions(spark):
    text = when(col("id") % 3 == 0, "男主角好帅").otherwise(col("id").cast("string"))
    skewed_df = spark.range(6_000, numPartitions=8).withColumn("text", text)
    matcher = build_term_matcher(
        create_local_df(spark, [("帅",)], "term string"), col("term")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with overridden(spark, skew_join_conf):
        assert re.search(
            "skew=true.*LeftOuter",
            get_final_plan(matcher.tag(skewed_df, "text", "found")),
        )
