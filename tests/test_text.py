"""Tests for clause splitting, n-gram extraction, text normalisation and phrase counting."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from review_aspects.functions import text
from review_aspects.functions.batches.characters import split_batch
from review_aspects.functions.constants import create_local_df
from review_aspects.operators.phrases import (
    NON_NUL_CHARACTERS,
    HAN_CHARACTERS,
    count_phrases,
)
from tests.support import collect_sorted_rows


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def test_clauses_are_untrimmed_and_never_empty(spark):
    assert evaluate_column(spark, text.split_clauses(lit("，好 。！a、b\nc; ?"))) == [
        "好 ",
        "a、b\nc",
        " ",
    ]


def test_ngrams_overlap_and_stop_at_non_han_characters(spark):
    ngrams = evaluate_column(
        spark, text.extract_han_ngrams(lit("好好好看a看😂看"), [2, 3])
    )
    assert sorted(ngrams) == sorted(["好好", "好看", "好好好", "好好看"])


def test_substrings_respect_code_point_boundaries(spark):
    substrings = evaluate_column(
        spark, text.extract_substrings(lit("😂\n😂"), [0, 1, 2, 4])
    )
    assert sorted(substrings) == sorted(["", "😂", "\n", "😂\n", "\n😂"])


def test_normalisation_changes_only_width_and_ascii_case(spark):
    assert (
        evaluate_column(
            spark, text.normalise_width_and_case(lit("ＢＧm，３D～ÉΩ\u3000"))
        )
        == "bgm,3d~ÉΩ\u3000"
    )


def test_occurrences_do_not_overlap(spark):
    assert (
        evaluate_column(spark, text.count_occurrences(lit("哈哈哈哈哈"), lit("哈哈")))
        == 2
    )


def test_batches_are_split_only_at_text_boundaries():
    texts = pa.array(["aaa", None, "b" * 20, "c", "dddd"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in split_batch(texts, 5)
    ] == [
        ["aaa", None],
        ["b" * 20, "c"],
        ["dddd"],
    ]


@pytest.mark.parametrize("alphabet", [HAN_CHARACTERS, NON_NUL_CHARACTERS])
def test_phrase_counts_match_brute_force(spark, alphabet, monkeypatch):
    monkeypatch.setattr("review_aspects.operators.phrases.CHARACTERS_AT_ONCE", 50)
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("好好看a😂\x00", k=rng.randint(0, 9))) for _ in range(200)
    ]
    rows = [
        (doc, rng.sample([7, None, -1], rng.randint(0, 3))) for doc in [*texts, None]
    ]
    expected = Counter()
    for doc, labels in rows:
        doc = doc or ""
        ngrams = {
            doc[start : start + n]
            for n in (0, 1, 3)
            for start in range(len(doc) - n + 1)
        }
        valid_ngrams = [
            ngram for ngram in ngrams if all(ord(char) in alphabet for char in ngram)
        ]
        expected.update(
            (ngram, label) for ngram in valid_ngrams for label in [*labels, "any"]
        )

    df = create_local_df(spark, rows, "text string, labels array<bigint>")
    assert collect_sorted_rows(
        count_phrases(df, "text", (0, 1, 3), "labels", [7, None, -1], alphabet)
    ) == [
        (
            ngram,
            expected[ngram, "any"],
            [expected[ngram, label] for label in (7, None, -1)],
        )
        for ngram in sorted({ngram for ngram, _ in expected})
    ]
