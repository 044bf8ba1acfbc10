"""Tests for language ID using brute-force decoding, synthetic languages and held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from review_aspects.functions.constants import create_local_df
from review_aspects.llm import jobs
from review_aspects.llm.kernels.ragged import lengths_to_offsets
from review_aspects.llm.kernels.viterbi import decode_spans
from review_aspects.llm.language_id import identify_languages, learn_languages
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
)

SYLLABLES = {
    "aa": "ta ri mo ken sul",
    "bb": "zö wüx ßy qé ghz",
    "cy": "да ни ко ру жем",
    "zh": "天 地 人 山 水",
}


def generate_language_sample(lang: str, num_words: int, seed: int = 99) -> str:
    return generate_text(seed, num_words, SYLLABLES[lang]).rstrip(".")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_language_sample(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    rows += [(None, "aa"), ("", "bb"), (generate_language_sample("bb", 5_000), None)]
    return learn_languages(create_local_df(spark, rows, "text string, lang string"))


@pytest.mark.parametrize("penalty", [0, 2, 5])
def test_viterbi_matches_brute_force_optimum(penalty):
    rng = np.random.default_rng(penalty)
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    scores = -rng.integers(0, 6, (3, offsets[-1])).astype(np.float32)
    span_starts, labels = decode_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff(span_starts, append=offsets[-1]))

    def score_path(candidate, start: int) -> float:
        num_switches = sum(prev != curr for prev, curr in pairwise(candidate))
        return (
            sum(scores[label, start + i] for i, label in enumerate(candidate))
            - penalty * num_switches
        )

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(candidate, start)
            for candidate in product(range(3), repeat=end - start)
        )
        assert score_path(path[start:end], start) == best_score


def test_detects_spans_in_mixed_language_text(spark, profiles):
    segments = [
        ("aa", generate_language_sample("aa", 60)),
        ("bb", generate_language_sample("bb", 15)),
        ("cy", generate_language_sample("cy", 1)),
        ("zh", "天地人山水"),
    ]
    text = "😂 " + " - ".join(segment for _, segment in segments)
    (row,) = identify_languages(make_documents(spark, [text]), profiles).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.9


def test_switch_penalty_suppresses_span_for_single_foreign_word(spark, profiles):
    docs = make_documents(
        spark,
        [
            f"{generate_language_sample('aa', 20)} zöwüx {generate_language_sample('aa', 20)}"
        ],
    )
    assert len(identify_languages(docs, profiles).first().spans) == 1
    assert len(identify_languages(docs, profiles, switch_penalty=0).first().spans) == 3


def test_handles_edge_case_rows(spark, profiles):
    long_mixed_text = f"{generate_language_sample('aa', 20_000)} {generate_language_sample('bb', 30_000)}"
    rows = [
        (None, "TARIMO"),
        *enumerate([None, "", "12 😂 ́", "αβγ", long_mixed_text]),
        (4, long_mixed_text),
    ]
    actual = collect_sorted_by_id(
        identify_languages(make_documents_with_ids(spark, rows), profiles)
    )
    assert [row.lang_pred for row in actual] == [
        "aa",
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "bb",
    ]
    assert [row.score for row in actual[1:5]] == [0, 0, 0, 0.25]
    assert identify_languages(make_documents(spark, [None]), profiles).first()[1:] == (
        "und",
        0,
        [],
    )
    assert identify_languages(make_documents(spark, []), profiles).count() == 0


def test_invalid_utf8_bytes_act_as_word_separators(spark, profiles):
    # The invalid byte is injected deliberately for this test.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "'tari' || string(x'FF') || 'moken' AS text"
    )
    assert identify_languages(docs, profiles).first().spans == [("aa", 0, 10)]


def test_predicts_undetermined_without_labelled_examples(spark):
    empty_profiles = learn_languages(
        create_local_df(spark, [("word", None)], "text string, lang string")
    )
    assert (
        identify_languages(make_documents(spark, ["word"]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, corpus):
    predictions = jobs.document_languages(spark, corpus).filter("held_out")
    rows = predictions.join(
        jobs.read_table(spark, corpus, "documents"), "doc_id"
    ).collect()
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.99
    )
