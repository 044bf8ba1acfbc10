"""Tests for benchmark contamination detection. The questions and their variants are synthetic."""

import re

from review_aspects.functions.constants import create_local_df
from review_aspects.llm import jobs
from review_aspects.llm.decontamination import (
    find_benchmark_matches,
    flag_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
)
from tests.support import read_table_rows

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the shop and {1} walks {3} {5} to the park. "
    "How much further does {6} walk than {7}, if the way back is also {8} {9}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "Bob", 12, 7, "km", "km", "Ann", "Bob", 12, "km"
)
SHORT_QUESTION = "what colour is a ripe banana"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "the end"),
    (4, None),
    (5, "1 km Ann " * 9),
]


def collect_contamination_flags(spark, docs, items=BENCHMARK_ITEMS) -> list:
    benchmark = create_local_df(spark, items, "item_id bigint, text string")
    return collect_sorted_by_id(
        flag_contamination(docs, find_benchmark_matches(docs, benchmark))
    )


def test_flags_copies_and_variants_with_consistent_substitutions(spark):
    consistent_variant = QUESTION_TEMPLATE.format(
        "Mary Lou",
        "Émile",
        "1,250.5",
        "nine",
        *["miles"] * 2,
        "Mary Lou",
        "Émile",
        "1,250.5",
        "miles",
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Cy", "Di", 1, 2, "kg", "feet", "Ed", "Flo", 3, "hours"
    )
    reformatted = ORIGINAL_QUESTION.upper().replace(" ", "!!\n")
    words = ORIGINAL_QUESTION.split()
    passages = [
        ORIGINAL_QUESTION,
        reformatted,
        consistent_variant,
        SHORT_QUESTION.title(),
        " ".join(words[:13]),
    ]
    passages += [" ".join(words[:12]), inconsistent_variant, "the end", "2 kg Bob " * 9]
    rows = collect_contamination_flags(
        spark,
        make_documents(
            spark,
            [f"{generate_text(1, 30)} {p} {generate_text(2, 30)}" for p in passages],
        ),
    )
    assert [row[1:] for row in rows] == [
        (True, 1, 1, 1.0, False),
        (True, 1, 1, 1.0, False),
        (True, 1, 1, 1.0, True),
        (True, 1, 2, 1.0, False),
        (True, 1, 1, 13 / len(words), False),
        *[(False, 0, None, 0.0, False)] * 4,
    ]


def test_handles_edge_case_rows(spark):
    question_halves = [
        " ".join(SHORT_QUESTION.split()[:3]),
        " ".join(SHORT_QUESTION.split()[3:]),
    ]
    multi_match_text = (
        f"{generate_text(3, 60_000)} {SHORT_QUESTION} {ORIGINAL_QUESTION}"
    )
    rows = [
        (None, ORIGINAL_QUESTION),
        (0, multi_match_text),
        (0, multi_match_text),
        *enumerate([*question_halves, *EDGE_CASE_TEXTS], 1),
    ]
    actual = collect_contamination_flags(spark, make_documents_with_ids(spark, rows))
    assert [row[2:4] for row in actual] == [(1, 1), (2, 1), (2, 1)] + [(0, None)] * (
        len(rows) - 3
    )


def test_empty_tables(spark):
    assert collect_contamination_flags(spark, make_documents(spark, [])) == []
    assert not collect_contamination_flags(spark, make_documents(spark, [None]))[
        0
    ].contaminated
    assert not collect_contamination_flags(
        spark, make_documents(spark, [ORIGINAL_QUESTION]), items=[]
    )[0].contaminated


def test_corpus_flags_match_brute_force_13_gram_overlap(spark, corpus):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in read_table_rows(corpus, "benchmark"))
    )
    expected = {
        row["doc_id"]
        for row in read_table_rows(corpus, "documents")
        if extract_ngrams(row["text"]) & benchmark_ngrams
    }
    actual = jobs.document_contamination(spark, corpus).filter("contaminated").collect()
    assert expected and {row.doc_id for row in actual} == expected
