"""Tests for DataFrame-based n-gram backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import udf

from review_aspects.llm import jobs, language_model, runtime
from review_aspects.llm.language_model import backoff_scores, count_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
    uses_python_udf,
)
from tests.support import get_final_plan, read_table_rows


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def reference_log_scores(
    corpus: list, texts: list, order: int, own: int
) -> list[float]:
    counts = Counter()
    for words in map(words_of, corpus):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(
                words[start : start + n] for start in range(len(words) - n + 1)
            )

    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()] - own, 1)
        if counts[ngram] > own:
            return (counts[ngram] - own) / (counts[ngram[:-1]] - own)
        return 0.4 * score(ngram[1:])

    return [
        sum(
            math.log(score(words[max(end - order, 0) : end]))
            for end in range(1, len(words) + 1)
        )
        for words in map(words_of, texts)
    ]


@pytest.mark.parametrize(
    ("order", "leave_one_out"), [(1, True), (2, False), (3, True), (4, False)]
)
def test_scores_match_reference_across_broadcast_limits(
    spark, tmp_path, order, leave_one_out
):
    corpus = [
        *EDGE_CASE_TEXTS,
        "of the " * 20_000,
        *[generate_text(seed % 25, 80, "a b c") for seed in range(30)],
    ]
    texts = (
        corpus
        if leave_one_out
        else [*EDGE_CASE_TEXTS, f"{generate_text(77, 300, 'a b c')} unknown of the"]
    )
    counts = count_ngrams(
        make_documents(spark, corpus), str(tmp_path), order, leave_one_out
    )
    expected = reference_log_scores(corpus, texts, order, int(leave_one_out))
    for broadcast_limit in (0, 12, 10**6):
        scores = backoff_scores(
            make_documents(spark, texts), counts, max_broadcast_grams=broadcast_limit
        )
        for row, text, expected_score in zip(
            collect_sorted_by_id(scores), texts, expected, strict=True
        ):
            assert row.n_words == len(words_of(text))
            assert row.log_score == pytest.approx(
                expected_score, abs=2e-6 * row.n_words
            )
        assert not uses_python_udf(scores)


def test_scores_match_hand_computed_values(spark, tmp_path):
    counts = count_ngrams(make_documents(spark, ["a b a c"]), str(tmp_path))
    rows = collect_sorted_by_id(
        backoff_scores(
            make_documents_with_ids(
                spark, [(None, ""), (1, "A b, c d"), (2, "a"), (2, "a")]
            ),
            counts,
        )
    )
    likelihood = 2 / 4 * 1 / 2 * (0.4 * 1 / 4) * (0.4 * 0.4 * 1 / 4)
    assert rows[0] == (None, 0, 0, None)
    assert rows[1] == pytest.approx(
        (1, 4, math.log(likelihood), likelihood ** (-1 / 4)), abs=1e-4
    )
    assert rows[2] == pytest.approx((2, 2, math.log(1 / 4), 2), abs=1e-4)


def test_counts_unigrams_and_bigrams_in_one_scan(spark, tmp_path, monkeypatch):
    plans, original_write = [], runtime.written

    def capture_plan_and_write(df, path):
        plans.append(get_final_plan(df))
        return original_write(df, path)

    for module in (runtime, language_model):
        monkeypatch.setattr(module, "written", capture_plan_and_write)
    counts = count_ngrams(make_documents(spark, ["a b a b", "c", None]), str(tmp_path))
    assert sum("regexp_extract_all" in plan for plan in plans) == 1
    frequencies = [
        sorted(row.uses for row in table.collect()) for table in counts.tables
    ]
    assert (counts.words, frequencies) == (5, [[1, 2, 2], [1, 2]])


def test_perplexity_job_reads_corpus_once(spark, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 80), generate_text(1, 90)]
    read_count = spark.sparkContext.accumulator(0)

    @udf("string", useArrow=False)
    def count_reads(text):
        read_count.add(1)
        return text

    docs = make_documents(spark, texts).withColumn("text", count_reads("text"))
    monkeypatch.setattr(jobs, "read_table", lambda *_: docs)
    scores = [
        row.log_score
        for row in collect_sorted_by_id(jobs.document_perplexity(spark, "", order=3))
    ]
    assert scores == pytest.approx(
        reference_log_scores(texts, texts, order=3, own=1), rel=1e-5
    )
    assert read_count.value == len(texts)


def test_rare_ngrams_of_all_orders_use_one_shuffle_join_with_identical_scores(
    spark, tmp_path
):
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, *[generate_text(seed, 80, "a b c") for seed in range(9)]],
    )
    counts = count_ngrams(docs, str(tmp_path), order=3, leave_one_out=True)
    shuffle_join_df = backoff_scores(docs, counts, max_broadcast_grams=12)
    assert get_final_plan(shuffle_join_df).count("ShuffledHashJoin") == 1
    assert collect_sorted_by_id(shuffle_join_df) == collect_sorted_by_id(
        backoff_scores(docs, counts)
    )


def test_empty_corpus(spark, tmp_path):
    counts = count_ngrams(make_documents(spark, []), str(tmp_path))
    assert backoff_scores(make_documents(spark, []), counts).count() == 0
    assert backoff_scores(
        make_documents(spark, ["a"]), counts
    ).first().perplexity == pytest.approx(2.5)


def test_perplexity_job_matches_leave_one_out_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(data_dir, "documents"), key=lambda r: r["doc_id"]
        )
    ]
    scores = [
        row.log_score
        for row in collect_sorted_by_id(jobs.document_perplexity(spark, data_dir))
    ]
    assert scores == pytest.approx(
        reference_log_scores(texts, texts, order=2, own=1), rel=1e-5
    )
