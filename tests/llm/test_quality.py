"""Test quality metrics against plain Python, and the label model against known accuracies."""

import random
import re
from collections import Counter

import pytest

from review_aspects.llm import jobs
from review_aspects.llm.__main__ import main
from review_aspects.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    assess_quality,
    fit_label_model,
    compute_text_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
    uses_python_udf,
)
from tests.support import read_table_rows


def base_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n", " \r"], k=n)) for n in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        generate_text(1, 30_000) + " " + generate_text(1, 7),
        "x " * 50_000,
    ]
    metrics_df = compute_text_metrics(make_documents(spark, texts))
    assert [row[1:6] for row in collect_sorted_by_id(metrics_df)] == [
        *map(base_measures, texts)
    ]
    assert not uses_python_udf(metrics_df)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(3)
    accuracies = [0.95, 0.9, 0.85, 0.75, 0.6]
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.04)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.05)


def test_keeps_document_with_one_bad_vote_but_rejects_with_several(spark):
    repeated_lines_text = "\n".join(
        f"{generate_text(seed, 40)}\noh yes" for seed in range(5)
    )
    all_caps_text = generate_text(7, 80).upper().replace(" ", "!! ")
    texts = [
        repeated_lines_text,
        all_caps_text,
        "too short",
        None,
        *[generate_text(seed, 120) for seed in range(30)],
    ]
    rows = collect_sorted_by_id(assess_quality(make_documents(spark, texts)))
    assert (rows[0].objections, rows[0].kept) == (["repeated_lines"], True)
    assert len(rows[1].objections) > 2 and not rows[1].kept and not rows[1].base_failed
    assert all(row.base_failed and not row.kept for row in rows[2:4])
    assert all(row.kept for row in rows[4:])


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    rows = [
        (None, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
    ]
    assert [
        row.kept
        for row in assess_quality(make_documents_with_ids(spark, rows)).collect()
    ] == [True] * 3
    assert assess_quality(make_documents(spark, [])).count() == 0


def test_cli_writes_parquet_output(spark, data_root, tmp_path):
    main(
        [
            "document_quality",
            "--data",
            f"{data_root}/sf0.001",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 200


def test_predictions_match_held_out_labels(spark, corpus):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus, "labels")
    }
    rows = jobs.document_quality(spark, corpus).filter("n_words >= 10").collect()
    matches = [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
    assert sum(matches) >= 0.97 * len(matches)
