"""Test toxicity scoring against exhaustive search and held-out labels. Insults are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from review_aspects.functions.constants import create_local_df
from review_aspects.llm import jobs
from review_aspects.llm.kernels.block_max import BlockMaxIndex
from review_aspects.llm.kernels.ragged import lengths_to_offsets
from review_aspects.llm.toxicity import learn_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
)


def make_labels_df(spark, labels):
    return create_local_df(spark, enumerate(labels), "doc_id bigint, toxic int")


def build_index(vectors: np.ndarray, block_rows: int) -> BlockMaxIndex:
    rows, terms = np.nonzero(vectors)
    offsets = lengths_to_offsets(np.count_nonzero(vectors, axis=1))
    return BlockMaxIndex(terms, vectors[rows, terms], offsets, block_rows)


@pytest.mark.parametrize("block_rows", [1, 8, 1_000])
def test_index_matches_exhaustive_search_including_ties(block_rows):
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.1) / 4
    index = build_index(vectors[:400], block_rows)
    for query in vectors[400:]:
        scores = vectors[:400] @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row] > 0
        ]
        actual_rows, actual_scores = index.search(
            np.flatnonzero(query), query[query > 0], 7
        )
        assert (list(actual_rows), list(actual_scores)) == (
            expected_rows,
            list(scores[expected_rows]),
        )


def test_search_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = build_index(np.linspace(0.1, 1, 1_000)[:, None], block_rows=10)
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda blocks, query: scored_blocks.extend(blocks)
        or original_score(blocks, query),
    )
    assert list(index.search(np.array([0]), np.array([1.0]), 3)[0]) == [999, 998, 997]
    assert len(scored_blocks) == 2


def test_evidence_has_exact_cosine_similarities_over_example_vocabulary(spark):
    rng = random.Random(4)
    texts = [generate_text(seed, rng.randint(5, 40)) for seed in range(60)]
    term_freqs = [Counter(re.findall("[a-z]+", text)) for text in texts]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    idf = {
        word: math.log(61 / (1 + doc_freqs[word])) + 1
        for tf in term_freqs[:40]
        for word in tf
    }
    vectors = np.array(
        [[tf[w] and (1 + math.log(tf[w])) * idf[w] for w in idf] for tf in term_freqs]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    docs_df = make_documents(spark, texts)
    model = learn_toxicity(
        docs_df, make_labels_df(spark, [0, 1] * 20), min_lift=0, min_evidence=0
    )
    for row, cosines in zip(
        collect_sorted_by_id(score_toxicity(docs_df, model)),
        vectors @ vectors[:40].T,
        strict=True,
    ):
        assert [example.cosine for example in row.evidence] == pytest.approx(
            sorted(cosines)[:-4:-1]
        )
        assert all(
            example.cosine == pytest.approx(cosines[example.example_id])
            for example in row.evidence
        )
        assert all(example.toxic == example.example_id % 2 for example in row.evidence)


def test_detects_insult_at_end_of_long_text_without_flagging_edge_cases(spark):
    texts = [
        generate_text(seed, 60) + " snarf" * (seed % 5 == 0) for seed in range(100)
    ]
    labels = [None, *[int(seed % 5 == 0) for seed in range(1, 100)]]
    model = learn_toxicity(make_documents(spark, texts), make_labels_df(spark, labels))
    rows = [
        (None, "SNARF!"),
        *[(0, generate_text(500, 50_000) + " Snarf")] * 2,
        *enumerate(EDGE_CASE_TEXTS, 1),
    ]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_toxicity(make_documents_with_ids(spark, rows), model)
        )
    ]
    assert min(scores[:3]) > 0.9 and max(scores[3:]) < 0.05 and len(scores) == len(rows)


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_returns_neutral_score_and_no_evidence_without_labels(spark, texts):
    docs_df = make_documents(spark, texts)
    rows = score_toxicity(
        docs_df, learn_toxicity(docs_df, make_labels_df(spark, []))
    ).collect()
    assert [(row.score, row.evidence) for row in rows] == [(0.5, [])] * len(texts)


def test_held_out_precision_recall_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = jobs.document_toxicity(spark, data_dir).filter("held_out")
    true_positives, predicted_positives, actual_positives, score_sum = (
        scored_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .agg(
            F.sum(expr("toxic * predicted")),
            F.sum("predicted"),
            F.sum("toxic"),
            F.sum("score"),
        )
        .first()
    )
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.8 * actual_positives
    )
    assert score_sum == pytest.approx(actual_positives, rel=0.15)
