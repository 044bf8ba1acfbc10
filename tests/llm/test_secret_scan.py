"""Test secret scanning. All keys, tokens and passwords in this module are fake."""

import hashlib
import re

import pytest
from pyspark.sql.functions import array, lit, struct

from review_aspects.functions.constants import create_local_df
from review_aspects.llm.forest import fit_forest
from review_aspects.llm.jobs import read_table
from review_aspects.llm.secret_features import (
    extract_candidate_features,
    find_common_words,
)
from review_aspects.llm.secret_scan import (
    MASK,
    learn_secrets,
    mask_secrets,
    train_starter_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    uses_python_udf,
)
from tests.support import read_table_rows

FAKE_HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_starter_model(read_table(spark, corpus, "documents"))


def test_masks_secrets_without_false_positives(spark, model):
    secrets_by_template = {
        '😂 token = "{}" and so on': FAKE_HEX_SECRET,
        "use {} to log in": "AKIA" + "Q7ZR4MX2KD9WPL3T",
        "password={}": FAKE_HEX_SECRET[:20],
        "password: {}": "r8Tq2!xZk7#d",
        "Authorization: Bearer {}": "Zk3vQ9xLm2PqR7sTb1NwY5cHd8JfG4aE",
    }
    benign_texts = [
        f"fixed in commit {FAKE_HEX_SECRET} today",
        'api_key = "your_api_key_here"',
        "class AbstractRequestHandlerFactory extends it",
        "the internationalisation of 1234567890123456",
    ]
    texts = [
        template.format(value) for template, value in secrets_by_template.items()
    ] + benign_texts
    masked_df = mask_secrets(make_documents(spark, texts), model)
    rows = collect_sorted_by_id(masked_df)
    assert [row.text for row in rows] == [
        template.format(MASK) for template in secrets_by_template
    ] + benign_texts
    detected_secrets = [
        text[s.start : s.start + s.length]
        for text, row in zip(texts, rows)
        for s in row.secrets
    ]
    assert detected_secrets == list(secrets_by_template.values())
    assert all(row.n_candidates for row in rows) and not uses_python_udf(masked_df)


def test_file_path_distinguishes_leaks_from_test_fixtures(spark, model):
    rows = [
        (n, f'token = "{FAKE_HEX_SECRET}"', path)
        for n, path in enumerate([".env", None, "tests/test_a.py"])
    ]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string, file string")
    assert [
        len(row.secrets)
        for row in collect_sorted_by_id(mask_secrets(docs_df, model, path="file"))
    ] == [1, 1, 0]


def test_masking_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (20, "a" * 20_000),
        *[(21, f"key={FAKE_HEX_SECRET} " * 500)] * 2,
    ]
    docs_df = make_documents_with_ids(spark, rows).withColumn("secrets", lit("clash"))
    masked_df = mask_secrets(docs_df, model)
    assert masked_df.columns == [*docs_df.columns, "n_candidates"]
    assert [row.text for row in collect_sorted_by_id(masked_df)] == [
        "a",
        *EDGE_CASE_TEXTS,
        "a" * 20_000,
        *[f"key={MASK} " * 500] * 2,
    ]
    assert mask_secrets(make_documents(spark, []), model).count() == 0


def test_masks_exactly_the_injected_corpus_secrets(spark, corpus, model):
    expected_texts = {
        r["doc_id"]: re.sub("[0-9a-fA-F]{40}", MASK, r["text"])
        for r in read_table_rows(corpus, "documents")
    }
    masked_df = mask_secrets(
        read_table(spark, corpus, "documents"), model, path="source"
    )
    assert dict(masked_df.select("doc_id", "text").collect()) == expected_texts


def test_model_learns_from_labelled_findings(spark):
    candidates = [hashlib.md5(bytes([n])).hexdigest() for n in range(60)]
    rows = [
        (candidate, f"{word} ", None, None, word == "sha")
        for candidate in candidates
        for word in ("sha", "key")
    ]
    findings_df = create_local_df(
        spark,
        [*rows, (None, "", "", "", True), (FAKE_HEX_SECRET, "", "", "", None)],
        FINDINGS_SCHEMA,
    )
    masked_df = mask_secrets(
        make_documents(spark, [f"sha {FAKE_HEX_SECRET}", f"key {FAKE_HEX_SECRET}"]),
        learn_secrets(findings_df, []),
    )
    assert [row.text for row in collect_sorted_by_id(masked_df)] == [
        f"sha {MASK}",
        f"key {FAKE_HEX_SECRET}",
    ]
    with pytest.raises(ValueError, match="no labelled findings"):
        learn_secrets(findings_df.limit(0), [])


def test_features_match_hand_computed_values(spark):
    finding_df = create_local_df(
        spark, [("getUser9x_", "token: '", "", "docs/a.md", True)], FINDINGS_SCHEMA
    )
    (features,) = finding_df.select(
        extract_candidate_features(struct("*"), ["get", "use", "user"])
    ).first()
    assert (features.length, features.dictionary_coverage, features.wordlike_pairs) == (
        10,
        0.7,
        0.5,
    )
    assert (
        features.class_changes,
        features.test_path,
        features.after_credential_word,
    ) == (0.6, 1, 1)


def test_find_common_words_returns_frequent_short_words(spark):
    docs_df = make_documents(spark, ["the cat the dog the cat of everlasting", None])
    assert find_common_words(docs_df, one_in=3) == ["cat", "the"]


def test_sql_forest_learns_xor(spark):
    grid_df = spark.range(400).selectExpr(
        "id % 20 AS x", "id DIV 20 AS y", "double((x < 7) != (y < 12)) label"
    )
    scored_df = grid_df.withColumn(
        "share", fit_forest(grid_df).vote_shares(array(struct("x", "y")))[0]
    )
    assert scored_df.filter("round(share) != label").count() <= 4
