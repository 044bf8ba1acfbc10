"""Test the corpus pipeline. The documents and the secret in one of them are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from review_aspects.functions.constants import create_local_df
from review_aspects.llm.secret_scan import MASK
from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LEAKED_TEXT = generate_text(50, 25)
FAKE_SECRET = hashlib.sha1(b"made up").hexdigest()
TEXTS = [
    *[
        None,
        "1234 !!",
        generate_text(1, 200),
        generate_text(1, 200).upper(),
        generate_text(1, 195),
    ],
    *[
        f"{generate_text(2, 90)} {LEAKED_TEXT}",
        f'{generate_text(3, 90)} token = "{FAKE_SECRET}"',
        generate_text(4, 20_000),
        generate_text(5, 3),
    ],
]


def write_corpus(spark, data_dir, texts) -> str:
    rows = [
        (n, text, "aa" if n % 2 else None, None, text and len(text))
        for n, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows + rows[-1:], DOCUMENTS_SCHEMA)
    )
    docs_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_df(
        spark, [(0, LEAKED_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    data_dir = write_corpus(spark, tmp_path, TEXTS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, doc_ids_by_stage = docs_df.schema, []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.schema == schema
        doc_ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs_df)])
    assert doc_ids_by_stage == [
        [2, 3, 4, 5, 6, 7, 8, 8],
        [2, 5, 6, 7, 8],
        [2, 6, 7, 8],
        [2, 6, 7, 8],
    ]

    expected_texts = {
        n: TEXTS[n].replace(FAKE_SECRET, MASK) for n in doc_ids_by_stage[-1]
    }
    assert [(row.text, row.n_chars) for row in collect_sorted_by_id(docs_df)] == [
        (t, len(t)) for t in expected_texts.values()
    ]
    pieces_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, data_dir)
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        n: len(library_ids(text)) for n, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("texts", "packed"), [(TEXTS, {2, 6, 7, 8}), ([], set())], ids=["some", "none"]
)
def test_pipeline_end_to_end(spark, tmp_path, texts, packed):
    pieces_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, texts)
    )
    assert {row.doc_id for row in pieces_df.collect()} == packed
