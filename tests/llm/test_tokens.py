"""Test tokenization against the tokenizers library, and lossless token file round trips."""

import os
import zlib
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from review_aspects.llm import jobs
from review_aspects.llm.kernels import bpe, vbyte
from review_aspects.llm.token_files import read_token_files, write_token_files
from review_aspects.llm.tokenization import load_tokenizer
from review_aspects.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_text,
)
from tests.support import collect_sorted_rows, read_table_rows

TEXT_FRAGMENTS = [
    *"ab Z1.,'!|\n\t\r\x1c\x85\xa0 　éĠ天😂",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return bpe.ChunkEncoder(tokenizer_json, end_id=2), Tokenizer.from_str(
        tokenizer_json
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=5
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [list(part) for part in np.split(ids, offsets[1:-1])] == expected


def test_resetting_full_cache_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_REMEMBERED_BYTES", 0)
    encoder, reference = encoders
    for text in (generate_text(1, 50), generate_text(2, 50)):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert list(encoder.encode(pa.array([text]))[0]) == [*expected, 2]


def test_hash_collisions_do_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(
        bpe, "hash_strings", lambda chunks: np.ones(len(chunks), np.uint64)
    )
    encoder, reference = encoders
    for text in (generate_text(3, 2000), generate_text(3, 2000), generate_text(4, 50)):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert list(encoder.encode(pa.array([text]))[0]) == [*expected, 2]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_vbyte_round_trip(values):
    assert (
        list(vbyte.decode(*vbyte.encode(np.array(values, "<u4")), len(values)))
        == values
    )


def test_vbyte_layout_and_truncation_detection():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 255]))
    assert (control, data) == (
        bytes([0b11_10_01_00, 0]),
        bytes([*range(1, 11), 255, 0, 0, 0]),
    )
    with pytest.raises(ValueError, match="disagree"):
        vbyte.decode(control, data[:-1], 5)


def test_token_file_round_trip_preserves_ids_and_order(spark, tmp_path, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *[generate_text(seed, 300) for seed in range(60)],
    ]
    rows = [
        (None, "no id"),
        *[(7 * n - 20, text) for n, text in enumerate(texts)],
        *[(2**40, "twice")] * 2,
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            make_documents_with_ids(spark, rows[::-1]),
            load_tokenizer(spark),
            str(tmp_path),
        )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    expected_ids = [library_ids(text) for _, text in rows]
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [list(np.frombuffer(row.ids, "<u4")) for row in stored_rows] == expected_ids
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected_ids))
    )

    token_counts = np.bincount(np.concatenate(expected_ids))
    ranked_ids = (
        pq.read_table(tmp_path / "ranks").sort_by("rank")["token_id"].to_numpy()
    )
    assert list(token_counts[ranked_ids]) == sorted(
        token_counts[token_counts > 0], reverse=True
    )
    blocks = pq.read_table(tmp_path / "blocks").to_pylist()
    assert len({block["shard"] for block in blocks}) > 1
    assert (
        sum(len(block["control"] + block["data"]) for block in blocks)
        < 1.3 * token_counts.sum()
    )


def test_each_text_is_tokenized_once(spark, tmp_path, library_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(5, 300)]
    encoded_count = spark.sparkContext.accumulator(0)

    class CountingEncoder(bpe.ChunkEncoder):
        def encode(self, texts):
            encoded_count.add(len(texts))
            return super().encode(texts)

    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    tokenizer = SimpleNamespace(value=CountingEncoder(tokenizer_json, end_id=2))
    write_token_files(make_documents(spark, texts), tokenizer, str(tmp_path))
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [list(np.frombuffer(row.ids, "<u4")) for row in stored_rows] == [
        *map(library_ids, texts)
    ]
    assert encoded_count.value == len(texts)


@pytest.mark.parametrize("end_id", [2**16 - 1, 2**16])
def test_token_ids_round_trip_at_uint16_boundary(spark, tmp_path, library_ids, end_id):
    tokenizer = load_tokenizer(spark, end_id=end_id)
    write_token_files(make_documents(spark, ["One two"]), tokenizer, str(tmp_path))
    ids = np.frombuffer(read_token_files(spark, str(tmp_path)).first().ids, "<u4")
    assert list(ids) == [*library_ids("One two")[:-1], end_id]


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(make_documents(spark, []), load_tokenizer(spark), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_token_file_index_matches_corpus(spark, corpus, library_ids):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(corpus, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(library_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(jobs.token_file_index(spark, corpus)) == expected
