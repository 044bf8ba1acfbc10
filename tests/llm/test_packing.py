"""Test sequence packing against exhaustive search, naive best fit and a round trip."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from review_aspects.functions.constants import create_local_df
from review_aspects.llm import jobs
from review_aspects.llm.packing import assemble_sequences, split_documents, pack_pieces
from review_aspects.llm.packing_plan import plan_packing, reduce_by_dominance
from review_aspects.llm.tokenization import load_tokenizer, tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def optimal_sequence_count(lengths, capacity: int) -> int:
    @cache
    def search(remaining: tuple, loads: tuple) -> int:
        if not remaining:
            return len(loads)
        candidates = [
            (*loads[:n], load + remaining[0], *loads[n + 1 :])
            for n, load in enumerate((*loads, 0))
        ]
        return min(
            search(remaining[1:], tuple(sorted(c)))
            for c in candidates
            if max(c) <= capacity
        )

    return search(tuple(sorted(lengths, reverse=True)), ())


def best_fit(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return loads


def validate_sequence_sizes(placements, capacity: int) -> list[int]:
    """Validate (sequence_id, offset, length) rows and return the sorted sequence sizes."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id] and offset + length <= capacity
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.integers(1, 24) | st.integers(5, 12), max_size=9))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = reduce_by_dominance(Counter(lengths), 24)
    bins = [members for members, copies in fixed for _ in range(copies)]
    assert sum(map(Counter, bins), remaining) == Counter(lengths)
    assert len(bins) + optimal_sequence_count(
        remaining.elements(), 24
    ) == optimal_sequence_count(lengths, 24)


def test_dominance_reduction_fixes_bins_of_up_to_three_pieces():
    assert reduce_by_dominance(
        {99: 2, 70: 5, 29: 5, 51: 10**12, 25: 10**12, 22: 10**12}, 100
    ) == (
        [((99,), 2), ((70, 29), 5), ((51, 25, 22), 10**12)],
        {},
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_packing_plan_matches_naive_best_fit(histogram):
    runs = plan_packing(histogram, 40)
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in runs
        for n in range(run.pieces)
    ]
    fixed, remaining = reduce_by_dominance(histogram, 40)
    fixed_sizes = [sum(members) for members, copies in fixed for _ in range(copies)]
    assert validate_sequence_sizes(placements, 40) == sorted(
        fixed_sizes + best_fit(remaining.elements(), 40)
    )
    assert Counter(length for *_, length in placements) == histogram


def test_documents_round_trip_through_packed_sequences(spark, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_text(0, 20_000),
        *["a copy"] * 90,
    ]
    texts += [generate_text(seed, seed) for seed in range(40)]
    packed_df = pack_pieces(
        split_documents(
            tokenize(make_documents(spark, texts), load_tokenizer(spark)), 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    rows = sorted(packed_df.collect())
    ids_by_doc = defaultdict(list)
    for row in rows:
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids_by_doc[row.doc_id] += list(
            sequences[row.sequence_id][row.offset : row.offset + row.length]
        )
    assert list(ids_by_doc.values()) == [*map(library_ids, texts)]
    assert len(rows) == sum(math.ceil(len(ids) / 64) for ids in ids_by_doc.values())
    validate_sequence_sizes(
        [(row.sequence_id, row.offset, row.length) for row in rows], 64
    )


def test_packing_handles_duplicates_invalid_lengths_and_empty_input(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 10), (2, 0, None), (3, 0, 11)]
    pieces_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, piece int, offset int")
    )
    pieces_df = pieces_df.withColumn("length", pieces_df["offset"])
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert validate_sequence_sizes(
        packed_df.select("sequence_id", "offset", "length").dropna().collect(), 10
    ) == [10, 10]
    assert (
        packed_df.filter(
            "sequence_id IS NULL AND offset IS NULL AND rank = 'clash'"
        ).count()
        == 2
    )
    assert pack_pieces(pieces_df.limit(0)).count() == 0


def test_corpus_sequence_count_is_close_to_lower_bound(spark, corpus):
    placements = (
        jobs.packed_pieces(spark, corpus)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    loads = validate_sequence_sizes(placements, 1024)
    assert len(loads) <= 1.01 * sum(loads) / 1024
