"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import count

from review_aspects.functions.constants import create_local_df
from review_aspects.llm import jobs, metric_join
from review_aspects.llm.components import connected_components
from review_aspects.llm.metric_join import MetricJoin
from review_aspects.llm.near_duplicates import find_near_duplicate_groups
from review_aspects.llm.runtime import with_group_aggregate, workspace
from review_aspects.session import MAX_BROADCAST_ROWS, overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_text,
)
from tests.support import get_final_plan, collect_sorted_rows, read_table_rows


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_components(shingle_sets: dict[int, set]) -> list[tuple]:
    """Return the document ID, shingle count, component ID and degree for each shingle set."""
    neighbours = {doc_id: [] for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            neighbours[left_id].append(right_id)
            neighbours[right_id].append(left_id)
    components = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += neighbours[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def test_corpus_groups_match_brute_force(spark, corpus):
    shingle_sets = {
        row["doc_id"]: shingles(row["text"])
        for row in read_table_rows(corpus, "documents")
    }
    assert collect_sorted_rows(
        jobs.document_groups(spark, corpus)
    ) == brute_force_components(shingle_sets)


def test_chains_thresholds_and_edge_cases_with_broadcast_disabled(spark):
    words = generate_text(1, 200).split()
    long_text = generate_text(2, 40_000)
    # Jaccard similarity is 40/50 for adjacent chain texts and 39/49 for the below-threshold pair.
    chain = [" ".join(words[start : start + 49]) for start in range(0, 100, 5)]
    below_threshold = [
        " ".join(generate_text(3, 60).split()[start : start + 48]) for start in (0, 5)
    ]
    boilerplate = [
        f"{generate_text(4, 60)} {generate_text(seed, 30)}" for seed in range(10, 20)
    ]
    texts = [
        *chain,
        *below_threshold,
        *boilerplate,
        *EDGE_CASE_TEXTS * 2,
        "ONE\ttwo ",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    random.Random(1).shuffle(texts)
    with overridden(
        spark, {MAX_BROADCAST_ROWS: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        rows = collect_sorted_rows(
            find_near_duplicate_groups(make_documents(spark, texts))
        )
    assert rows == brute_force_components(dict(enumerate(map(shingles, texts))))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = collect_sorted_rows(
        find_near_duplicate_groups(
            make_documents_with_ids(spark, [(5, "a"), (5, "a"), (None, "a"), (-1, "A")])
        )
    )
    assert rows == [(None, 1, None, 0), (-1, 1, -1, 2), (5, 1, -1, 2), (5, 1, -1, 2)]
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_counts_each_edge_once_with_recursive_partitioning_and_dense_clusters(
    spark, monkeypatch
):
    rng, levels = random.Random(6), []
    chain = [set(range(start, start + 40)) for start in rng.sample(range(400), 150)]
    dense_cluster = [
        set(range(1_000, 1_060)) - set(rng.sample(range(1_000, 1_060), n % 12)) | {-n}
        for n in range(1, 70)
    ]
    shingle_sets = dict(enumerate(chain + dense_cluster))
    original_partition = metric_join._in_cells
    monkeypatch.setattr(
        metric_join,
        "_in_cells",
        lambda *args: levels.append(args[1]) or original_partition(*args),
    )

    rows = [
        (0, doc_id, 1, sorted(shingle_set))
        for doc_id, shingle_set in shingle_sets.items()
    ]
    df = create_local_df(
        spark,
        rows,
        "region bigint, doc_id bigint, copies bigint, shingles array<bigint>",
    )
    with workspace(spark, "test") as work_dir:
        edges = MetricJoin(pivots=4, block_sets=25).links(df, work_dir)
        degrees = dict(edges.groupBy("node").sum("links").collect())
        components = dict(connected_components(edges, work_dir).collect())
    actual = [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components.get(doc_id, doc_id),
            degrees.get(doc_id, 0),
        )
        for doc_id in shingle_sets
    ]
    assert actual == brute_force_components(shingle_sets) and len(levels) >= 2


def test_skewed_key_is_split_across_tasks(spark):
    skewed_df = spark.range(9_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with overridden(spark, skew_join_conf):
        result_df = with_group_aggregate(skewed_df, "key", count("*").alias("size"))
        assert "skew=true" in get_final_plan(result_df)
    assert collect_sorted_rows(result_df.groupBy("size").count()) == [
        (1, 6_000),
        (3_000, 3_000),
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_one_connected_component(spark, shuffled):
    nodes = random.Random(2).sample(range(100), 100) if shuffled else range(100)
    edges = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (500, 501), (7, 7)], "node bigint, other bigint"
    )
    with workspace(spark, "test") as work_dir:
        components = dict(connected_components(edges, work_dir).collect())
    assert components == dict.fromkeys(range(100), 0) | {500: 500, 501: 500}
