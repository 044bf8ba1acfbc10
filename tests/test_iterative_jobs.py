"""Compare the iterative jobs with brute-force reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest

from review_aspects.plans.bands import frequent_aspect_sets
from review_aspects.plans.dictionaries import lexicon_bootstrap, term_centrality
from tests import brute_force
from tests.support import parametrize_warehouses, collect_sorted_rows, read_table_rows
from tests.warehouse import july_timestamp, write_warehouse


def group_by_band(data_dir: str) -> dict[str, list]:
    reviews_by_band = defaultdict(list)
    for review in brute_force.rated_reviews(data_dir):
        reviews_by_band[review.band].append(review)
    return reviews_by_band


@parametrize_warehouses
def test_frequent_aspect_sets_match_brute_force(spark, warehouse):
    expected = []
    for band, reviews in group_by_band(warehouse).items():
        min_support = max(10, len(reviews) / 500)
        stack = [([], reviews)]
        while stack:
            itemset, supporting_reviews = stack.pop()
            for leaf in brute_force.parent_of(warehouse):
                matching = [
                    review for review in supporting_reviews if leaf in review.leaves
                ]
                if (
                    all(leaf > other for other in itemset)
                    and len(matching) >= min_support
                ):
                    expected.append(
                        (
                            band,
                            [*itemset, leaf],
                            len(matching),
                            len(matching) / len(reviews),
                        )
                    )
                    stack.append(([*itemset, leaf], matching))
    assert collect_sorted_rows(frequent_aspect_sets(spark, warehouse)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("warehouse", "huge_graph"),
    [("ordinary", False), ("awkward", False), ("awkward", True), ("no_reviews", False)],
    indirect=["warehouse"],
)
def test_term_centrality_matches_brute_force(spark, warehouse, huge_graph, monkeypatch):
    if huge_graph:
        monkeypatch.setattr(
            "review_aspects.operators.term_graph.MAX_BROADCAST_NODES", 0
        )
    expected = {}
    for band, reviews in group_by_band(warehouse).items():
        graph = defaultdict(Counter)
        for review in reviews:
            for term, neighbour in permutations(review.terms, 2):
                graph[term][neighbour] += 1
        ranks = {term: 1 / len(graph) for term in graph}
        for _ in range(20):
            rank_per_weight = {
                term: ranks[term] / edges.total() for term, edges in graph.items()
            }
            ranks = {
                term: 0.15 / len(graph)
                + 0.85 * sum(rank_per_weight[n] * w for n, w in edges.items())
                for term, edges in graph.items()
            }
        expected |= {
            (band, term, len(graph[term])): rank for term, rank in ranks.items()
        }
    rows = term_centrality(spark, warehouse).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: row.centrality for row in rows} == pytest.approx(
        expected, rel=1e-9
    )


@parametrize_warehouses
def test_label_propagation_matches_brute_force(spark, warehouse):
    def extract_bigrams(clause: str) -> set[str]:
        return set(re.findall("(?=([一-鿿]{2}))", clause))

    comments = [
        row["comment"] or "" for row in read_table_rows(warehouse, "film_reviews")
    ]
    leaves_by_clause = {
        clause: {leaf for leaf, _ in brute_force.find_matches(warehouse, clause)}
        for clause in {
            clause
            for comment in comments
            for clause in brute_force.split_clauses(comment)
        }
    }
    labels = {
        clause: min(leaves)
        for clause, leaves in leaves_by_clause.items()
        if len(leaves) == 1
    }
    expected = []
    for iteration in range(1, 6):
        votes_by_bigram = defaultdict(Counter)
        for clause, leaf in labels.items():
            for bigram in extract_bigrams(clause):
                votes_by_bigram[bigram][leaf] += 1
        bigram_labels = {
            bigram: leaf
            for bigram, votes in votes_by_bigram.items()
            for leaf, count in votes.items()
            if votes.total() >= 5 and count * 10 >= votes.total() * 9
        }
        for clause, leaves in leaves_by_clause.items():
            candidates = {
                bigram_labels[bigram]
                for bigram in extract_bigrams(clause)
                if bigram in bigram_labels
            }
            if not leaves and clause not in labels and len(candidates) == 1:
                labels[clause] = min(candidates)
                expected.append((clause, labels[clause], iteration))
    assert collect_sorted_rows(lexicon_bootstrap(spark, warehouse)) == sorted(expected)


def test_labels_propagate_along_bigram_chain_for_five_iterations(spark, tmp_path):
    def make_variants(text: str) -> list[str]:
        return [f"{text} {i}" for i in range(5)]

    bigrams = ["配乐", "甲甲", "乙乙", "丙丙", "丁丁", "戊戊", "己己", "庚庚"]
    chain = [make_variants(f"{known} {new}") for known, new in pairwise(bigrams)]
    excluded_clauses = [
        *make_variants("导演 辛辛"),
        "甲甲 辛辛",  # Bigrams have conflicting labels
        *make_variants("导演 配乐 壬壬"),
        "壬壬",  # Otherwise occurs only in clauses that match two leaf aspects
        *["导演 癸癸"] * 5,
        "癸癸",  # Occurs in only one distinct labelled clause
    ]
    comments = [*map("，".join, chain), *excluded_clauses, None, ""]
    data_dir = write_warehouse(
        tmp_path,
        film_reviews=[
            (1, None, None, None, None, comment, july_timestamp(1))
            for comment in comments
        ],
        aspect_terms=[(18, "配乐"), (3, "导演"), (3, ""), (3, None)],
    )
    expected = [
        (clause, 18, iteration)
        for iteration in range(1, 6)
        for clause in chain[iteration]
    ]
    assert collect_sorted_rows(lexicon_bootstrap(spark, data_dir)) == sorted(expected)
