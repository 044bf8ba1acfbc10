"""Word discovery, word vectors and the text classifier retain rare features as the corpus grows.

All words and clauses are synthetic test data.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from review_aspects.functions.batches.runs import count_windows, pack_windows
from review_aspects.functions.constants import create_local_df
from review_aspects.learning.text_classifier import TextClassifier
from review_aspects.learning.topics import learn_word_topics
from review_aspects.learning.vocabulary import discover_words
from review_aspects.learning.word_vectors import word_vectors
from review_aspects.session import checkpoint
from tests.support import get_final_plan

CHARACTERS = [chr(code) for code in range(0x5000, 0x5400)]


def make_clauses_df(spark, clauses):
    return create_local_df(spark, [(clause,) for clause in clauses], "clause string")


def make_varied_contexts(word: str, num_contexts: int) -> list[str]:
    return [f"{CHARACTERS[n]}{word}{CHARACTERS[-n]}" for n in range(num_contexts)]


def collect_discovered_words(spark, clauses) -> set[str]:
    return {
        row.word for row in discover_words(make_clauses_df(spark, clauses)).collect()
    }


def compute_unit_vectors(spark, clauses, words, **options) -> dict[str, np.ndarray]:
    vocabulary_df = create_local_df(spark, [(word,) for word in words], "word string")
    rows = word_vectors(
        make_clauses_df(spark, clauses), vocabulary_df, **options
    ).collect()
    return {word: np.array(vector) / np.linalg.norm(vector) for word, vector in rows}


@pytest.mark.parametrize("unrelated", [100, 150_000])
def test_discovers_rare_word_regardless_of_corpus_size(spark, unrelated):
    filler = [f"{n} " + "- " * 10 for n in range(unrelated)]
    assert collect_discovered_words(
        spark, make_varied_contexts("配樂", 5) + filler
    ) == {"配樂"}


@pytest.mark.parametrize("word", ["卯闸檐影画社", "卯闸檐影画社第七摄制组特别联合出品"])
def test_discovers_long_words_without_splitting(spark, word):
    assert collect_discovered_words(
        spark, make_varied_contexts(word, 6) + ["-" * 5_000]
    ) == {word}


def test_long_recurring_run_of_one_character_is_not_a_word(spark):
    assert (
        collect_discovered_words(spark, make_varied_contexts("哈" * 8_000, 6)) == set()
    )


def brute_force_words(clauses: list[str]) -> set[str]:
    counts = Counter()
    neighbours = defaultdict(Counter)
    for text in re.findall("[\u4e00-\u9fff]+", " ".join(clauses)):
        for start in range(len(text)):
            for end in range(start + 1, len(text) + 1):
                counts[text[start:end]] += 1
                contexts = enumerate([text[:start][-1:], text[end : end + 1]])
                neighbours[text[start:end]].update(
                    context for context in contexts if context[1]
                )

    def get_splits(word: str) -> list[tuple[str, str]]:
        return [(word[:i], word[i:]) for i in range(1, len(word))]

    total_chars = sum(map(len, clauses))
    candidate_counts = {
        word: count
        for word, count in counts.items()
        if len(word) > 1
        and count >= 5
        and max(neighbours[word].values(), default=0) < count * 0.7
        and all(
            count >= counts[prefix] / total_chars * counts[suffix] * 20
            for prefix, suffix in get_splits(word)
        )
    }
    return {
        word
        for word, count in candidate_counts.items()
        if all(
            candidate_counts.get(part, 0) < 4 * count
            for split in get_splits(word)
            for part in split
        )
    }


def test_sharded_word_discovery_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        "review_aspects.learning.vocabulary._CHARACTERS_PER_SHARD", 3_000
    )
    monkeypatch.setattr("review_aspects.learning.vocabulary._FREQUENT_SHARE", 5e-4)
    rng = random.Random(7)
    word_lengths = [1, 2, 2, 2, 3, 3, 4, 6, 7, 12, 13, 24, 25] * 6
    words = ["".join(rng.choices(CHARACTERS, k=length)) for length in word_lengths] + [
        "-",
        "😂",
    ]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    clauses = ["".join(rng.choices(words, weights, k=4)) for _ in range(2_000)] + [
        "-" * 300_000
    ]
    expected = brute_force_words(clauses)
    assert {len(word) for word in expected} >= set(word_lengths) - {1}
    assert collect_discovered_words(spark, [*clauses, "", None]) == expected


def test_duplicate_text_is_shuffled_once_and_fully_counted():
    single, repeated = (
        pack_windows(pa.array(["配乐动听"] * n), range(2, 4), 2, False)
        for n in (1, 900)
    )
    assert len(repeated) <= 2
    assert repeated.nbytes == single.nbytes
    ngram_counts = count_windows(pa.table(repeated), range(2, 4), 5, 0.7, 6)
    assert {tuple(row.values()) for row in ngram_counts.to_pylist()} == {
        ("配乐", 900, True, False),
        ("乐动", 900, False, False),
        ("动听", 900, False, True),
        ("配乐动", 900, True, False),
        ("乐动听", 900, False, True),
    }


def test_words_with_same_left_context_are_nearest_neighbours(spark):
    clauses = ["喜欢配乐", "喜欢旋律", "讨厌反派", "讨厌恶人"] * 50
    vectors = compute_unit_vectors(
        spark, clauses, ["喜欢", "讨厌", "配乐", "旋律", "反派", "恶人"], sided=True
    )
    assert len(vectors) == 6

    def find_nearest_neighbour(word: str) -> str:
        return max(
            vectors.keys() - {word}, key=lambda other: vectors[word] @ vectors[other]
        )

    assert [*map(find_nearest_neighbour, ["配乐", "旋律", "反派", "恶人"])] == [
        "旋律",
        "配乐",
        "恶人",
        "反派",
    ]


def test_word_vectors_include_rare_contexts(spark):
    common_words = [character * 2 for character in CHARACTERS]
    clauses = [
        first + second for first, second in zip(common_words, common_words[1:])
    ] * 5
    vectors = compute_unit_vectors(
        spark,
        clauses + ["冷僻配乐", "冷僻旋律"],
        [*common_words, "冷僻", "配乐", "旋律"],
    )
    assert vectors["配乐"] @ vectors["旋律"] == pytest.approx(1)


def test_cooccurrences_are_aggregated_by_word_id_before_symmetrising(
    spark, monkeypatch
):
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(get_final_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(
        "review_aspects.learning.word_vectors.checkpoint", record_plan_and_checkpoint
    )
    compute_unit_vectors(
        spark, ["喜欢配乐", "讨厌反派"] * 9, ["喜欢", "讨厌", "配乐", "反派"]
    )
    (plan,) = [plan for plan in plans if "Generate stack" in plan]
    upstream_plan = plan.partition("Generate stack")[2]
    assert re.search(
        r"keys=\[\w+#\d+L, \w+#\d+L\], functions=\[partial_count", upstream_plan
    )


def test_small_topics_are_reported(spark):
    clauses = (
        make_varied_contexts("配乐 动听", 9)
        + make_varied_contexts("反派 可恨", 9)
        + ["-" * 5_000]
    )
    topics_df = learn_word_topics(make_clauses_df(spark, clauses).toDF("comment"))
    assert {row.word for row in topics_df.collect()} == {"配乐", "动听", "反派", "可恨"}


def test_rare_feature_determines_prediction_in_large_feature_space(spark):
    rng = random.Random(5)
    noise = ["".join(rng.choices(CHARACTERS, k=500)) for _ in range(300)]
    assert len({text[n : n + 2] for text in noise for n in range(499)}) > 100_000
    examples = [(text, label) for text in noise for label in "ab"] + [
        ("龘", "b"),
        ("龖", "a"),
    ]
    model = TextClassifier.train(
        create_local_df(spark, examples, "t string, y string"), "t", "y"
    )
    predictions_df = make_clauses_df(spark, "龘龖").select(model.predict("clause"))
    assert [label for (label,) in predictions_df.collect()] == ["b", "a"]
