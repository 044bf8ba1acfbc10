"""Stupid Backoff language model scoring (Brants et al., 2007), implemented with joins.

A word scores ``count(n-gram) / count(its first n - 1 words)`` for the longest known n-gram ending
in it, multiplied by ``backoff`` for each longer, unseen n-gram. Unigram counts are divided by the
total word count, and out-of-vocabulary words back off once more, to a count of one. Words are
lower-cased runs of letters and digits, and n-grams are keyed by 64-bit hashes.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    log,
    log2,
    lower,
    pmod,
    posexplode_outer,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from review_aspects.llm.expressions import extract_matches
from review_aspects.llm.runtime import (
    Workspace,
    select_id_and_text,
    get_shuffle_partitions,
    workspace,
    written,
)
from review_aspects.session import overridden

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Logarithms are fixed-point integers (millionths), so sums do not depend on row order.
_UNIT = 1_000_000
_MAX_HASHED_ROWS_PER_TASK = 2_000_000
# Count n-grams one shard at a time, so only one shard's shuffle files are on disk at once.
_PARTS = 2
# Keep row groups small enough to decode at once, with room to dictionary-encode their words.
_WORD_FILES = {
    "parquet.block.size": str(16 << 20),
    "parquet.dictionary.page.size": str(8 << 20),
}


@dataclass(frozen=True)
class StoredWords:
    """A materialised table of ``doc_id`` and ``words``, the ordered word hashes of each text."""

    table: DataFrame


@dataclass(frozen=True)
class NgramCounts:
    """Materialised tables of ``gram``, ``uses``, ``log_ratio`` and ``gain`` for n = 1, 2, ...

    ``gain`` is an n-gram's log ratio minus that of its suffix (all words but the first).
    """

    tables: tuple[DataFrame, ...]
    words: int


def store_words(docs_df: DataFrame, scratch: Workspace) -> StoredWords:
    """Tokenize each ``text`` once and materialise the result for both counting and scoring."""
    with overridden(docs_df.sparkSession, _WORD_FILES):
        return StoredWords(scratch.keep(_hash_words(docs_df)))


def count_ngrams(
    corpus: DataFrame | StoredWords,
    folder: str,
    order: int = 2,
    leave_one_out: bool = False,
) -> NgramCounts:
    """Count all n-grams in ``text`` up to ``order`` and write them to new tables in ``folder``.

    Set ``leave_one_out`` when scoring the training corpus. It decrements every count so that no
    occurrence contributes to its own score. N-grams never cross document boundaries. Duplicate rows
    are counted separately, and null texts have no words.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    discount = int(leave_one_out)
    count_expr = (count("*") - discount).alias("uses")
    is_known = col("uses") > 0

    with workspace(_hash_words(corpus).sparkSession, "ngrams") as scratch:
        tokenized = (
            corpus if isinstance(corpus, StoredWords) else store_words(corpus, scratch)
        )
        unigrams_df = (
            _explode_positions(tokenized, 1)
            .filter(col("reach") == 1)
            .select(_hash_ngram(1).alias("gram"))
        )
        unigram_counts_df = written(
            unigrams_df.groupBy("gram").agg(count_expr), f"{folder}/1"
        )
        num_words = max(
            (unigram_counts_df.agg(F.sum(col("uses") + discount)).first()[0] or 0)
            - discount,
            1,
        )
        table = unigram_counts_df.filter(is_known).withColumn(
            "log_ratio", _fixed_point_log(col("uses") / num_words)
        )
        tables = [
            table.withColumn(
                "gain", col("log_ratio") - _fixed_point_log(lit(1 / num_words))
            )
        ]

        for n in range(2, order + 1):
            shard_dfs = [
                scratch.keep(shard.agg(count_expr).filter(is_known))
                for shard in _group_ngrams(tokenized, n)
            ]
            counts = reduce(DataFrame.unionByName, shard_dfs)
            if n == 2:
                counts = counts.withColumn("ending", col("word"))
            tables.append(
                written(_with_log_ratios(counts, tables[-1]), f"{folder}/{n}")
            )
    return NgramCounts(tuple(tables), num_words)


def backoff_scores(
    docs: DataFrame | StoredWords,
    counts: NgramCounts,
    backoff: float = 0.4,
    max_broadcast_grams: int = 500_000,
) -> DataFrame:
    """Return ``n_words``, ``log_score`` (a sum of natural logs) and ``perplexity`` per ``doc_id``.

    Up to ``max_broadcast_grams`` of the most frequent n-grams of each order are looked up with a
    broadcast join. This keeps hot keys out of the shuffle joins used for the remaining n-grams.
    The limit does not affect the scores.

    A null text or one without words has 0 words, a log score of 0 and a null perplexity. Rows with
    the same id are summed. Other columns are ignored, and empty input yields empty output.
    """
    order = len(counts.tables)
    penalty = round(math.log(backoff) * _UNIT)

    def apply_backoff(n: int, log_ratio: Column) -> Column:
        return log_ratio + (col("reach") - n) * penalty

    tokens_df = _explode_positions(docs, order).select(
        "doc_id",
        "reach",
        apply_backoff(0, _fixed_point_log(lit(1 / counts.words))).alias("score"),
        *[
            when(col("reach") >= n, _hash_ngram(n)).alias(f"gram_{n}")
            for n in range(1, order + 1)
        ],
    )
    rare_tables, total_rare = {}, 0
    for n in range(order, 0, -1):
        frequent_df, rare_df, num_rare = _split_by_frequency(
            counts.tables[n - 1], max_broadcast_grams
        )
        is_unmatched = col("log_ratio").isNull()
        # A match resolves this order and all lower ones, so null their keys to skip those lookups.
        pending_keys = {
            f"gram_{k}": when(is_unmatched, col(f"gram_{k}")) for k in range(1, n + 1)
        }
        score = coalesce(apply_backoff(n, col("log_ratio")), "score")
        tokens_df = tokens_df.join(
            broadcast(frequent_df), col(f"gram_{n}") == col("gram"), "left"
        )
        tokens_df = tokens_df.withColumns({"score": score, **pending_keys}).drop(
            "gram", "log_ratio"
        )
        if num_rare:
            rare_tables[f"gram_{n}"] = rare_df
            total_rare += num_rare

    scores_df = tokens_df.select(
        "doc_id", "score", isnotnull("reach").cast("int").alias("n_words")
    )
    if rare_tables:
        # A known n-gram's suffix is also known, so the gains sum to the longest match's score.
        pending_df = tokens_df.filter(reduce(or_, map(isnotnull, rare_tables))).select(
            "doc_id", explode(array(*rare_tables)).alias("gram")
        )
        gains_df = _with_join_hint(
            reduce(DataFrame.unionByName, rare_tables.values()), total_rare
        )
        adjustments_df = pending_df.join(gains_df, "gram").select(
            "doc_id", (col("gain") - penalty).alias("score"), lit(0).alias("n_words")
        )
        scores_df = scores_df.unionByName(adjustments_df)

    totals_df = scores_df.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"),
        (zeroifnull(F.sum("score")) / _UNIT).alias("log_score"),
    )
    return totals_df.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _group_ngrams(corpus: StoredWords, n: int) -> list[GroupedData]:
    """Split n-grams into disjoint shards grouped by ``context``, ``word`` and (n > 2) ``ending``.

    ``word`` is the last word, ``context`` the prefix before it, and ``ending`` the suffix after the
    first word.
    """
    keys = [_hash_ngram(n - 1, 1).alias("context"), _hash_ngram(1).alias("word")]
    if n > 2:
        keys.append(_hash_ngram(n - 1).alias("ending"))
    ngrams_df = _explode_positions(corpus, n).filter(col("reach") == n)
    return [
        ngrams_df.filter(pmod(_hash_ngram(n), _PARTS) == shard).groupBy(keys)
        for shard in range(_PARTS)
    ]


def _with_log_ratios(counts: DataFrame, lower_order_df: DataFrame) -> DataFrame:
    """Build the table for order n from its counts and the table for order n - 1."""
    lower_order_df = _with_join_hint(lower_order_df, lower_order_df.count())
    contexts_df = lower_order_df.selectExpr("gram AS context", "uses AS total")
    suffixes_df = lower_order_df.selectExpr("gram AS ending", "log_ratio AS below")
    ratios_df = counts.join(contexts_df, "context").select(
        "ending",
        xxhash64("context", "word").alias("gram"),
        "uses",
        _fixed_point_log(col("uses") / col("total")).alias("log_ratio"),
    )
    gain = (col("log_ratio") - col("below")).alias("gain")
    return ratios_df.join(suffixes_df, "ending").select(
        "gram", "uses", "log_ratio", gain
    )


def _hash_words(docs: DataFrame | StoredWords) -> DataFrame:
    if isinstance(docs, StoredWords):
        return docs.table
    hashes = transform(
        extract_matches(lower("text"), _WORD), lambda word: xxhash64(word)
    )
    return select_id_and_text(docs).select("doc_id", hashes.alias("words"))


def _explode_positions(docs: DataFrame | StoredWords, order: int) -> DataFrame:
    """Explode to one row per word, where ``word_k`` is the hash of the word at lag k.

    ``reach`` is the highest n-gram order ending at that position. A text without words yields one
    row of nulls.
    """
    words_df = _hash_words(docs)
    position = col("at")
    return words_df.select(
        "doc_id", "words", posexplode_outer("words").alias("at", "word")
    ).select(
        "doc_id",
        when(position >= order, order).otherwise(position + 1).alias("reach"),
        col("word").alias("word_0"),
        *[get("words", position - lag).alias(f"word_{lag}") for lag in range(1, order)],
    )


def _hash_ngram(n: int, lag: int = 0) -> Column:
    """Hash the n-gram that ends ``lag`` positions before the current word."""
    return reduce(xxhash64, [col(f"word_{k}") for k in reversed(range(lag, lag + n))])


def _fixed_point_log(ratio: Column) -> Column:
    return floor(log(ratio) * _UNIT + 0.5).cast("int")


def _split_by_frequency(
    table: DataFrame, max_frequent: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return up to ``max_frequent`` top n-grams, the remaining rare n-grams, and the rare count."""
    freq_bucket = floor(4 * log2("uses"))  # fewer than 256 distinct values
    bucket_sizes = dict(table.groupBy(freq_bucket).count().collect())
    cutoff = max(bucket_sizes, default=0) + 1
    num_frequent = 0
    for bucket in sorted(bucket_sizes, reverse=True):
        if num_frequent + bucket_sizes[bucket] > max_frequent:
            break
        cutoff = bucket
        num_frequent = num_frequent + bucket_sizes[bucket]
    frequent_df = table.filter(freq_bucket >= cutoff).select("gram", "log_ratio")
    rare_df = table.filter(freq_bucket < cutoff).select("gram", "gain")
    return frequent_df, rare_df, sum(bucket_sizes.values()) - num_frequent


def _with_join_hint(table: DataFrame, rows: int) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting if partitions fit in memory, else sort-merge."""
    fits_in_memory = rows <= _MAX_HASHED_ROWS_PER_TASK * get_shuffle_partitions(
        table.sparkSession
    )
    return table.hint("shuffle_hash" if fits_in_memory else "merge")
