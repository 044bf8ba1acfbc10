"""Unsupervised word discovery for unsegmented text, based on character n-gram statistics."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    zeroifnull,
)

from review_aspects.functions.batches.characters import split_batch
from review_aspects.functions.batches.runs import (
    UNIGRAM_LENGTHS,
    count_windows,
    pack_windows,
)
from review_aspects.functions.text import HAN_PATTERN, split_clauses
from review_aspects.session import (
    broadcast_if_small,
    checkpoint,
    overridden,
    ensure_min_partitions,
)
from review_aspects.sources.filesystem import escape_glob, scratch_folder

_LATIN_WORD_PATTERN = r"([\p{IsLatin}\p{Nd}][\p{IsLatin}\p{Nd}\p{Mn}]+)"
_NON_HAN_PATTERN = HAN_PATTERN.replace("[", "[^")
# Longer n-grams are sharded by a longer prefix to reduce skew from common words.
_FIRST_PASS_LENGTHS = (UNIGRAM_LENGTHS, range(2, 4), range(4, 13))
_PREFIX_LENGTH = 6
_CHARACTERS_PER_SHARD = 500_000
_FREQUENT_SHARE = 2e-6
# Clauses are short, so the default 10,000 rows would leave each shard only a few windows per batch.
_LARGE_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "200000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def extract_distinct_clauses(reviews: DataFrame) -> DataFrame:
    """Split comments into deduplicated ``clause`` rows so copied text does not inflate counts."""
    clauses = reviews.select(explode(split_clauses(col("comment"))).alias("clause"))
    return ensure_min_partitions(checkpoint(clauses.distinct()))


def discover_words(
    clauses: DataFrame,
    min_count: int = 5,
    min_cohesion: float = 20.0,
    max_dependence: float = 0.7,
    compound_ratio: float = 4.0,
) -> DataFrame:
    """Return each ``word``, of any length, that occurs at least ``min_count`` times in ``clause``.

    A sequence of Latin letters and digits is a word. A Chinese character n-gram is a word if

    * it has free boundaries: no single character precedes or follows it in a ``max_dependence``
      fraction of its occurrences;
    * it is cohesive: for every two-way split, it is at least ``min_cohesion`` times as frequent
      as expected if the parts were independent; and
    * it is not a compound: it does not begin or end with a word at least ``compound_ratio`` times
      as frequent.
    """
    count = col("count")
    total_chars = clauses.agg(zeroifnull(F.sum(length("clause")))).first()[0]
    is_candidate = col("opens") & col("closes") & (count >= min_count)

    def filter_by_cohesion(words: DataFrame, part_counts: DataFrame) -> DataFrame:
        return checkpoint(
            _with_part_counts(words, part_counts)
            .groupBy("word", "count")
            .agg(
                F.max(col("head_count") / total_chars * col("tail_count")).alias(
                    "by_chance"
                )
            )
            .filter(count >= col("by_chance") * min_cohesion)
        )

    def drop_compounds(words: DataFrame, part_counts: DataFrame) -> DataFrame:
        return checkpoint(
            _with_part_counts(words, part_counts)
            .groupBy("word", "count")
            .agg(F.max(greatest("head_count", "tail_count")).alias("part_count"))
            .filter(isnull("part_count") | (col("part_count") < count * compound_ratio))
        )

    with scratch_folder(clauses.sparkSession, "character-runs") as scratch_dir:
        num_shards = total_chars // _CHARACTERS_PER_SHARD + 1
        ngrams = _find_frequent_ngrams(
            clauses, min_count * max_dependence, max_dependence, num_shards, scratch_dir
        )
        # Nearly all candidates are compounds of a few frequent words, whose own parts are frequent
        # too. Pruning those first leaves few whose parts must be looked up in the full n-gram table.
        frequent = checkpoint(ngrams.filter(count >= total_chars * _FREQUENT_SHARE))
        candidates = ngrams.filter(is_candidate)
        pruned_candidates = drop_compounds(
            candidates, filter_by_cohesion(frequent.filter(is_candidate), frequent)
        )
        candidates_and_parts = _store_words_and_parts(candidates, pruned_candidates)
        cohesive_words = filter_by_cohesion(
            candidates_and_parts, _store_words_and_parts(ngrams, candidates_and_parts)
        )
    chinese_words = drop_compounds(
        cohesive_words.join(pruned_candidates, "word", "semi"), cohesive_words
    )
    latin_words = clauses.select(
        _explode_matches(col("clause"), _LATIN_WORD_PATTERN).alias("word")
    )
    latin_words = latin_words.groupBy("word").count().filter(count >= min_count)
    return chinese_words.select("word").union(latin_words.select("word"))


def _explode_matches(text: Column, pattern: str) -> Column:
    return explode(regexp_extract_all(text, lit(pattern)))


def _find_frequent_ngrams(
    clauses: DataFrame,
    min_count: float,
    max_dependence: float,
    num_shards: int,
    scratch_dir: str,
) -> DataFrame:
    """Return ``word, count, opens, closes`` for frequent Chinese n-grams, stored in ``scratch_dir``.

    A multi-character n-gram ``opens`` a word unless the same character usually precedes it, and
    ``closes`` a word unless the same character usually follows it. Each pass shuffles every text
    position once per range of lengths. All occurrences of an n-gram go to the same shard, so rare
    n-grams are never materialized as rows.

    An n-gram of 6, 12, 24, ... characters is extended only if it opens a word, which limits the
    number of passes even when long passages repeat.
    """
    spark = clauses.sparkSession

    def count_pass(
        df: DataFrame, length_ranges: Sequence[range], anchored: bool
    ) -> DataFrame:
        ranges_by_min_length = {lengths.start: lengths for lengths in length_ranges}

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in split_batch(batch.column(0)):
                    for lengths in length_ranges:
                        yield pack_windows(
                            batch.column(0)[chunk], lengths, num_shards, anchored
                        )

        def count_shard(packed_windows: pa.Table) -> pa.Table:
            lengths = ranges_by_min_length[packed_windows["shortest"][0].as_py()]
            return count_windows(
                packed_windows, lengths, min_count, max_dependence, _PREFIX_LENGTH
            )

        ngrams = (
            df.mapInArrow(
                pack_batches,
                "shortest bigint, shard bigint, windows binary, counts binary",
            )
            .groupBy("shortest", "shard")
            .applyInArrow(
                count_shard, "word string, count bigint, opens boolean, closes boolean"
            )
        )
        path = f"{scratch_dir}/{min(ranges_by_min_length)}"
        with overridden(spark, _LARGE_BATCH_CONF):
            ngrams.write.parquet(path)
        return spark.read.schema(ngrams.schema).parquet(escape_glob(path))

    pass_results = [
        count_pass(
            clauses.select(make_valid_utf8("clause")),
            _FIRST_PASS_LENGTHS,
            anchored=False,
        )
    ]
    han_text = regexp_replace(concat(lit(" "), "clause"), f"{_NON_HAN_PATTERN}+", " ")
    seed_length = _FIRST_PASS_LENGTHS[-1][-1]
    while not (
        seeds := pass_results[-1].filter(col("opens") & (length("word") == seed_length))
    ).isEmpty():
        matches = _explode_matches(
            han_text, f"(?=(.{HAN_PATTERN}{{{seed_length + 1},{2 * seed_length + 1}}}))"
        )
        windows = clauses.filter(length("clause") > seed_length).select(
            matches.alias("window")
        )
        has_seed = expr(f"substr(window, 2, {seed_length}) = word")
        windows = windows.join(
            broadcast_if_small(seeds.select("word")), has_seed, "semi"
        )
        pass_results.append(
            count_pass(
                windows, [range(seed_length + 1, 2 * seed_length + 1)], anchored=True
            )
        )
        seed_length *= 2
    return reduce(DataFrame.union, pass_results)


def _explode_word_splits(words: DataFrame) -> DataFrame:
    """Return one row for each way to split a word into a ``head`` and a ``tail``."""
    splits = words.filter(length("word") > 1).selectExpr(
        "word", "count", "explode(sequence(1, length(word) - 1)) AS cut"
    )
    return splits.selectExpr(
        "word", "count", "left(word, cut) head", "substr(word, cut + 1) tail"
    )


def _store_words_and_parts(ngrams: DataFrame, words: DataFrame) -> DataFrame:
    """Checkpoint and return the n-grams that match one of ``words`` or its prefix or suffix."""
    join_keys = checkpoint(
        _explode_word_splits(words)
        .selectExpr("stack(3, word, head, tail) AS word")
        .distinct()
    )
    return checkpoint(ngrams.join(broadcast_if_small(join_keys), "word", "semi"))


def _with_part_counts(words: DataFrame, part_counts: DataFrame) -> DataFrame:
    """Return one row per word split, with ``head_count`` and ``tail_count`` from ``part_counts``."""
    part_counts = broadcast_if_small(part_counts)
    head_counts = part_counts.selectExpr("word AS head", "count AS head_count")
    tail_counts = part_counts.selectExpr("word AS tail", "count AS tail_count")
    return (
        _explode_word_splits(words)
        .join(head_counts, "head", "left")
        .join(tail_counts, "tail", "left")
    )
