"""Literal, case-sensitive substring matching of a table of entries against a text column.

An entry is a ``term`` with a ``tag`` of any type. Entries are independent of each other: terms
may overlap or repeat, and each entry that matches yields its own tag. The empty term matches every
non-null text, while a null term or a null text matches nothing.

``build_term_matcher`` checks the size of the entries and picks one of two equivalent strategies.
Both avoid a cross join of texts and terms.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from review_aspects.functions.batches.characters import split_batch
from review_aspects.functions.batches.trie import TermTrie
from review_aspects.functions.text import digest, count_occurrences, extract_substrings
from review_aspects.session import broadcast_if_small, checkpoint

MAX_BROADCAST_ENTRIES_KEY = "spark.reviewAspects.maxBroadcastEntries"
_DEFAULT_MAX_BROADCAST_ENTRIES = 200_000
_BROADCAST_CHARACTERS_PER_ENTRY = 10
_SHORT_TERM_MAX_LENGTH = 64
_BLOOM_FILTER_WORDS = 2**20
_STREAM_SALT_BUCKETS = 16


class TermMatcher(Protocol):
    """Matches entries against ``text_col`` of a DataFrame and adds the column ``output``."""

    is_broadcast: bool

    def tag(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        """Add an array with the tags of all matching entries, in no particular order."""

    def explode(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        """Return a row per matching entry, replacing the text with its tag. Supports streaming."""

    def count_tags(
        self, df: DataFrame, text_col: str, output: str, size: int
    ) -> DataFrame:
        """Add a vector with the number of matching entries for each tag in ``range(size)``."""

    def tag_occurrences(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        """Add each non-empty entry's tag once per non-overlapping occurrence, left to right."""

    def tag_longest(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        """Add the tags of the non-overlapping, leftmost-longest matches."""

    def locate(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        """Add ``start, end, tag`` for each occurrence of a non-empty entry, in any order."""


def build_term_matcher(entries: DataFrame, tag: Column) -> TermMatcher:
    """Build a matcher for the ``term`` column of ``entries``, evaluating ``tag`` for each row."""
    entries = entries.select("term", tag.alias("tag")).dropna(subset="term")
    collected_entries = _collect_if_small(entries)
    if collected_entries is None:
        return JoinMatcher(entries)
    return TrieMatcher(collected_entries, entries.schema["tag"].dataType)


def _collect_if_small(entries: DataFrame) -> list[Row] | None:
    """Collect all entries, or return ``None`` if they are too many or too long to broadcast.

    The common case needs only one bounded fetch. It excludes long terms, which are collected only
    after their total length has been checked.
    """
    configured_limit = entries.sparkSession.conf.get(MAX_BROADCAST_ENTRIES_KEY, None)
    max_entries = (
        _DEFAULT_MAX_BROADCAST_ENTRIES
        if configured_limit is None
        else int(configured_limit)
    )
    max_characters = max_entries * _BROADCAST_CHARACTERS_PER_ENTRY
    is_short = F.length("term") <= _SHORT_TERM_MAX_LENGTH
    head = entries.select(when(is_short, col("term")), when(is_short, col("tag"))).take(
        max_entries + 1
    )
    if len(head) > max_entries:
        return None
    if all(term is not None for term, _ in head):
        return head if sum(len(term) for term, _ in head) <= max_characters else None
    total_characters = entries.agg(F.sum(F.length("term"))).first()[0]
    return entries.collect() if total_characters <= max_characters else None


class TrieMatcher:
    """Sends the entries to every task as a trie, so texts are matched without a shuffle."""

    is_broadcast = True

    def __init__(self, entries: Iterable[tuple[str, Any]], tag_type: DataType):
        tags_by_term = defaultdict(list)
        for term, tag in entries:
            tags_by_term[term].append(tag)
        tag_lists = pa.array(
            list(tags_by_term.values()), to_arrow_type(ArrayType(tag_type).toNullable())
        )
        self._tags_type = from_arrow_type(tag_lists.type)
        self._trie = TermTrie(list(tags_by_term), tag_lists)

    def tag(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        return df.withColumn(output, self._call(self._trie.contained, text_col))

    def explode(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        return df.withColumn(
            output, F.explode(self._call(self._trie.contained, text_col))
        ).drop(text_col)

    def count_tags(
        self, df: DataFrame, text_col: str, output: str, size: int
    ) -> DataFrame:
        search_fn = partial(self._trie.counted, size=size)
        return df.withColumn(output, self._call(search_fn, text_col, "array<int>"))

    def tag_occurrences(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        return df.withColumn(output, self._call(self._trie.repeated, text_col))

    def tag_longest(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        return df.withColumn(output, self._call(self._trie.longest, text_col))

    def locate(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        result_type = StructType().add("start", "integer").add("end", "integer")
        result_type = ArrayType(result_type.add("tag", self._tags_type.elementType))
        return df.withColumn(
            output, self._call(self._trie.located, text_col, result_type)
        )

    def _call(
        self,
        search_fn: Callable[[pa.Array], pa.Array],
        text_col: str,
        result_type: DataType | str | None = None,
    ) -> Column:
        @arrow_udf(result_type or self._tags_type)
        def match_terms(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [search_fn(texts[chunk]) for chunk in split_batch(texts)]
            )

        return match_terms(text_col)


class JoinMatcher:
    """Keeps the entries distributed and joins them with the substrings of each text.

    Most substrings match no term. A Bloom filter of ``_BLOOM_FILTER_WORDS`` 64-bit words, with one
    bit set per term, is broadcast to prune them before the shuffle. It has no false negatives.

    Rows have no unique key, so per-row results are computed once per distinct text and joined
    back on the text's digest. Both joins are equi-joins, so Spark can split skewed partitions.
    Streaming queries have no skew join handling, so they salt the join on terms instead.
    """

    is_broadcast = False

    def __init__(self, entries: DataFrame):
        entries = checkpoint(entries)
        self._entries = entries.toDF("_term", "_tag")
        self._no_tags = array().cast(
            ArrayType(entries.schema["tag"].dataType).toNullable()
        )
        self._lengths = sorted(
            entries.agg(collect_set(F.length("term"))).first()[0]
        ) or [1]
        entries_by_word_index = self._entries.groupBy(
            _bloom_word_index().alias("_word")
        )
        self._sieve = checkpoint(
            entries_by_word_index.agg(bit_or(_bloom_bit_mask()).alias("_bits"))
        )

    def tag(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        matches = self._matches(_deduplicate_texts(df, text_col), text_col)
        tags_by_digest = matches.groupBy("_digest").agg(
            collect_list("_tag").alias("_found")
        )
        return self._join_back(df, text_col, tags_by_digest, col("_found"), output)

    def explode(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        return (
            self._matches(df, text_col)
            .withColumn(output, col("_tag"))
            .drop("_term", "_tag")
        )

    def count_tags(
        self, df: DataFrame, text_col: str, output: str, size: int
    ) -> DataFrame:
        def count_tag(_: Column, tag: Column) -> Column:
            return F.size(output) - F.size(array_remove(output, tag))

        counts = transform(array_repeat(lit(0), size), count_tag)
        return self.tag(df, text_col, output).withColumn(output, counts)

    def tag_occurrences(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        matches = self._matches(_deduplicate_texts(df, text_col), text_col).where(
            col("_term") != ""
        )
        entries_by_digest = matches.groupBy("_digest").agg(
            collect_list(struct("_term", "_tag")).alias("_found")
        )

        def repeat_tag(entry: Column) -> Column:
            return array_repeat(
                entry["_tag"], count_occurrences(col(text_col), entry["_term"])
            )

        tags = flatten(transform("_found", repeat_tag))
        return self._join_back(df, text_col, entries_by_digest, tags, output)

    def tag_longest(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        spans = self._spans(df, text_col)
        return self._join_back(
            df, text_col, spans, self._without_overlaps(col("_found")), output
        )

    def locate(self, df: DataFrame, text_col: str, output: str) -> DataFrame:
        def expand_span_tags(span: Column) -> Column:
            offsets = [span[name].alias(name) for name in ("start", "end")]
            return transform(span.tags, lambda tag: struct(*offsets, tag.alias("tag")))

        matches = flatten(transform("_found", expand_span_tags))
        return self._join_back(df, text_col, self._spans(df, text_col), matches, output)

    def _spans(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return all tagged match spans per distinct text, sorted by start, then longest first."""
        start, length = col("start"), col("length")
        substrings = (
            _deduplicate_texts(df.where(col(text_col) != ""), text_col)
            .select("_digest", split(text_col, "").alias("characters"))
            .withColumn("start", F.explode(sequence(lit(0), F.size("characters") - 1)))
            .withColumn("length", F.explode(lit(self._lengths)))
            .where((length > 0) & (start + length <= F.size("characters")))
            .withColumn(
                "_term", array_join(F.slice("characters", start + 1, length), "")
            )
        )
        terms = self._entries.groupBy("_term").agg(collect_list("_tag").alias("tags"))
        # Casting the grouping key forces a new shuffle for the join, so Spark can split skewed terms.
        terms = terms.select(col("_term").cast("binary").alias("_bytes"), "tags")
        span = struct(start, -length, (start + length).alias("end"), "tags")
        return (
            self._sieved(substrings)
            .join(terms, col("_term").cast("binary") == col("_bytes"))
            .groupBy("_digest")
            .agg(sort_array(collect_list(span)).alias("_found"))
        )

    def _matches(self, df: DataFrame, text_col: str) -> DataFrame:
        lengths = [length for length in self._lengths if length] or [1]
        substrings = df.withColumn(
            "_term", F.explode(extract_substrings(col(text_col), lengths))
        )
        candidates = self._sieved(substrings.drop(text_col))
        entries = self._entries
        join_keys = ["_term"]
        if df.isStreaming:
            candidates = candidates.withColumn(
                "_salt", spark_partition_id() % _STREAM_SALT_BUCKETS
            )
            entries = entries.withColumn(
                "_salt", F.explode(lit(list(range(_STREAM_SALT_BUCKETS))))
            )
            join_keys.append("_salt")
        matches = candidates.join(entries, join_keys).drop("_salt")
        if 0 not in self._lengths:
            return matches
        # The empty term matches every text. Broadcast its few entries to avoid shuffling the rows.
        empty_entries = broadcast_if_small(self._entries.where(F.length("_term") == 0))
        empty_substrings = df.withColumn("_term", substring(text_col, 1, 0)).drop(
            text_col
        )
        return matches.unionByName(empty_substrings.join(empty_entries, "_term"))

    def _sieved(self, substrings: DataFrame) -> DataFrame:
        is_bit_set = (_bloom_word_index() == col("_word")) & (
            _bloom_bit_mask().bitwiseAND(col("_bits")) != 0
        )
        return substrings.join(broadcast(self._sieve), is_bit_set, "semi")

    def _without_overlaps(self, spans: Column) -> Column:
        def make_state(cursor: Column, tags: Column) -> Column:
            return struct(cursor.alias("cursor"), tags.alias("tags"))

        def update_state(state: Column, span: Column) -> Column:
            next_state = make_state(span["end"], concat(state.tags, span.tags))
            return when(span["start"] >= state.cursor, next_state).otherwise(state)

        return aggregate(spans, make_state(lit(0), self._no_tags), update_state).tags

    def _join_back(
        self,
        df: DataFrame,
        text_col: str,
        matches: DataFrame,
        tags: Column,
        output: str,
    ) -> DataFrame:
        """Join each text's ``_found`` array back to its rows and compute ``tags`` from it.

        Spark splits a skewed key, such as a very common comment, only if both sides of the join come
        straight from a shuffle. Joining ``matches`` on its unhexed grouping key forces that shuffle.
        """
        joined = df.join(matches, digest(col(text_col)) == unhex("_digest"), "left")
        return joined.withColumn(output, coalesce(tags, array())).drop(
            "_digest", "_found"
        )


def _bloom_word_index() -> Column:
    return pmod(xxhash64("_term"), lit(_BLOOM_FILTER_WORDS))


def _bloom_bit_mask() -> Column:
    return expr("shiftleft(1L, pmod(hash(_term), 64))")


def _deduplicate_texts(df: DataFrame, text_col: str) -> DataFrame:
    texts = df.select(text_col).dropna().distinct()
    return texts.withColumn("_digest", F.hex(digest(col(text_col))))
