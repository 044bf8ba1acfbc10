"""Detects benchmark items in documents, including copies with changed numbers, names or units.

Items and documents are normalised into templates and split into sliding windows, which are joined
on their hash. The windows that a document shares with an item at the same relative offset form an
alignment. An alignment is valid only if its slots are filled consistently: equal values in the item
map to equal values in the document, and distinct values to distinct ones. Names are detected by
capitalisation, so plain lower-cased tokens are also matched to catch copies with different casing.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    collect_list,
    count,
    exists,
    expr,
    flatten,
    least,
    lit,
    max_by,
    sequence,
    shiftright,
    size,
    struct,
)

from review_aspects.llm.kernels.ragged import split_batches, offsets_to_row_indices
from review_aspects.llm.kernels.templates import TokenizedBatch, tokenize_with_templates
from review_aspects.llm.kernels.words import hash_windows, build_word_classes
from review_aspects.llm.runtime import CachedBroadcast, select_id_and_text
from review_aspects.session import broadcast_if_small, checkpoint

_PREFILTER_BITS = 1 << 26
_WINDOWS_SCHEMA = (
    "doc_id long, template boolean, key long, at long, size long, fillers array<long>"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 4,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with ``coverage`` and ``altered``.

    A document matches an item if consistent alignments cover ``min_tokens`` of the item's tokens,
    or all of a shorter item. ``coverage`` is the fraction covered. ``altered`` is true if only a
    template match with different slot values reaches that coverage. An item shorter than ``window``
    forms a single window. Null or empty items never match, nor do items under ``min_item_tokens``,
    which are too short to be distinctive.

    Punctuation and extra columns are ignored. Duplicate rows do not affect the result.
    """

    def select_item_windows(
        tokenized: TokenizedBatch, keys: np.ndarray, width: int
    ) -> np.ndarray:
        widths = np.minimum(np.diff(tokenized.offsets), window)
        return np.flatnonzero(
            (widths == width)[offsets_to_row_indices(tokenized.offsets)[: len(keys)]]
        )

    item_texts = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    candidate_widths = list(range(min(min_item_tokens, window), window + 1))
    item_windows = checkpoint(
        _extract_windows(item_texts, candidate_widths, select_item_windows).distinct()
    )
    widths = [
        row[0] for row in item_windows.select(size("fillers")).distinct().collect()
    ]
    doc_windows = _extract_windows(docs, widths, _sieve(item_windows)).select(
        "doc_id",
        "template",
        "key",
        F.col("at").alias("doc_at"),
        F.col("fillers").alias("found"),
    )
    item_windows = broadcast_if_small(
        item_windows.withColumnRenamed("doc_id", "item_id")
    )

    # An alignment has at most one window per item token, so group sizes are bounded.
    slots = F.filter(arrays_zip("fillers", "found"), lambda slot: slot["fillers"] != 0)
    group_cols = ["doc_id", "item_id", "template", "size"]
    alignments = (
        doc_windows.join(item_windows, ["template", "key"])
        .groupBy(*group_cols, F.col("doc_at") - F.col("at"))
        .agg(
            _collect_array_union(
                sequence("at", F.col("at") + size("fillers") - 1)
            ).alias("covered"),
            _collect_array_union(slots).alias("slots"),
        )
    )
    distinct_counts = [
        size(array_distinct(col)) for col in ("slots.fillers", "slots.found")
    ]
    is_consistent = least(*distinct_counts) >= min_consistency * size("slots")
    covered_tokens = size(_collect_array_union(F.col("covered"))).alias("tokens")
    has_changed_slots = exists("slots", lambda slot: slot["fillers"] != slot["found"])
    matches = (
        alignments.filter(is_consistent)
        .groupBy(*group_cols)
        .agg(covered_tokens, bool_or(has_changed_slots).alias("refilled"))
        .filter(F.col("tokens") >= least("size", lit(min_tokens)))
    )
    coverage = F.col("tokens") / F.col("size")
    return matches.groupBy("doc_id", "item_id").agg(
        F.max(coverage).alias("coverage"),
        max_by("refilled", struct(coverage, ~F.col("refilled"))).alias("altered"),
    )


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each row of ``docs``.

    ``matches`` is the output of ``find_benchmark_matches``. The best match has the highest
    coverage, with ties broken by the smallest ``item_id``. Uncontaminated documents, including null
    or empty ones, get a null item and coverage 0. Rows with the same id, including null, get the
    same matches. An empty benchmark flags nothing, and an empty ``docs`` returns no rows.
    """
    best_match = F.min(
        struct((-F.col("coverage")).alias("rank"), "item_id", "coverage", "altered")
    )
    match_summary = matches.groupBy(F.col("doc_id").alias("matched_id")).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        docs.select("doc_id")
        .join(match_summary, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "best.item_id",
            "best.coverage",
            "best.altered",
        )
        .fillna({"n_items": 0, "coverage": 0.0, "altered": False})
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


def _extract_windows(
    docs: DataFrame,
    widths: list[int],
    select_starts: Callable[[TokenizedBatch, np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Extract each text's plain and template windows at the positions ``select_starts`` returns."""
    word_classes = build_word_classes()

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for is_template, tokenized in zip(
                (False, True), tokenize_with_templates(batch["text"], word_classes)
            ):
                for width in widths:
                    keys = hash_windows(tokenized.tokens, width)
                    windows = tokenized.windows(
                        select_starts(tokenized, keys, width), keys, width
                    )
                    doc_ids = batch["doc_id"].take(windows.pop("row"))
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "template": np.full(len(doc_ids), is_template),
                            **windows,
                        }
                    )

    return select_id_and_text(docs).mapInArrow(extract_partition, _WINDOWS_SCHEMA)


def _sieve(
    item_windows: DataFrame,
) -> Callable[[TokenizedBatch, np.ndarray, int], np.ndarray]:
    """Build a fixed-size bitmap prefilter from the item keys to drop most windows map-side."""
    bit_index = F.col("key").bitwiseAND(_PREFILTER_BITS - 1)
    mask = expr("shiftleft(1L, int(key & 63))")
    bitmap_words = item_windows.groupBy(shiftright(bit_index, 6).alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    table = bitmap_words.toArrow()
    bitmap = np.zeros(_PREFILTER_BITS // 64, "<i8")
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy()
    broadcast_bitmap = CachedBroadcast(item_windows.sparkSession, bitmap.view(np.uint8))

    def select_candidates(
        tokenized: TokenizedBatch, keys: np.ndarray, width: int
    ) -> np.ndarray:
        bit_indices = keys.view(np.int64) & (_PREFILTER_BITS - 1)
        bitmap_bytes = broadcast_bitmap.value.take(bit_indices >> 3)
        candidates = np.flatnonzero(bitmap_bytes)
        return candidates[
            bitmap_bytes[candidates] >> (bit_indices[candidates] & 7) & 1 == 1
        ]

    return select_candidates
