"""Language identification for documents and for spans within mixed-language documents.

A word's candidate languages are those seen in its script during training. Naive Bayes on character
n-grams scores the candidates, and Viterbi decoding picks the best label sequence, with a penalty
for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, when

from review_aspects.llm.kernels.ragged import (
    CHARACTERS_AT_ONCE,
    to_list_array,
    split_batches,
    offsets_to_row_indices,
)
from review_aspects.llm.kernels.scripts import (
    NGRAM_BUCKETS,
    MAX_NGRAM_LENGTH,
    NUM_SCRIPT_CLASSES,
    build_script_classes,
    extract_word_features,
)
from review_aspects.llm.kernels.viterbi import decode_spans
from review_aspects.llm.kernels.words import split_words
from review_aspects.llm.runtime import CachedBroadcast, select_id_and_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_MAX_SCORES_PER_CHUNK = 16_000_000
_SMOOTHING = 0.01  # probability mass distributed uniformly over all n-grams
_MIN_SCRIPT_SHARE = 0.02
_MIN_WORD_SCORE = -6.0  # keeps a single name or typo from triggering a language switch
_SCRIPT_MISMATCH_SCORE = -1000.0
_SPANS_TYPE = "array<struct<lang string, start bigint, end bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, lang_pred string, score double, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language script usage and fixed-width vectors of n-gram log probabilities."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    classes: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a language-by-word score matrix in which each word's best candidate scores 0."""
        scripts, word_ids, buckets = extract_word_features(words, self.classes)
        log_likelihoods = [
            np.bincount(word_ids, row.take(buckets), len(words))
            for row in self.log_probabilities
        ]
        is_candidate = self.uses_script[:, scripts]
        scores = np.array(log_likelihoods) / MAX_NGRAM_LENGTH
        scores -= scores.max(axis=0, where=is_candidate, initial=-np.inf)
        scores = np.where(
            is_candidate, np.maximum(scores, _MIN_WORD_SCORE), _SCRIPT_MISMATCH_SCORE
        )
        return np.where(is_candidate.any(axis=0), scores, 0).astype(np.float32)


def learn_languages(training_df: DataFrame) -> LanguageProfiles:
    """Train profiles by counting n-grams and scripts in the full ``text`` of rows with a ``lang``.

    Each task pre-aggregates fixed-width count vectors, so at most ``MAX_LANGUAGES`` are collected.
    """
    lang = col("lang").cast("string")
    labelled_df = training_df.select(
        make_valid_utf8("text").alias("text"), lang
    ).dropna()
    languages_df = training_df.select(lang).dropna().distinct()
    languages = sorted(row.lang for row in languages_df.take(MAX_LANGUAGES + 1)) or [
        UNDETERMINED
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    classes = build_script_classes()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(
            lambda: np.zeros(NGRAM_BUCKETS + NUM_SCRIPT_CLASSES)
        )
        for batch in split_batches(batches):
            for language in batch["lang"].unique():
                words = split_words(
                    batch["text"].filter(pc.equal(batch["lang"], language)), classes
                )
                word_counts = np.bincount(words.ids)
                scripts, word_ids, buckets = extract_word_features(
                    words.distinct, classes
                )
                lang_counts = counts_by_lang[languages.index(language.as_py())]
                lang_counts[:NGRAM_BUCKETS] += np.bincount(
                    buckets, word_counts[word_ids], NGRAM_BUCKETS
                )
                lang_counts[NGRAM_BUCKETS:] += np.bincount(
                    scripts, word_counts, NUM_SCRIPT_CLASSES
                )
        for lang_id, lang_counts in counts_by_lang.items():
            nonzero = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                {
                    "cell": lang_id * len(lang_counts) + nonzero,
                    "uses": lang_counts[nonzero].astype(int),
                }
            )

    grouped_counts = labelled_df.mapInArrow(
        count_features, "cell bigint, uses bigint"
    ).groupBy("cell")
    totals = grouped_counts.agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros((len(languages), NGRAM_BUCKETS + NUM_SCRIPT_CLASSES))
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [NGRAM_BUCKETS])
    )
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / NGRAM_BUCKETS
    )
    uses_script = script_freqs >= _MIN_SCRIPT_SHARE
    return LanguageProfiles(
        tuple(languages), log_probabilities.astype(np.float32), uses_script, classes
    )


def identify_languages(
    docs_df: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 10.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row, using only its full text.

    Each span has a ``lang`` and a zero-based code point range ``[start, end)``. The prediction is
    the language with the most letters, with ties broken by name. Its score is its fraction of the
    letters times the posterior probability that its spans are in that language.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if
    the profiles are empty. Scripts that no language uses contribute no evidence. Duplicate rows are
    preserved, other columns are ignored, and empty input yields empty output. No shuffle is needed.
    """
    broadcast_profiles = CachedBroadcast(docs_df.sparkSession, profiles)
    max_chars = min(
        CHARACTERS_AT_ONCE, _MAX_SCORES_PER_CHUNK // len(profiles.languages)
    )

    def identify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_chars):
            predictions = _identify_batch(
                batch["text"], broadcast_profiles.value, switch_penalty
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    is_identifiable = col("text").rlike(r"\p{L}") & lit(
        bool(profiles.uses_script.any())
    )
    texts_df = select_id_and_text(docs_df).withColumn(
        "text", when(is_identifiable, col("text")).otherwise("")
    )
    return texts_df.mapInArrow(identify_partition, _RESULT_SCHEMA)


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> dict:
    words = split_words(texts, profiles.classes)
    scores = profiles.word_scores(words.distinct).take(words.ids, axis=1)
    span_starts, labels = decode_spans(scores, words.offsets, switch_penalty)
    span_ends = np.append(span_starts, len(words.ids))[1:] - 1
    span_offsets = np.searchsorted(span_starts, words.offsets)
    span_rows = offsets_to_row_indices(span_offsets)
    rows = np.arange(len(texts))

    letter_counts, log_scores = np.zeros((2, len(texts), len(profiles.languages)))
    np.add.at(
        letter_counts, (span_rows, labels), np.add.reduceat(words.lengths, span_starts)
    )
    top_lang = letter_counts.argmax(axis=1)
    is_top_lang = labels == top_lang[span_rows]
    np.add.at(
        log_scores,
        span_rows[is_top_lang],
        np.add.reduceat(scores, span_starts, axis=1).T[is_top_lang],
    )
    likelihoods = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    letter_share = letter_counts[rows, top_lang] / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    languages = pa.array(profiles.languages)
    spans = pa.StructArray.from_arrays(
        [
            languages.take(labels),
            words.starts[span_starts],
            words.starts[span_ends] + words.lengths[span_ends],
        ],
        ["lang", "start", "end"],
    )
    return {
        "lang_pred": pc.if_else(
            letter_share > 0, languages.take(top_lang), UNDETERMINED
        ),
        "score": letter_share * likelihoods[rows, top_lang] / likelihoods.sum(axis=1),
        "spans": to_list_array(spans, span_offsets),
    }
