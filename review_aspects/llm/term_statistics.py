"""Corpus term statistics: feature selection, term counts and inverse document frequency."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    when,
)

from review_aspects.llm.kernels.ragged import to_list_array, split_batches
from review_aspects.llm.kernels.term_vectors import count_terms
from review_aspects.llm.kernels.words import split_words, build_word_classes
from review_aspects.llm.runtime import CachedBroadcast


def select_discriminative_words(
    examples_df: DataFrame, min_lift: float, min_g_statistic: float
) -> DataFrame:
    """Return each ``word`` associated with the positive class.

    Expects materialized rows of ``text`` and a 0/1 ``label``. A word's relative document frequency
    must be at least ``min_lift`` times as high in positive texts as in negative ones, with a G
    statistic of at least ``min_g_statistic``. If both thresholds are 0, every word qualifies.
    """
    word_classes = build_word_classes()

    def count_docs_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"], word_classes)
            batch_vocabulary = pc.utf8_lower(words.distinct).unique()
            terms, _, offsets = count_terms(words, batch_vocabulary)
            labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
            negatives, positives = (
                np.bincount(terms[labels == n], minlength=len(batch_vocabulary))
                for n in (0, 1)
            )
            yield pa.record_batch(
                {"word": batch_vocabulary, "zeros": negatives, "ones": positives}
            )

    total, total_positives = examples_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    negatives = col("zeros")
    positives = col("ones")
    total_negatives = total - total_positives

    def compute_g_term(observed: Column, class_size: int) -> Column:
        expected = (negatives + positives) * (class_size / max(total, 1))
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    g_statistic = greatest(
        compute_g_term(positives, total_positives)
        + compute_g_term(negatives, total_negatives),
        lit(0),
    )
    return (
        examples_df.mapInArrow(
            count_docs_by_label, "word string, zeros bigint, ones bigint"
        )
        .groupBy("word")
        .agg(F.sum(negatives).alias("zeros"), F.sum(positives).alias("ones"))
        .filter(
            (positives * total_negatives >= min_lift * negatives * total_positives)
            & (g_statistic >= min_g_statistic)
        )
        .select("word")
    )


def compute_term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace ``text`` with ``terms`` (vocabulary indices) and their ``counts``."""
    broadcast = CachedBroadcast(texts.sparkSession, (vocabulary, build_word_classes()))
    passthrough_schema = texts.drop("text").schema

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocabulary, word_classes = broadcast.value
        for batch in split_batches(batches):
            terms, counts, offsets = count_terms(
                split_words(batch["text"], word_classes), local_vocabulary
            )
            term_columns = {
                "terms": to_list_array(terms, offsets),
                "counts": to_list_array(counts, offsets),
            }
            yield pa.record_batch(
                term_columns | {name: batch[name] for name in passthrough_schema.names}
            )

    schema = f"terms array<bigint>, counts array<bigint>, {passthrough_schema.toDDL()}"
    return texts.mapInArrow(count_batch_terms, schema)


def compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the smoothed inverse document frequency of each vocabulary term over all texts."""
    # Append sentinel term -1 to every document so that the last element holds the document count.
    terms = explode(array_append("terms", -1)).alias("term")
    doc_counts = (
        compute_term_counts(texts, vocabulary)
        .select(terms)
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(len(vocabulary) + 1)
    doc_frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1])) + 1
