"""Document frequencies of character n-grams."""

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_aspects.functions.batches.characters import CHARACTERS_AT_ONCE, split_batch
from review_aspects.functions.batches.phrases import count_ngrams
from review_aspects.operators.vectors import sum_vectors

HAN_CHARACTERS = range(0x4E00, 0xA000)
NON_NUL_CHARACTERS = range(1, 0x110000)
_MAX_BUFFERED_COUNTS = 10_000_000


def count_phrases(
    df: DataFrame,
    text_col: Column | str,
    lengths: Collection[int],
    labels_col: Column | str,
    label_values: list,
    alphabet: range = HAN_CHARACTERS,
) -> DataFrame:
    """Count the texts containing each ``phrase``, in total (``texts``) and per label (``by_label``).

    ``labels_col`` is an array of distinct members of ``label_values``, whose order ``by_label``
    follows. Length 0 gives the empty phrase, which matches every row. Counts are pre-aggregated
    within each Arrow batch, which is about three times as fast as exploding the texts.
    """
    max_chunk_characters = min(
        CHARACTERS_AT_ONCE, _MAX_BUFFERED_COUNTS // max(len(label_values), 1)
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch.column(0), max_chunk_characters):
                yield from count_ngrams(
                    *batch[chunk].columns, label_values, lengths, alphabet
                )

    schema = "phrase string, texts bigint, by_label array<bigint>"
    inputs = df.select(text_col, labels_col).toDF("text", "labels")
    partial_counts = inputs.mapInArrow(count_batches, schema)
    return partial_counts.groupBy("phrase").agg(
        F.sum("texts").alias("texts"), sum_vectors("by_label", len(label_values))
    )
