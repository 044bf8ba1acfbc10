"""Naive Bayes over character unigrams and bigrams, which requires no word segmentation."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from review_aspects.functions.batches.characters import hash_features, split_batch
from review_aspects.session import ensure_min_partitions

MAX_CLASSES = 1_001
MAX_PARAMETERS = 2**23


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes classifier that hashes features into ``width`` buckets to bound the model size.

    ``weights[c, b]`` is the log-likelihood of ``buckets[b]`` given ``classes[c]``. Buckets not seen
    in training are not stored and do not affect predictions.
    """

    classes: list
    class_type: DataType
    priors: np.ndarray
    width: int
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        text_col: str,
        label_col: str,
        fallback=None,
        smoothing: float = 0.3,
    ) -> "TextClassifier":
        """Fit a model with at most ``MAX_PARAMETERS`` weights from per-class feature counts.

        A null label is treated as its own class. With no examples, the model always predicts
        ``fallback``. Training only sums integers, so the result is independent of partitioning.
        """
        class_type = examples.schema[label_col].dataType
        label_counts = (
            examples.groupBy(label_col).count().orderBy(label_col).take(MAX_CLASSES + 1)
        )
        if len(label_counts) > MAX_CLASSES:
            raise ValueError(f"{label_col} has more than {MAX_CLASSES} distinct values")
        classes, class_sizes = map(
            list, zip(*(label_counts or [(fallback, 1)]), strict=True)
        )
        class_values = pa.array(classes, to_arrow_type(class_type))
        width = MAX_PARAMETERS // len(classes)

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in split_batch(batch[text_col]):
                    row_idx, buckets = hash_features(batch[text_col][chunk], width)
                    label_idx = pc.index_in(
                        batch[label_col][chunk], class_values
                    ).to_numpy()
                    cells = buckets * len(class_values) + label_idx[row_idx]
                    cells, text_counts = np.unique(cells, return_counts=True)
                    yield pa.record_batch({"cell": cells, "texts": text_counts})

        partial_counts = ensure_min_partitions(
            examples.select(text_col, label_col)
        ).mapInArrow(count_features, "cell long, texts long")
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
        )
        cell_buckets, class_idx = np.divmod(
            cell_counts["cell"].to_numpy(), len(classes)
        )
        buckets, bucket_idx = np.unique(cell_buckets, return_inverse=True)
        counts = np.full((len(classes), len(buckets)), smoothing)
        counts[class_idx, bucket_idx] += cell_counts["texts"].to_numpy()
        weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(classes, class_type, np.log(class_sizes), width, buckets, weights)

    def predict(self, text_col: Column | str) -> Column:
        """Return the most likely class for each text."""
        classes = pa.array(self.classes, to_arrow_type(self.class_type))
        priors = self.priors
        width = self.width
        weights = self.weights
        known_buckets = pd.Index(self.buckets)

        def predict_class_indices(texts: pa.Array) -> np.ndarray:
            row_idx, buckets = hash_features(texts, width)
            bucket_idx = known_buckets.get_indexer(buckets)
            row_idx, bucket_idx = row_idx[bucket_idx >= 0], bucket_idx[bucket_idx >= 0]
            log_likelihoods = [
                np.bincount(row_idx, row[bucket_idx], len(texts)) for row in weights
            ]
            return np.argmax(priors[:, None] + log_likelihoods, axis=0)

        @arrow_udf(self.class_type)
        def classify(texts: pa.Array) -> pa.Array:
            encoded = texts.fill_null("").dictionary_encode()
            distinct_texts = encoded.dictionary
            class_idx = np.concatenate(
                [
                    predict_class_indices(distinct_texts[chunk])
                    for chunk in split_batch(distinct_texts)
                ]
            )
            return classes.take(class_idx).take(encoded.indices)

        return classify(text_col)
