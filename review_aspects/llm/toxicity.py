"""Toxicity scoring by k-nearest-neighbour voting over labelled examples.

Abusive content is usually a few words in a long text, so with a full vocabulary a document's
nearest neighbours only share its topic. The TF-IDF vectors are therefore restricted to words
associated with the toxic label. Cosine similarities are exact within that space, and the neighbours
are returned as evidence.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from review_aspects.llm.kernels.block_max import BlockMaxIndex, Neighbours
from review_aspects.llm.kernels.calibration import Calibration, fit_calibration
from review_aspects.llm.kernels.ragged import (
    to_list_array,
    split_batches,
    from_list_array,
    lengths_to_offsets,
)
from review_aspects.llm.kernels.term_vectors import (
    SparseVectors,
    count_terms,
    compute_normalised_tfidf,
)
from review_aspects.llm.kernels.words import split_words, build_word_classes
from review_aspects.llm.runtime import (
    CachedBroadcast,
    Workspace,
    sample_by_hash,
    select_id_and_text,
    workspace,
)
from review_aspects.llm.term_statistics import (
    compute_idf,
    select_discriminative_words,
    compute_term_counts,
)
from review_aspects.session import broadcast_if_small

MAX_TERMS = 2_000_000
MAX_POSTINGS = 20_000_000
_EVIDENCE_TYPE = "array<struct<example_id bigint, toxic int, cosine double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples and a calibration curve that maps votes to probabilities."""

    vocabulary: pa.StringArray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    base_rate: float  # toxic fraction of the examples with no in-vocabulary words
    calibration: Calibration = Calibration()

    def nearest(self, counts: SparseVectors, k: int) -> list[Neighbours]:
        """Find each text's ``k`` nearest neighbours, caching results for identical vectors."""
        terms, weights, offsets = compute_normalised_tfidf(counts, self.idf)
        results, cache = [], {}
        for start, end in pairwise(offsets.tolist()):
            key = terms[start:end].tobytes() + weights[start:end].tobytes()
            if key not in cache:
                cache[key] = self.index.search(terms[start:end], weights[start:end], k)
            results.append(cache[key])
        return results

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Return toxicity log odds, weighting neighbours by squared cosine and base rate by 1."""
        weights = cosines**2
        toxic_share = (weights @ self.toxic[rows] + self.base_rate) / (
            weights.sum() + 1
        )
        return np.log(toxic_share / (1 - toxic_share))

    def evidence(self, results: list[Neighbours], top_k: int) -> pa.ListArray:
        rows = np.concatenate([result.rows[:top_k] for result in results])
        cosines = np.concatenate([result.scores[:top_k] for result in results])
        examples = pa.StructArray.from_arrays(
            [self.example_ids[rows], self.toxic[rows], cosines],
            ["example_id", "toxic", "cosine"],
        )
        return to_list_array(
            examples,
            lengths_to_offsets([len(result.rows[:top_k]) for result in results]),
        )


def learn_toxicity(
    corpus: DataFrame,
    labels: DataFrame,
    num_neighbours: int = 15,
    max_examples: int = 200_000,
    min_lift: float = 4.0,
    min_evidence: float = 15.0,
) -> ToxicityModel:
    """Fit a model by indexing the corpus documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Examples are deduplicated by text and label, and at most ``max_examples`` are sampled by text
    hash. The vocabulary comes from ``select_discriminative_words`` on that sample; document
    frequencies are computed over the whole corpus. Calibration uses leave-one-out votes. Raises
    ``ValueError`` rather than truncating if the model is too large for a task.
    """
    texts = select_id_and_text(corpus)
    with workspace(corpus.sparkSession, "toxicity") as scratch:
        examples = _sample_examples(texts, labels, max_examples, scratch)
        words = scratch.keep(
            select_discriminative_words(examples, min_lift, min_evidence)
        )
        _check_size_limit(words.count(), MAX_TERMS, "words")
        vocabulary = words.toArrow()["word"].combine_chunks().cast(pa.string()).sort()
        idf = compute_idf(texts, vocabulary)

        vectors = scratch.keep(compute_term_counts(examples, vocabulary))
        is_empty = F.size("terms") == 0
        num_empty, num_empty_toxic, num_postings = vectors.agg(
            count_if(is_empty),
            count_if(is_empty & (col("label") == 1)),
            F.sum(F.size("terms")),
        ).first()
        _check_size_limit(num_postings or 0, MAX_POSTINGS, "postings")
        # Sort so that examples with the same terms share blocks, keeping block-max bounds tight.
        vectors = vectors.filter(~is_empty)
        sorted_vectors = vectors.orderBy(
            F.size("terms"), "terms", "digest", "label"
        ).toArrow()
        model = ToxicityModel(
            vocabulary,
            idf,
            BlockMaxIndex(
                *compute_normalised_tfidf(_to_count_vectors(sorted_vectors), idf)
            ),
            sorted_vectors["doc_id"].to_numpy(),
            sorted_vectors["label"].to_numpy(),
            num_neighbours,
            base_rate=(num_empty_toxic + 0.5) / (num_empty + 1),
        )
        vote_counts = _compute_leave_one_out_votes(vectors, model)
    vote_counts.append((model.vote(*Neighbours()), num_empty, num_empty_toxic))
    return replace(model, calibration=fit_calibration(*np.array(vote_counts, float).T))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, evidence_size: int = 3
) -> DataFrame:
    """Score each row independently on its full text, returning ``doc_id``, ``score``, ``evidence``.

    ``score`` is the probability of toxicity and ``evidence`` holds the ``evidence_size`` nearest
    examples. Text with no neighbours, such as null or empty text, gets the calibrated base rate
    (0.5 if there were no labels). Ties between examples are broken by text, never by id. Duplicate
    rows are preserved, other columns are ignored, and empty input produces empty output. No shuffle
    is required.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, (model, build_word_classes()))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model, word_classes = broadcast_model.value
        for batch in split_batches(batches):
            counts = count_terms(
                split_words(batch["text"], word_classes), local_model.vocabulary
            )
            results = local_model.nearest(counts, local_model.neighbours)
            votes = np.array([local_model.vote(*neighbours) for neighbours in results])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": local_model.calibration.probability(votes),
                    "evidence": local_model.evidence(results, evidence_size),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        score_partition, f"doc_id bigint, score double, evidence {_EVIDENCE_TYPE}"
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, scratch: Workspace
) -> DataFrame:
    """Return a deduplicated sample with ``doc_id``, ``digest``, ``text`` and ``label`` columns."""
    hashed = texts.withColumn("digest", xxhash64("text"))
    doc_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    deduplicated = scratch.keep(
        hashed.drop("text")
        .join(doc_labels.filter(col("label").isin(0, 1)), "doc_id")
        .groupBy("digest", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sampled = broadcast_if_small(
        scratch.keep(sample_by_hash(deduplicated, ["digest", "label"], max_examples))
    )
    return scratch.keep(hashed.join(sampled, ["doc_id", "digest"]).distinct())


def _check_size_limit(size: int, limit: int, unit: str) -> None:
    if size > limit:
        raise ValueError(
            f"the model would have {size} {unit}, over {limit}; lower max_examples"
        )


def _to_count_vectors(rows: pa.Table | pa.RecordBatch) -> SparseVectors:
    return SparseVectors(
        from_list_array(rows["terms"])[0], *from_list_array(rows["counts"])
    )


def _compute_leave_one_out_votes(
    vectors: DataFrame, model: ToxicityModel
) -> list[tuple[float, int, int]]:
    """Return (vote, example count, toxic count) for each distinct rounded leave-one-out vote."""
    broadcast_model = CachedBroadcast(vectors.sparkSession, model)

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        for batch in batches:
            votes = []
            results = local_model.nearest(
                _to_count_vectors(batch), local_model.neighbours + 1
            )
            for doc_id, (rows, cosines) in zip(
                batch["doc_id"].to_pylist(), results, strict=True
            ):
                other_indices = np.flatnonzero(local_model.example_ids[rows] != doc_id)[
                    : local_model.neighbours
                ]
                votes.append(
                    local_model.vote(rows[other_indices], cosines[other_indices])
                )
            yield pa.record_batch({"vote": np.round(votes, 2), "label": batch["label"]})

    grouped_votes = vectors.mapInArrow(compute_votes, "vote double, label int").groupBy(
        "vote"
    )
    return sorted(map(tuple, grouped_votes.agg(count("*"), F.sum("label")).collect()))
