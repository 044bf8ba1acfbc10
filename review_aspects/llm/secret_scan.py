"""Finds and masks credentials in text.

A high-recall regex extracts candidates, and a random forest trained on labelled findings filters
out false positives. Both are row-level expressions, so a scan requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    left,
    lit,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from review_aspects.llm.expressions import let, extract_matches, prefix_sums
from review_aspects.llm.forest import Forest, fit_forest
from review_aspects.llm.runtime import sample_by_hash
from review_aspects.llm.secret_examples import CODE_WORDS, generate_synthetic_findings
from review_aspects.llm.secret_features import (
    extract_candidate_features,
    find_common_words,
)
from review_aspects.session import checkpoint

MASK = "<SECRET>"
# Candidates are assigned values of 8+ characters, or runs of 16+ from the base64 alphabets.
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:]\x20?["']?)[^\s"',;/=][^\s"',;]{7,}+"""
_LONG_TOKEN_PATTERN = r"""[\w+/-]{16,}+(?:={1,2}(?![\w"]))?"""
_CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"
_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 20
_FINDING_FIELDS = ("candidate", "before", "after", "path")


@dataclass(frozen=True)
class SecretModel:
    dictionary: tuple[str, ...]
    forest: Forest


def learn_secrets(
    findings_df: DataFrame, dictionary: Sequence[str], max_examples: int = 100_000
) -> SecretModel:
    """Train on reviewed findings: ``candidate``, ``before``, ``after``, ``path``, ``is_secret``.

    Samples up to ``max_examples`` distinct findings by hash. Rows with a null candidate or label
    are dropped, and other nulls become empty strings. Raises ``ValueError`` if no rows remain.
    """
    filled_columns = [coalesce(name, lit("")).alias(name) for name in _FINDING_FIELDS]
    label = col("is_secret").cast("double").alias("label")
    valid_df = findings_df.dropna(subset=["candidate", "is_secret"])
    distinct_df = checkpoint(
        valid_df.select(struct(*filled_columns).alias("finding"), label).distinct()
    )
    sampled_df = sample_by_hash(distinct_df, ["finding", "label"], max_examples)
    features = inline(array(extract_candidate_features(col("finding"), dictionary)))
    training_df = checkpoint(sampled_df.select(features, "label"))
    if training_df.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    return SecretModel(tuple(dictionary), fit_forest(training_df))


def train_starter_model(corpus: DataFrame) -> SecretModel:
    """Train on synthetic findings and the corpus dictionary when no reviewed findings exist."""
    dictionary = sorted({*CODE_WORDS, *find_common_words(corpus)})
    return learn_secrets(
        generate_synthetic_findings(corpus.sparkSession, dictionary), dictionary
    )


def mask_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, min_score: float = 0.5
) -> DataFrame:
    """Replace secrets in ``text`` with ``MASK``, and add ``n_candidates`` and ``secrets``.

    A candidate is a secret if its share of tree votes is at least ``min_score``. Each secret is
    reported with its ``start`` (a zero-based code point offset in the original text), ``length``
    and ``score``, but never its value. ``path`` names a nullable column with the source path.

    Null text stays null; null and empty texts have no candidates. Other columns pass through;
    existing ``n_candidates`` and ``secrets`` columns are overwritten. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    source_path = col(path) if path else lit(None)
    scanned_df, result_column = with_secret_scan(docs, model, source_path, min_score)
    output_columns = {
        name: col(result_column)[name] for name in ("text", "n_candidates", "secrets")
    }
    return scanned_df.withColumns(output_columns).drop(result_column)


def with_secret_scan(
    docs: DataFrame, model: SecretModel, path: Column, min_score: float = 0.5
) -> tuple[DataFrame, str]:
    """Add the ``mask_secrets`` results as a single struct column.

    Returns the DataFrame and the new column's name, which is chosen to avoid collisions.
    """
    text, path = coalesce("text", lit("")), coalesce(path.cast("string"), lit(""))

    def scan_candidates(candidates: Column) -> Column:
        def score_and_mask(gaps: Column) -> Column:
            scores = _score_candidates(candidates, gaps, path, model)
            return let(
                scores,
                lambda scores: _build_scan_result(candidates, gaps, scores, min_score),
            )

        return let(
            when(size(candidates) > 0, split(text, _CANDIDATE_PATTERN)), score_and_mask
        )

    result_column = "scan" + "_" * max(map(len, docs.columns))
    return (
        docs.withColumn(
            result_column,
            let(extract_matches(text, _CANDIDATE_PATTERN), scan_candidates),
        ),
        result_column,
    )


def _score_candidates(
    candidates: Column, gaps: Column, path: Column, model: SecretModel
) -> Column:
    """Score each candidate with the random forest. ``gaps`` holds the text around the candidates."""

    def build_finding(candidate: Column, index: Column) -> Column:
        before = right(gaps[index], lit(_CHARACTERS_BEFORE))
        after = left(gaps[index + 1], lit(_CHARACTERS_AFTER))
        fields = zip((candidate, before, after, path), _FINDING_FIELDS, strict=True)
        return struct(*[field.alias(name) for field, name in fields])

    findings = transform(candidates, build_finding)
    features = transform(
        findings, lambda finding: extract_candidate_features(finding, model.dictionary)
    )
    return model.forest.vote_shares(features)


def _build_scan_result(
    candidates: Column, gaps: Column, scores: Column, min_score: float
) -> Column:
    def find_secret_spans(end_offsets: Column) -> Column:
        def build_span(candidate: Column, index: Column) -> Column:
            length = F.length(candidate).alias("length")
            score = scores[index].alias("score")
            return struct(
                (end_offsets[index] - F.length(candidate)).alias("start"), length, score
            )

        return F.filter(
            transform(candidates, build_span), lambda span: span["score"] >= min_score
        )

    def mask_segment(gap: Column, index: Column) -> Column:
        is_secret = get(scores, index) >= min_score
        return concat_ws(
            "", gap, when(is_secret, MASK).otherwise(get(candidates, index))
        )

    segment_lengths = transform(
        candidates, lambda candidate, index: F.length(gaps[index]) + F.length(candidate)
    )
    masked_text = array_join(transform(gaps, mask_segment), "")
    return struct(
        when(array_max(scores) >= min_score, masked_text)
        .otherwise(col("text"))
        .alias("text"),
        size(candidates).alias("n_candidates"),
        let(prefix_sums(segment_lengths), find_secret_spans).alias("secrets"),
    )
