"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All stages but the last preserve their input columns.
Documents are keyed by ``doc_id``, so rows with a null ID are kept or dropped together. The first
stage drops null and empty texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from review_aspects.llm.decontamination import find_benchmark_matches
from review_aspects.llm.jobs import packing_manifest, read_table
from review_aspects.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    learn_languages,
)
from review_aspects.llm.near_duplicates import find_near_duplicate_groups
from review_aspects.llm.runtime import checkpoint_rows, workspace
from review_aspects.llm.secret_scan import train_starter_model, with_secret_scan
from review_aspects.session import broadcast_if_small, checkpoint

# Low enough to keep a document split evenly between two languages, which scores about 0.5.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or no dominant language among the ``lang`` tags."""
    predictions = identify_languages(docs, learn_languages(docs))
    is_unknown = (col("lang_pred") == UNDETERMINED) | (
        col("score") < MIN_LANGUAGE_SCORE
    )
    return _exclude_rejected(docs, predictions.filter(is_unknown))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group, and deduplicate repeated IDs."""
    groups = find_near_duplicate_groups(docs)
    canonical_docs = _exclude_rejected(docs, groups.filter("component_id != doc_id"))
    rows_per_id = (
        groups.filter("component_id = doc_id AND n_links > 0").groupBy("doc_id").count()
    )
    duplicate_ids = checkpoint(rows_per_id.filter("count > 1"))
    if duplicate_ids.isEmpty():
        return canonical_docs
    duplicates = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
    return _exclude_rejected(canonical_docs, duplicate_ids).unionByName(
        duplicates.dropDuplicates(["doc_id"])
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return _exclude_rejected(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in each text and recompute ``n_chars`` for the affected rows."""
    scanned, scan_col = with_secret_scan(
        docs, train_starter_model(docs), path=col("source")
    )
    text = col(scan_col)["text"]
    secrets = col(scan_col)["secrets"]
    n_chars = when(size(secrets) > 0, length(text)).otherwise(col("n_chars"))
    return scanned.withColumns({"text": text, "n_chars": n_chars}).drop(scan_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 1,024 tokens."""
    return packing_manifest(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus-pipeline") as work:
        for _, stage in PIPELINE_STAGES:
            df = work.keep(stage(spark, df, sf_dir))
        return checkpoint(df)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on the rejected IDs, broadcasting them if small to avoid shuffling the text."""
    ids = broadcast_if_small(
        checkpoint_rows(rejected.select(col("doc_id").alias("rejected_id")))
    )
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["rejected_id"]), "left_anti")
