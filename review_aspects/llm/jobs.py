"""Jobs that run each operator on its full input table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size, when

from review_aspects.llm.decontamination import (
    find_benchmark_matches,
    flag_contamination,
)
from review_aspects.llm.language_id import identify_languages, learn_languages
from review_aspects.llm.language_model import backoff_scores, count_ngrams, store_words
from review_aspects.llm.near_duplicates import find_near_duplicate_groups
from review_aspects.llm.packing import split_documents, pack_pieces
from review_aspects.llm.quality import assess_quality
from review_aspects.llm.runtime import workspace
from review_aspects.llm.secret_scan import mask_secrets, train_starter_model
from review_aspects.llm.token_files import read_token_files, write_token_files
from review_aspects.llm.tokenization import load_tokenizer, tokenize
from review_aspects.llm.toxicity import learn_toxicity, score_toxicity
from review_aspects.session import checkpoint, new_work_folder

TOXIC_FROM = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using quality rule votes, weighted by each rule's estimated accuracy."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        "objections",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document and return masked text for those that contain any."""
    docs = read_table(spark, data_dir, "documents")
    return mask_secrets(docs, train_starter_model(docs), path="source").select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        when(size("secrets") > 0, col("text")).alias("masked_text"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity by nearest labelled neighbours, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(folds=3, fold=1)
    model = learn_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(folds=4, fold=2)
    return identify_languages(docs, learn_languages(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back to list locations and checksums."""
    output_dir = output or new_work_folder(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"), load_tokenizer(spark), output_dir
    )
    return _with_checksum(read_token_files(spark, output_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into sequences of at most 1,024 tokens."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's packed position, with a checksum instead of its token ids."""
    return pack_pieces(
        _with_checksum(
            split_documents(tokenize(docs, load_tokenizer(docs.sparkSession)))
        )
    )


def document_perplexity(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Score each document using leave-one-out n-gram counts from the full corpus."""
    counts_dir = new_work_folder(spark, "ngram-counts")
    with workspace(spark, "words") as words_workspace:
        words = store_words(read_table(spark, data_dir, "documents"), words_workspace)
        counts = count_ngrams(words, counts_dir, order, leave_one_out=True)
        return checkpoint(backoff_scores(words, counts))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with changed values."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(docs, find_benchmark_matches(docs, benchmark))


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _is_in_fold(folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold
