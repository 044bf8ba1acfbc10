"""Read and write the raw review feed as text files, one review per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from review_aspects.session import ensure_min_partitions


def read_review_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the UTF-8 files, directories or globs at ``path`` into one ``value`` row per line.

    Lines end with LF, CR or CRLF, and a file's leading BOM is dropped. Invalid UTF-8 bytes are
    replaced with U+FFFD so a corrupt line cannot fail the job. The text is otherwise unchanged.
    """
    lines = spark.read.schema("value string").text(path)
    return lines.select(make_valid_utf8("value").alias("value"))


def write_review_lines(lines: DataFrame, output_dir: str) -> None:
    """Write the ``value`` column to a new directory of text files that can be read in parallel."""
    ensure_min_partitions(lines.select("value")).write.text(output_dir)
