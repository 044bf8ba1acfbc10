"""Read and write text reports, stored as one file per run in an output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, regexp_extract_all


def append_report(report_df: DataFrame, report_dir: str) -> None:
    """Append the ``line`` column as a single UTF-8 file, sorted by ``layout`` and ``line_no``.

    Creates the directory if needed. A report has only one line per band and aspect, so one task
    writes it. The write is atomic, leaves existing reports unchanged, and raises on failure.
    """
    sorted_df = report_df.repartition(1).sortWithinPartitions("layout", "line_no")
    sorted_df.select("line").write.mode("append").text(report_dir)


def read_reports(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read all reports into one ``report, written_at, line_no, line`` row per line."""
    lines = spark.read.text(report_dir, wholetext=True).select(
        col("_metadata.file_name").alias("report"),
        col("_metadata.file_modification_time").alias("written_at"),
        posexplode(regexp_extract_all("value", lit(r"([^\n]*)\n"))).alias(
            "line_no", "line"
        ),
    )
    return lines.withColumn("line_no", col("line_no") + 1)
