"""Full-refresh writes for plain Parquet tables."""

import uuid

from pyspark.sql import DataFrame

from review_aspects.sources.filesystem import FileSystem, escape_glob


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it.

    Data is fully staged before being renamed into place, so a failed write leaves the table
    unchanged. The previous table is retained at ``<path>.superseded-<id>`` for rollback. Raises
    ``FileExistsError`` if the directory contains anything other than Spark output files.
    """
    spark, path, run_id = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    fs = FileSystem(spark, path)
    if not all(name.startswith(("part-", "_", ".")) for name in fs.names(path)):
        raise FileExistsError(f"{path} is not a table that a job may replace")
    df.write.parquet(f"{path}.incoming-{run_id}")
    if fs.exists(path):
        fs.rename(path, f"{path}.superseded-{run_id}")
    fs.rename(f"{path}.incoming-{run_id}", path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
