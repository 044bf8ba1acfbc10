"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark pushes the ``row_number`` limit down before the shuffle, so each task shuffles at most
    ``n`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)
