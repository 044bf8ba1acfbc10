"""Partial row deduplication without a shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def merge_batch_duplicates(df: DataFrame, min_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate each Arrow batch, taking the minimum of ``min_columns`` and grouping by the rest.

    Use this before operations that Spark cannot partially aggregate, so that heavily duplicated
    rows are first reduced to one row per batch.
    """
    columns = df.columns
    keys = [name for name in columns if name not in min_columns]
    merged_columns = [name if name in keys else f"{name}_min" for name in columns]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            merged = groups.aggregate([(name, "min") for name in min_columns])
            yield from merged.select(merged_columns).rename_columns(
                columns
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
