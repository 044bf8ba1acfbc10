"""Bin-packs tokenized documents into training sequences, splitting only those that are too long."""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from review_aspects.functions.constants import typed_literal, create_local_df
from review_aspects.llm.packing_plan import PlacementRun, plan_packing
from review_aspects.llm.runtime import checkpoint_rows, get_shuffle_partitions
from review_aspects.llm.tokenization import BYTES_PER_ID

SEQUENCE_CAPACITY = 1024
_GROUPS_PER_TASK = 4
_RUNS_SCHEMA = ", ".join(f"{name} bigint" for name in PlacementRun._fields)


def split_documents(
    tokenized_df: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Split rows of ``doc_id`` and ``ids`` into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. A document that fits is not
    split. For longer documents, only the first piece may be shorter than ``capacity``. Null or
    empty ``ids`` produce no rows.
    """
    num_tokens = floor(octet_length("ids") / BYTES_PER_ID)
    ends = when(
        num_tokens > 0,
        sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity)),
    )
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    ids = substring("ids", start * BYTES_PER_ID + 1, length * BYTES_PER_ID)
    return tokenized_df.select(
        "doc_id", "ids", posexplode(ends).alias("piece", "end")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Packing is global and independent of the input partitioning. Spark builds a length histogram,
    ``plan_packing`` turns its at most ``capacity`` counts into placement runs, and each piece is
    joined to its run by its rank among pieces of the same length. Sequence IDs are contiguous and
    start at 0.

    Other columns pass through; existing ``sequence_id`` and ``offset`` columns are overwritten.
    Duplicate rows are placed separately, and empty input produces empty output. Both new columns
    are null if the length is null or outside 1 to ``capacity``.
    """
    spark = pieces_df.sparkSession
    length = col("length").cast("bigint")
    length_or_zero = when(length.between(1, capacity), length).otherwise(0)
    nested_df = checkpoint_rows(
        pieces_df.select(struct("*").alias("row"), length_or_zero.alias("length"))
    )
    histogram = dict(nested_df.groupBy("length").count().collect())
    plan = plan_packing(
        {size: count for size, count in histogram.items() if size}, capacity
    )
    runs_df = create_local_df(spark, plan, _RUNS_SCHEMA).withColumnRenamed(
        "length", "run_length"
    )

    index_in_run = col("rank") - col("first_rank")
    join_condition = (col("length") == col("run_length")) & index_in_run.between(
        0, col("pieces") - 1
    )
    sequence_id = col("first_sequence") + call_function(
        "div", index_in_run, col("per_sequence")
    )
    offset = col("first_offset") + index_in_run % col("per_sequence") * col("length")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    joined_df = _rank_within_length(nested_df, histogram).join(
        broadcast(runs_df), join_condition, "left"
    )
    return joined_df.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    by_sequence = packed_df.filter(col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    return by_sequence.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign a zero-based rank among pieces of the same length, using one shuffle.

    To avoid skew, each length is salted in proportion to its frequency. This gives balanced groups,
    at most one per length plus ``_GROUPS_PER_TASK`` per task. Cumulative group sizes determine each
    group's starting rank.
    """
    spark = df.sparkSession
    total_pieces = max(sum(histogram.values()), 1)
    extra_groups = _GROUPS_PER_TASK * get_shuffle_partitions(spark)
    lengths = range(max(histogram, default=0) + 1)
    salt_counts = typed_literal(
        [1 + extra_groups * histogram.get(n, 0) // total_pieces for n in lengths],
        "array<int>",
    )
    salt = pmod(F.hash("row.doc_id", "row.piece"), salt_counts[col("length")])
    salted_df = df.withColumn("salt", salt)
    keys = ["length", "salt"]

    running_counts, rank_offsets = Counter(), []
    for length, salt_value, size in sorted(salted_df.groupBy(keys).count().collect()):
        rank_offsets.append((length, salt_value, running_counts[length]))
        running_counts[length] += size
    offsets_df = create_local_df(
        spark, rank_offsets, "length bigint, salt int, earlier bigint"
    )
    window = Window.partitionBy(keys).orderBy("row.doc_id", "row.piece")
    rank = col("earlier") + row_number().over(window) - 1
    return salted_df.join(broadcast(offsets_df), keys).select(
        "row", "length", rank.alias("rank")
    )
