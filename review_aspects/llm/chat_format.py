"""Link tool calls to their results, validate them and serialise chats as canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls`` (see the
``tool_calls`` module) or, if it is a tool result, a ``tool_call_id``.

Only a narrow index of call IDs is materialised. Tool results are hash-joined to it, and all other
message text is shuffled once, when grouping by conversation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from review_aspects.functions.arrays import evaluate_once
from review_aspects.llm import tool_calls
from review_aspects.llm.expressions import total
from review_aspects.session import broadcast_if_small, checkpoint

_OPTIONAL_COLUMN_TYPES = {
    "tool_calls": "array<struct<id string, name string, arguments string>>",
    "tool_call_id": "string",
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    part_turns: int = 1024,
    part_messages: int = 16_384,
) -> DataFrame:
    """Format chats as rows of ``conv_id``, ``part``, ``chat``, counts, ``problems`` and ``valid``.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. ``chat`` is a compact JSON
    array with sorted keys, so equal chats serialise to identical strings. A message's tool calls
    are sorted topologically, and their results directly follow the message in the same order.

    Invalid messages are reported, not dropped. Each problem has a ``call_id`` and is one of
    ``unknown_tool``, ``malformed_arguments``, a schema violation, ``cyclic_reference``,
    ``unknown_reference`` (to a nonexistent call or a later message), ``duplicate_id``,
    ``missing_result``, ``duplicate_result``, ``early_result`` or ``orphan_result``.

    Conversations are split into parts of ``part_turns`` turns. A part that still has more than
    ``part_messages`` distinct messages is split by hash across several rows, all marked invalid.

    Duplicate rows count once, ties in ``turn`` are ordered by their JSON, and null roles and texts
    become JSON nulls. Null conversation IDs form one conversation, and null turns form a null part.
    Extra columns are ignored, and empty input produces empty output.
    """
    messages = _normalise_messages(messages)
    call_index = checkpoint(_build_call_index(messages)).hint("shuffle_hash")
    part_key = struct("conv_id", floor(col("anchor") / part_turns).alias("part"))
    anchored = _prepare_non_result_messages(messages, tools).unionByName(
        _anchor_tool_results(messages, call_index)
    )
    oversized_parts = _find_oversized_parts(
        anchored.withColumn("key", part_key), part_messages
    )
    entries = anchored.unionByName(
        _find_link_problems(messages, call_index), allowMissingColumns=True
    )

    # Calls that differ only in formatting share the same canonical JSON, so include the
    # fingerprint to keep their messages distinct.
    raw_fingerprint = when(col("n_calls") > 0, col("fingerprint"))
    message = struct(
        "anchor", "rank", "turn", "json", "n_calls", raw_fingerprint.alias("spelling")
    )
    chats = (
        entries.withColumn("key", part_key)
        .join(oversized_parts, "key", "left")
        .groupBy("key.conv_id", "key.part", pmod("fingerprint", "rows").alias("dealt"))
        .agg(
            sort_array(collect_set(when(isnotnull("json"), message))).alias("messages"),
            sort_array(array_distinct(flatten(collect_set("problems")))).alias(
                "problems"
            ),
        )
    )
    return chats.select(
        "conv_id",
        "part",
        concat(lit("["), array_join("messages.json", ","), lit("]")).alias("chat"),
        size("messages").cast("bigint").alias("n_messages"),
        total(col("messages.n_calls")).alias("n_calls"),
        size(array_remove("messages.rank", 0)).cast("bigint").alias("n_results"),
        "problems",
        ((size("problems") == 0) & isnull("dealt")).alias("valid"),
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Normalise the schema, adding ``is_result`` and a ``fingerprint`` shared by duplicate rows."""
    for name in _OPTIONAL_COLUMN_TYPES.keys() - set(messages.columns):
        messages = messages.withColumn(
            name, lit(None).cast(_OPTIONAL_COLUMN_TYPES[name])
        )
    calls = coalesce(array_compact("tool_calls"), array())
    is_tool_message = col("role").eqNullSafe("tool") | isnotnull("tool_call_id")
    return messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        "tool_call_id",
        calls.alias("tool_calls"),
        (is_tool_message & (size(calls) == 0)).alias("is_result"),
        xxhash64("turn", "role", isnull("text"), "text", to_json(calls)).alias(
            "fingerprint"
        ),
    )


def _build_call_index(messages: DataFrame) -> DataFrame:
    """Build an index with one row per distinct tool call ID in each conversation.

    ``origin`` is the turn and position of the first call with that ID. Duplicate IDs and results
    are detected by comparing the min and max fingerprints, so identical rows are not flagged.
    """
    is_result = col("is_result")
    fingerprint = col("fingerprint")
    sorted_calls = tool_calls.sort_topologically(col("tool_calls"))
    call_ids = when(is_result, array("tool_call_id")).otherwise(sorted_calls["id"])
    call_fingerprint = when(~is_result, fingerprint.bitwiseXOR(col("place")))
    result_fingerprint = when(is_result, fingerprint)
    return (
        messages.select("*", posexplode_outer(call_ids).alias("place", "call_id"))
        .filter(isnotnull("call_id"))
        .groupBy(_build_join_key("call_id"))
        .agg(
            F.min(when(~is_result, struct("turn", "place"))).alias("origin"),
            (F.min(call_fingerprint) != F.max(call_fingerprint)).alias("duplicate_id"),
            F.min(result_fingerprint).isNull().alias("missing_result"),
            (F.min(result_fingerprint) != F.max(result_fingerprint)).alias(
                "duplicate_result"
            ),
        )
        .filter(isnotnull("origin"))
    )


def _prepare_non_result_messages(
    messages: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Anchor non-result messages at their own turn and run the validations that need no join."""
    calls = col("calls")
    json_with_calls = _message_to_json(
        tool_calls.canonicalise_calls(calls).alias("tool_calls")
    )
    sorted_calls = evaluate_once(tool_calls.sort_topologically(col("tool_calls")))
    non_results = messages.filter("NOT is_result").withColumn("calls", sorted_calls)
    return non_results.select(
        "conv_id",
        "turn",
        "fingerprint",
        col("turn").alias("anchor"),
        lit(0).alias("rank"),
        when(size(calls) > 0, json_with_calls)
        .otherwise(_message_to_json())
        .alias("json"),
        size(calls).alias("n_calls"),
        tool_calls.find_call_problems(calls, tools).alias("problems"),
    )


def _anchor_tool_results(messages: DataFrame, call_index: DataFrame) -> DataFrame:
    """Anchor each tool result at the turn of its call and rank it by the call's position."""
    is_orphan = isnull("origin")
    call_id = col("tool_call_id")
    is_early = col("turn") < col("origin.turn")
    return _join_call_index(
        messages.filter("is_result"), "tool_call_id", call_index
    ).select(
        "conv_id",
        "turn",
        "fingerprint",
        when(is_orphan, col("turn")).otherwise(col("origin.turn")).alias("anchor"),
        when(is_orphan, 0).otherwise(col("origin.place") + 1).alias("rank"),
        _message_to_json(call_id).alias("json"),
        lit(0).alias("n_calls"),
        tool_calls.problems(
            call_id, orphan_result=is_orphan, early_result=is_early
        ).alias("problems"),
    )


def _find_link_problems(messages: DataFrame, call_index: DataFrame) -> DataFrame:
    """Find call problems that require a join to the call index, keyed by their source message."""
    mentions = messages.select(
        "conv_id",
        "turn",
        "fingerprint",
        inline(tool_calls.extract_mentioned_ids(col("tool_calls"))),
    )
    is_own_id = col("mentioned").eqNullSafe(col("call_id"))
    is_unknown = isnull("origin")
    problems = tool_calls.problems(
        col("call_id"),
        duplicate_id=is_own_id & col("duplicate_id"),
        missing_result=is_own_id & (is_unknown | col("missing_result")),
        duplicate_result=is_own_id & col("duplicate_result"),
        unknown_reference=~is_own_id
        & (is_unknown | (col("origin.turn") > col("turn"))),
    )
    return (
        _join_call_index(mentions, "mentioned", call_index)
        .select(
            "conv_id",
            "fingerprint",
            col("turn").alias("anchor"),
            problems.alias("problems"),
        )
        .filter(size("problems") > 0)
    )


def _find_oversized_parts(messages: DataFrame, max_messages: int) -> DataFrame:
    """Find the parts with more than ``max_messages`` distinct messages.

    Returns each part's ``key`` and the number of ``rows`` to split it into. A cheap row count that
    reads no text rules out nearly all parts first.
    """
    part_sizes = checkpoint(
        messages.groupBy("key").count().filter(col("count") > max_messages)
    )
    if not part_sizes.isEmpty():
        candidates = messages.join(broadcast_if_small(part_sizes), "key", "semi")
        deduplicated = candidates.select(
            "key", "fingerprint", xxhash64("json")
        ).distinct()
        part_sizes = checkpoint(
            deduplicated.groupBy("key").count().filter(col("count") > max_messages)
        )
    return broadcast_if_small(
        part_sizes.select("key", ceil(col("count") / max_messages).alias("rows"))
    )


def _message_to_json(*extra_fields: Column) -> Column:
    return to_json(
        struct(col("text").alias("content"), "role", *extra_fields), _KEEP_NULLS_OPTIONS
    )


def _build_join_key(call_id_col: str) -> Column:
    """Build a null-safe join key, so rows with a null ``conv_id`` still match."""
    return struct("conv_id", col(call_id_col).alias("call_id")).alias("link")


def _join_call_index(
    df: DataFrame, call_id_col: str, call_index: DataFrame
) -> DataFrame:
    """Left-join ``df`` to the call index.

    Both sides come directly from a shuffle, so Spark can split partitions skewed by a hot call ID.
    """
    return df.select("*", _build_join_key(call_id_col)).join(call_index, "link", "left")
