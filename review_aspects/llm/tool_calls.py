"""Ordering, validation and JSON canonicalisation of the tool calls within a single message.

A call has an ``id``, a ``name`` and ``arguments`` (a JSON string). It references the result of
another call with ``${id}`` or ``${id.field}`` in its arguments.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_max,
    array_prepend,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    when,
    zip_with,
)

from review_aspects.llm.expressions import let
from review_aspects.llm.json_schema import find_schema_violations

_REFERENCE_PATTERN = r"\$\{([^}.]+)[^}]*\}"
_CALL_FIELDS = ("id", "name", "arguments")


def sort_topologically(tool_calls: Column) -> Column:
    """Sort calls so that each follows its dependencies, preserving input order on ties.

    Calls that are part of a cycle or depend on one are flagged as ``stuck`` and sort last.
    """

    def with_dependencies(call: Column) -> Column:
        return struct(
            *_fields(call, *_CALL_FIELDS), _extract_dependencies(call).alias("uses")
        )

    def sort_calls(calls: Column) -> Column:
        def with_sort_key(level: Column, index: Column) -> Column:
            sort_key = (
                level.isNull().alias("stuck"),
                level.alias("level"),
                index.alias("place"),
            )
            return struct(*sort_key, *_fields(calls[index], *_CALL_FIELDS))

        return sort_array(transform(_compute_dependency_levels(calls), with_sort_key))

    return let(transform(tool_calls, with_dependencies), sort_calls)


def extract_mentioned_ids(tool_calls: Column) -> Column:
    """Return (``call_id``, ``mentioned``) pairs for each call's id and cross-message references."""

    def extract_from_calls(calls: Column) -> Column:
        def extract_from_call(call: Column) -> Column:
            def to_pair(mentioned_id: Column) -> Column:
                return struct(
                    call["id"].alias("call_id"), mentioned_id.alias("mentioned")
                )

            external_ids = array_except(_extract_dependencies(call), calls["id"])
            return transform(array_prepend(external_ids, call["id"]), to_pair)

        return flatten(transform(calls, extract_from_call))

    return let(tool_calls, extract_from_calls)


def find_call_problems(calls: Column, tool_schemas: Mapping[str, Mapping]) -> Column:
    """Return validation errors for sorted calls, given the JSON Schema of each tool's arguments."""

    def validate_call(call: Column) -> Column:
        def validate_arguments(arguments: Column) -> Column:
            errors = when(arguments.isNull(), array(lit("malformed_arguments")))
            for name, schema in tool_schemas.items():
                errors = errors.when(
                    call["name"] == name, find_schema_violations(arguments, schema)
                )
            return errors.otherwise(array(lit("unknown_tool")))

        return concat(
            _format_problems(
                call["id"], let(try_parse_json(call["arguments"]), validate_arguments)
            ),
            problems(call["id"], cyclic_reference=call["stuck"]),
        )

    return flatten(transform(calls, validate_call))


def canonicalise_calls(calls: Column) -> Column:
    """Convert calls to a form that ``to_json`` serialises with sorted keys at every depth.

    Arguments that are not valid JSON are kept as a string.
    """

    def canonicalise_call(call: Column) -> Column:
        raw_arguments = call["arguments"]
        arguments = coalesce(
            try_parse_json(raw_arguments), raw_arguments.cast("variant")
        )
        return struct(arguments.alias("arguments"), *_fields(call, "id", "name"))

    return transform(calls, canonicalise_call)


def problems(call_id: Column, **conditions: Column) -> Column:
    """Return an array of (``call_id``, ``problem``) structs naming each condition that is true."""
    names = array(*[when(condition, name) for name, condition in conditions.items()])
    return _format_problems(call_id, array_compact(names))


def _format_problems(call_id: Column, names: Column) -> Column:
    def to_problem(name: Column) -> Column:
        return struct(call_id.alias("call_id"), name.alias("problem"))

    return transform(names, to_problem)


def _extract_dependencies(call: Column) -> Column:
    return regexp_extract_all(
        coalesce(call["arguments"], lit("")), lit(_REFERENCE_PATTERN)
    )


def _fields(call: Column, *names: str) -> list[Column]:
    return [call[name].alias(name) for name in names]


def _compute_dependency_levels(calls: Column) -> Column:
    """Compute each call's dependency level with Kahn's algorithm; null if blocked by a cycle."""

    def advance_level(levels: Column, step: Column) -> Column:
        def resolve_ready_calls(pending_ids: Column) -> Column:
            def assign_level(call: Column, level: Column) -> Column:
                return coalesce(
                    level, when(~arrays_overlap(call["uses"], pending_ids), step)
                )

            return zip_with(calls, levels, assign_level)

        pending_ids = F.filter(
            calls["id"], lambda call_id, i: call_id.isNotNull() & levels[i].isNull()
        )
        made_progress = coalesce(array_max(levels), lit(-1)) == step - 1
        return when(made_progress, let(pending_ids, resolve_ready_calls)).otherwise(
            levels
        )

    initial_levels = transform(calls, lambda _: lit(None).cast("int"))
    return aggregate(sequence(lit(0), size(calls)), initial_levels, advance_level)
