"""Validates JSON values against a JSON Schema using Spark's variant functions."""

import json
import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from review_aspects.llm.expressions import let

Schema = Mapping | bool

# Maps each JSON type to a regex for its ``schema_of_variant`` type names.
_TYPE_PATTERNS = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DOUBLE|DECIMAL",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
}
# Maps each limit keyword to the type it applies to and the comparison that detects a violation.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
    "minProperties": ("object", operator.lt),
    "maxProperties": ("object", operator.gt),
}
_VALIDATION_KEYWORDS = {
    *("type", "enum", "const", "pattern", "items", "uniqueItems"),
    *("required", "properties", "additionalProperties"),
    *("$ref", "allOf", "anyOf", "oneOf", "not"),
    *_LIMIT_KEYWORDS,
}
_ANNOTATION_KEYWORDS = {
    *("$schema", "$comment", "$defs", "definitions"),
    *("title", "description", "default", "deprecated", "examples", "format"),
}


def find_schema_violations(value: Column, schema: Schema) -> Column:
    """Return a variant's violations as an array of ``"<path>: <keyword>"``; empty for SQL NULL.

    ``$ref`` may point to any named subschema of the same schema. Raises ``ValueError`` if the
    schema is recursive or uses an unsupported keyword.
    """
    return _ValidationScope(schema).check_each(array(value), schema)


@dataclass(frozen=True)
class _ValidationScope:
    """The current JSON path and the ``$ref`` pointers resolved to reach its schema."""

    root: Schema
    path: str = "$"
    followed: tuple[str, ...] = ()

    def check_each(self, values: Column, schema: Schema) -> Column:
        """Validate each variant in an array and return the distinct violations."""

        def check_value(value: Column) -> Column:
            return _unpack_variant(value, lambda node: self._check(node, schema))

        violations = flatten(transform(array_compact(values), check_value))
        return array_distinct(violations)

    def _check(self, node: Column, schema: Schema) -> Column:
        if isinstance(schema, bool):
            return self._check(node, {} if schema else {"not": {}})
        if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
            raise ValueError(f"unsupported at {self.path}: {sorted(unsupported)}")
        failures = _check_keywords(node, schema) | self._broken_choices(node, schema)
        violations = [
            when(failed, lit([f"{self.path}: {rule}"]))
            for rule, failed in failures.items()
        ]
        violations += self._within(node, schema)
        violations += [
            self._check(node, subschema) for subschema in schema.get("allOf", ())
        ]
        if "$ref" in schema:
            violations.append(self._referred(node, schema["$ref"]))
        return flatten(array_compact(array(*violations).cast("array<array<string>>")))

    def _broken_choices(self, node: Column, schema: Mapping) -> dict[str, Column]:
        def count_matches(subschemas: list[Schema]) -> Column:
            matches = [
                (size(self._check(node, subschema)) == 0).cast("int")
                for subschema in subschemas
            ]
            return sum(matches, lit(0))

        failures = {}
        if "anyOf" in schema:
            failures["anyOf"] = count_matches(schema["anyOf"]) == 0
        if "oneOf" in schema:
            failures["oneOf"] = count_matches(schema["oneOf"]) != 1
        if "not" in schema:
            failures["not"] = count_matches([schema["not"]]) == 1
        return failures

    def _within(self, node: Column, schema: Mapping) -> list[Column]:
        """Return the violations in an object's properties or an array's items."""
        properties = schema.get("properties", {})
        fields = node["object"]
        children = [
            (f".{name}", array(try_element_at(fields, lit(name))), subschema)
            for name, subschema in properties.items()
        ]
        if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
            children.append(
                (
                    ".*",
                    map_values(_get_additional_properties(fields, properties)),
                    additional_schema,
                )
            )
        if "items" in schema:
            children.append(("[]", node["array"], schema["items"]))
        return [
            replace(self, path=self.path + segment).check_each(values, subschema)
            for segment, values, subschema in children
        ]

    def _referred(self, node: Column, pointer: str) -> Column:
        base, *segments = pointer.split("/")
        if base != "#" or pointer in self.followed:
            raise ValueError(
                f"unsupported at {self.path}: {pointer} is external or recursive"
            )
        schema = self.root
        for segment in segments:
            name = segment.replace("~1", "/").replace("~0", "~")
            if not isinstance(schema, Mapping) or name not in schema:
                raise ValueError(f"unsupported at {self.path}: {pointer} leads nowhere")
            schema = schema[name]
        return replace(self, followed=(*self.followed, pointer))._check(node, schema)


def _unpack_variant(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to a struct of the variant, its ``kind`` and its content by JSON type."""

    def build_node(kind: Column) -> Column:
        def extract_as(json_type: str, sql_type: str) -> Column:
            content = try_variant_get(value, "$", sql_type)
            return when(_matches_type(kind, json_type), content).alias(json_type)

        return struct(
            value.alias("value"),
            kind.alias("kind"),
            extract_as("object", "map<string,variant>"),
            extract_as("array", "array<variant>"),
            extract_as("string", "string"),
            extract_as("number", "double"),
        )

    return let(let(schema_of_variant(value), build_node), body)


def _check_keywords(node: Column, schema: Mapping) -> dict[str, Column]:
    """Return a failure condition for each keyword that does not involve a subschema."""
    fields, items = node["object"], node["array"]
    sizes = {
        "number": node["number"],
        "string": length(node["string"]),
        "array": array_size(items),
        "object": array_size(map_keys(fields)),
    }
    failures = {
        keyword: violates(sizes[json_type], schema[keyword])
        for keyword, (json_type, violates) in _LIMIT_KEYWORDS.items()
        if keyword in schema
    }
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        failures["type"] = ~_matches_type(node["kind"], *allowed_types)
    if "enum" in schema:
        failures["enum"] = ~to_json(node["value"]).isin(
            [*map(_to_canonical_json, schema["enum"])]
        )
    if "const" in schema:
        failures["const"] = to_json(node["value"]) != _to_canonical_json(
            schema["const"]
        )
    if "pattern" in schema:
        failures["pattern"] = ~node["string"].rlike(schema["pattern"])
    if schema.get("uniqueItems"):
        distinct_items = array_distinct(transform(items, lambda item: to_json(item)))
        failures["uniqueItems"] = array_size(distinct_items) < sizes["array"]
    if schema.get("additionalProperties") is False:
        additional_fields = _get_additional_properties(
            fields, schema.get("properties", {})
        )
        failures["additionalProperties"] = array_size(map_keys(additional_fields)) > 0
    for name in schema.get("required", ()):
        failures[f"required {name}"] = ~map_contains_key(fields, name)
    return failures


def _matches_type(kind: Column, *types: str) -> Column:
    return kind.rlike(f"^(?:{'|'.join(_TYPE_PATTERNS[name] for name in types)})")


def _get_additional_properties(fields: Column, properties: Mapping) -> Column:
    return map_filter(fields, lambda name, _: ~name.isin(list(properties)))


def _to_canonical_json(value: object) -> Column:
    return to_json(parse_json(lit(json.dumps(value))))
