"""Tests for JSON Schema validation, using synthetic values."""

import pytest
from pyspark.sql.functions import parse_json

from review_aspects.functions.constants import create_local_df
from review_aspects.llm.json_schema import find_schema_violations


def collect_violations(spark, texts, schema) -> dict:
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(
        df.select("text", find_schema_violations(parse_json("text"), schema)).collect()
    )


def test_finds_violations_at_any_depth(spark):
    tag_schema = {"type": ["string", "null"], "pattern": "^#", "maxLength": 3}
    schema = {
        "type": "object",
        "required": ["size"],
        "additionalProperties": False,
        "properties": {
            "size": {"type": "integer", "minimum": 1},
            "mode": {"enum": ["fast", 2, None]},
            "tags": {"type": "array", "items": tag_schema, "minItems": 1},
        },
    }
    expected = {
        '{"size": 2.0, "mode": null, "tags": ["#a", null]}': [],
        "[1]": ["$: type"],
        '{"other": 1}': ["$: additionalProperties", "$: required size"],
        '{"size": 0.5, "mode": "2"}': [
            "$.size: minimum",
            "$.size: type",
            "$.mode: enum",
        ],
        '{"size": null, "tags": []}': ["$.size: type", "$.tags: minItems"],
        '{"size": 1, "tags": ["long", 1]}': [
            "$.tags[]: maxLength",
            "$.tags[]: pattern",
            "$.tags[]: type",
        ],
    }
    assert collect_violations(spark, expected, schema) == expected


def test_validates_refs_and_schema_composition(spark):
    schema = {
        "$defs": {"point": {"type": "object", "required": ["x"], "maxProperties": 2}},
        "properties": {
            "start": {"$ref": "#/$defs/point"},
            "end": {"anyOf": [{"$ref": "#/$defs/point"}, {"type": "null"}]},
            "step": {"oneOf": [{"type": "integer"}, {"exclusiveMaximum": 1}]},
            "name": {"allOf": [{"minLength": 2}, {"not": {"const": "no"}}]},
            "stops": {"uniqueItems": True},
            "old": False,
        },
        "additionalProperties": {"type": "boolean"},
    }
    expected = {
        None: [],
        "{}": [],
        '{"start": {"x": 1}, "end": null, "step": 0.5, "name": "ok", "fast": true}': [],
        '{"start": {"a": 1, "b": 2, "c": 3}}': [
            "$.start: maxProperties",
            "$.start: required x",
        ],
        '{"end": {}, "step": 0}': ["$.end: anyOf", "$.step: oneOf"],
        '{"step": 1.5, "name": "no"}': ["$.step: oneOf", "$.name: not"],
        '{"stops": [{"x": 1, "y": 2}, {"y": 2.0, "x": 1}]}': ["$.stops: uniqueItems"],
        '{"stops": [1, "1"], "old": null, "fast": 1}': ["$.old: not", "$.*: type"],
    }
    assert collect_violations(spark, expected, schema) == expected


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"items": {"patternProperties": {}}}, "patternProperties"),
        ({"properties": {"next": {"$ref": "#"}}}, "recursive"),
        ({"$ref": "other.json#/point"}, "external"),
        ({"$ref": "#/$defs/lost"}, "nowhere"),
    ],
)
def test_rejects_unsupported_schemas(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        find_schema_violations(parse_json("text"), schema)
