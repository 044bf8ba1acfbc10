"""Tests for linking tool calls to results. All chat turns, tools and results are synthetic."""

import json

from review_aspects.functions.constants import create_local_df
from review_aspects.llm.chat_format import format_chats
from tests.llm.corpus import uses_python_udf, with_conflicting_columns

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
    "any": {},
}
MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, tool_call_id string, "
    "tool_calls array<struct<id:string,name:string,arguments:string>>"
)


def make_tool_call_message(*calls: tuple) -> tuple:
    return "assistant", None, None, list(calls)


def result(call_id: str | None, text: str = "done") -> tuple:
    return "tool", text, call_id, None


def collect_formatted_chats(spark, *conversations: list[tuple], **options) -> list:
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    formatted_df = format_chats(
        with_conflicting_columns(create_local_df(spark, rows * 2, MESSAGES_SCHEMA)),
        TOOLS,
        **options,
    )
    assert not uses_python_udf(formatted_df)
    return sorted(formatted_df.collect())


def test_orders_calls_and_results_and_writes_canonical_json(spark):
    dependent_call = (
        "c",
        "any",
        '{ "z": "${b.sum}", "a": {"y": 1.50, "x": ["${a}", "\\u00e9"]} }',
    )
    call_message = make_tool_call_message(
        dependent_call,
        ("b", "any", '"${a}"'),
        ("d", "any", "[]"),
        ("a", "add", '{"n": 2}'),
    )
    turns = [
        ("user", 'say "é"\n', None, None),
        call_message,
        *map(result, "cabd"),
        ("assistant", "", None, None),
    ]
    (row,) = collect_formatted_chats(spark, turns)

    messages = json.loads(row.chat)
    assert row.chat == json.dumps(
        messages, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert [call["id"] for call in messages[1]["tool_calls"]] == list("dabc")
    assert [message.get("tool_call_id") for message in messages] == [
        None,
        None,
        *"dabc",
        None,
    ]
    assert messages[1]["tool_calls"][3]["arguments"] == json.loads(dependent_call[2])
    assert (row.n_messages, row.n_calls, row.n_results, row.valid) == (7, 4, 4, True)


def test_reports_validation_errors_without_dropping_messages(spark):
    valid_call = ("a", "add", '{"n": 1}')
    cases = [
        ([make_tool_call_message(("a", "nope", "{}")), result("a")], ["unknown_tool"]),
        (
            [make_tool_call_message(("a", "add", '{"n": ')), result("a")],
            ["malformed_arguments"],
        ),
        (
            [make_tool_call_message(("a", "add", '{"n": "1"}')), result("a")],
            ["$.n: type"],
        ),
        (
            [
                make_tool_call_message(("a", "any", '"${b}"'), ("b", "any", '"${a}"')),
                *map(result, "ab"),
            ],
            ["cyclic_reference"] * 2,
        ),
        (
            [
                make_tool_call_message(("b", "any", '"${a}"')),
                result("b"),
                make_tool_call_message(valid_call),
                result("a"),
            ],
            ["unknown_reference"],
        ),
        (
            [
                make_tool_call_message(valid_call),
                result("a"),
                make_tool_call_message(("b", "any", '"${a}"')),
                result("b"),
            ],
            [],
        ),
        (
            [make_tool_call_message(valid_call, valid_call), result("a")],
            ["duplicate_id"],
        ),
        ([make_tool_call_message(valid_call)], ["missing_result"]),
        (
            [make_tool_call_message(valid_call), result("a"), result("a", "again")],
            ["duplicate_result"],
        ),
        ([result("a"), make_tool_call_message(valid_call)], ["early_result"]),
        ([result("a")], ["orphan_result"]),
        (
            [make_tool_call_message((None, None, None), None), result(None)],
            ["malformed_arguments", "missing_result", "orphan_result"],
        ),
    ]
    rows = collect_formatted_chats(spark, *[turns for turns, _ in cases])
    assert [[error.problem for error in row.problems] for row in rows] == [
        expected for _, expected in cases
    ]
    assert [len(json.loads(row.chat)) for row in rows] == [
        len(turns) for turns, _ in cases
    ]


def test_splits_long_conversation_without_separating_calls_from_results(spark):
    user_message = ("user", "x" * 100_000, None, None)
    rows = collect_formatted_chats(
        spark,
        [
            user_message,
            make_tool_call_message(("a", "any", "1")),
            result("a"),
            user_message,
        ],
        part_turns=2,
    )
    assert [(row.part, row.n_messages, row.valid) for row in rows] == [
        (0, 3, True),
        (1, 1, True),
    ]


def test_splits_skewed_turn_into_bounded_parts(spark):
    skewed_df = spark.range(900).selectExpr(
        "1L conv_id", "0L turn", "'user' role", "string(id) text"
    )
    rows = format_chats(skewed_df, TOOLS, part_messages=100).collect()
    assert sum(row.n_messages for row in rows) == 900
    assert all(row.n_messages < 200 and not row.valid for row in rows)


def test_splits_many_results_for_one_call_across_parts(spark):
    results = [result("a", str(n)) for n in range(600)]
    rows = collect_formatted_chats(
        spark,
        [make_tool_call_message(("a", "any", "1")), *results],
        part_turns=10,
        part_messages=100,
    )
    assert (sum(row.n_results for row in rows), len(rows)) == (600, 7)
    assert [row.n_calls for row in rows if row.problems] == [1]


def test_duplicate_rows_do_not_count_towards_part_limit(spark):
    duplicates_df = spark.range(900).selectExpr(
        "1L conv_id", "id % 3 turn", "'user' role", "'hi' text"
    )
    (row,) = format_chats(duplicates_df, TOOLS, part_messages=100).collect()
    assert (row.n_messages, row.valid) == (3, True)


def test_plain_chats_with_nulls_and_ties(spark):
    rows = [(None, 0, "user", "b"), (None, 0, "user", "a"), (1, None, None, None)]
    messages = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    assert {row[:3] for row in format_chats(messages, {}).collect()} == {
        (None, 0, '[{"content":"a","role":"user"},{"content":"b","role":"user"}]'),
        (1, None, '[{"content":null,"role":null}]'),
    }
    assert format_chats(messages.limit(0), TOOLS).count() == 0
