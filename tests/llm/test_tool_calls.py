"""Tests for tool call linking and validation. All chat turns, tools and results are synthetic."""

import json

import pytest

from tallyhouse.llm.json_values import (
    canonical,
    parse,
    require_supported_schema,
    find_violations,
)
from tallyhouse.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, largest_partition_share, collect_rows

TOOLS = {
    "any": {"type": "object"},
    "add": {"required": ["a"], "properties": {"a": {"type": "integer"}}},
}


def make_message(turn, text, role="user", conv_id=1):
    return conv_id, turn, role, text, None, None


def make_tool_call(call_id, *dependency_ids, name="any", arguments=None):
    default_arguments = json.dumps(
        {"of": [{"$result": dependency_id} for dependency_id in dependency_ids]}
    )
    return {"id": call_id, "name": name, "arguments": arguments or default_arguments}


def make_tool_call_message(turn, *tool_calls, text=None, conv_id=1):
    return conv_id, turn, "assistant", text, list(tool_calls), None


def result(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def link_messages(*messages):
    return link_tool_calls(
        with_conflicting_columns(make_df(messages, MESSAGE_SCHEMA).repartition(3)),
        TOOLS,
    )


def summarize_links(*messages):
    events_df = (
        link_messages(*messages)
        .orderBy("conv_id", "step")
        .select("kind", "call_id", "problems")
    )
    return [
        " ".join(filter(None, [kind, call_id, *problems]))
        for kind, call_id, problems in collect_rows(events_df)
    ]


def test_calls_are_topologically_sorted_and_followed_by_their_results():
    expected_tool_events = [
        f"{kind} {call_id}"
        for call_id in ("free", "a", "b", "c", "d")
        for kind in ("call", "result")
    ]
    assert summarize_links(
        result(0, "c"),
        make_message(1, "question"),
        make_tool_call_message(
            2,
            make_tool_call("c", "b", "a"),
            make_tool_call("b", "a"),
            make_tool_call("free"),
            make_tool_call("a"),
            text="planning",
        ),
        make_tool_call_message(3, make_tool_call("d", "c")),
        make_message(4, "answer", "assistant"),
        *(result(9, call_id) for call_id in ("d", "free", "b", "a")),
    ) == ["message", "message", *expected_tool_events, "message"]


def test_invalid_events_are_flagged_not_dropped():
    assert summarize_links(
        make_tool_call_message(
            1,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("early", "late"),
            make_tool_call(None),
            None,
        ),
        make_tool_call_message(
            2,
            make_tool_call("late", name="add", arguments='{"a": 1.5}'),
            make_tool_call("x", name="nope", arguments='{"a":'),
        ),
        *(result(3, call_id) for call_id in ("x", "y", "early")),
        result(4, "x", "again"),
        result(5, "never"),
        result(6, None),
        result(1, "late", conv_id=2),
    ) == [
        "call early unknown_reference",
        "result early",
        "call missing_id",
        "call unknown_tool missing_id",
        "call x circular_reference",
        "result x",
        "call y circular_reference",
        "result y",
        "call late invalid_arguments $.a: type unanswered",
        "call x unknown_tool malformed_arguments duplicate_id",
        "result x duplicate_result",
        "result never orphan_result",
        "result orphan_result",
        "result late orphan_result",
    ]


def test_events_are_canonical_json_and_deduplicated():
    non_canonical_call = make_tool_call(
        "k", name="add", arguments='{ "b": "\\u00e9", "a": 1.0 }'
    )
    messages = [
        make_message(None, None, None),
        make_tool_call_message(1, non_canonical_call),
        result(2, "k", ""),
    ]
    assert collect_rows(
        link_messages(*messages, *messages).orderBy("step").select("step", "json")
    ) == [
        (1, '{"content":null,"role":null,"type":"message"}'),
        (2, '{"arguments":{"a":1,"b":"é"},"id":"k","name":"add","type":"call"}'),
        (3, '{"content":"","id":"k","name":"add","type":"result"}'),
    ]


def test_large_null_id_conversation_avoids_skew_and_breaks_ties_deterministically(
    as_if_large,
):
    messages = [make_message(0, "long " * 200_000, conv_id=None)]
    for turn in range(1, 400):
        messages += [
            make_tool_call_message(turn // 2, make_tool_call(f"c{turn}"), conv_id=None),
            result(0, f"c{turn}", conv_id=None),
        ]
    events_df = link_messages(*messages)
    actual = sorted(
        collect_rows(events_df.select("step", "kind", "call_id", "problems"))
    )
    assert [step for step, *_ in actual] == list(range(1, 800)) and not any(
        problems for *_, problems in actual
    )
    assert actual == sorted(
        collect_rows(
            link_messages(*messages[::-1]).select("step", "kind", "call_id", "problems")
        )
    )
    assert largest_partition_share(events_df) <= 0.5


def test_empty_table_without_optional_columns():
    assert link_tool_calls(
        make_df([], "conv_id long, turn long, role string, text string"), {}
    ).isEmpty()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("[4.50, 2e-3, 1E30, 1e-7, 1e-6, -0.0]", "[4.5,0.002,1e+30,1e-7,0.000001,0]"),
        ("[1e20, 333333333.33333329]", "[100000000000000000000,333333333.3333333]"),
        (
            '{"\\ufb33": 1, "\\ud83d\\ude00": 2, "1": 3, "\\r": 4}',
            '{"\\r":4,"1":3,"😀":2,"\ufb33":1}',
        ),
        (
            '["\\u000F\\/", true, null, 9007199254740993]',
            '["\\u000f/",true,null,9007199254740993]',
        ),
    ],
)
def test_canonical_serialization(text, expected):
    assert canonical(parse(text)) == expected == canonical(parse(expected))


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 99 + "]" * 99, "[" * 99_999],
    ids=len,
)
def test_rejects_values_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)


def test_schema_keywords():
    schema = {
        "required": ["missing"],
        "additionalProperties": False,
        "properties": {
            "count": {"type": "integer", "minimum": 1},
            "flag": {"type": ["number", "null"]},
            "kind": {"anyOf": [{"const": 1}, {"enum": ["a"]}]},
            "tags": {"maxItems": 1, "items": {"pattern": "^a", "minLength": 2}},
        },
    }
    value = {"count": 0.0, "extra": 1, "flag": True, "kind": True, "tags": ["ab", "b"]}
    assert list(find_violations(value, schema)) == [
        "$.missing: required",
        "$.count: minimum",
        "$.extra: not allowed",
        "$.flag: type",
        "$.kind: anyOf",
        "$.tags: maxItems",
        "$.tags[1]: minLength",
        "$.tags[1]: pattern",
    ]
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"oneOf": []}}})
