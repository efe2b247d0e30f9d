"""Convert chat logs with tool calls into ordered, validated events in canonical JSON.

A message may contain parallel calls, and an argument `{"$result": "<call id>"}` references the result of another
call. Results are logged in arrival order. This module joins each result to its call by id and orders it directly after
that call. Each call is ordered after the results it depends on.

A call can only depend on calls in the same or an earlier message. Sorting each message's calls topologically and the
messages by turn therefore orders the whole conversation, so no task has to load an entire conversation.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    md5,
    posexplode,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm import json_values
from tallyhouse.llm.storage import workspace
from tallyhouse.operators.frames import conform_to_schema, union_all
from tallyhouse.operators.windows import SlicedWindow, running_sum

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
REFERENCE_KEY = "$result"

_STRING_LIST_TYPE = pa.list_(pa.string())
_CALLS_TYPE = pa.list_(
    pa.struct(
        {
            "call_id": pa.string(),
            "tool": pa.string(),
            "needs": _STRING_LIST_TYPE,
            "problems": _STRING_LIST_TYPE,
            "json": pa.string(),
        }
    )
)
_CALL_JOIN_KEY = ["conversation", "call_id"]
_NULL_CALL = dict.fromkeys(("id", "name", "arguments"))


def link_tool_calls(messages: DataFrame, tool_schemas: Mapping[str, dict]) -> DataFrame:
    """Return one event row per message, tool call and tool result.

    The output columns are `conv_id`, `step`, `turn`, `kind`, `call_id`, `tool`, `problems` and `json`, where `step` is
    the event's 1-based position in its conversation. `messages` follows `MESSAGE_SCHEMA`. A row with the role `tool` or
    a `tool_call_id` is a result. `tool_schemas` maps each tool name to the JSON Schema for its arguments.

    Invalid events are flagged in `problems`, never dropped. Calls can be flagged with `missing_id`, `duplicate_id` (the
    id resolves to its first call), `unknown_tool`, `malformed_arguments`, `invalid_arguments` with a path and keyword,
    `circular_reference`, `unknown_reference` and `unanswered`. Results can be flagged with `orphan_result` and
    `duplicate_result`, in which case they keep their position in the log.

    Input rows are deduplicated. Rows with a null `conv_id` form one conversation, null turns sort first, and ties within
    a turn are broken by content hash. Null, empty and long texts are written unchanged, but a message with calls and no
    text emits only call events. Extra columns are ignored, and empty input returns no rows.
    """
    for schema in tool_schemas.values():
        json_values.require_supported_schema(schema)
    rows = conform_to_schema(messages, StructType.fromDDL(MESSAGE_SCHEMA)).distinct()
    log_position = struct("turn", md5(to_json(struct(*rows.columns))).alias("content"))
    is_result = col("role").eqNullSafe("tool") | col("tool_call_id").isNotNull()
    has_calls = coalesce(size("tool_calls") > 0, lit(False))

    with workspace(messages.sparkSession) as save:
        rows = save(
            rows.withColumns(
                {"conversation": struct("conv_id"), "logged": log_position}
            ),
            "messages",
        )
        calls = save(
            _validate_calls(rows.where(has_calls), dict(tool_schemas)), "calls"
        )
        results = rows.where(is_result).withColumn("call_id", col("tool_call_id"))
        links = save(_join_calls_to_results(calls, results), "links")

        text_messages = rows.where(~is_result & (~has_calls | (col("text") != "")))
        message_json = _event_json(
            type=lit("message"), role=col("role"), content=col("text")
        )
        message_events = _select_events(
            text_messages, "message", _event_position(), json=message_json
        )
        events = union_all(
            [message_events, _call_events(calls, links), _result_events(results, links)]
        )
        window = SlicedWindow.over(events, ["conversation"], ["slot", "kind"])
    steps = window.compute(step=running_sum(lit(1))).rows
    return steps.select(
        "conversation.conv_id",
        "step",
        "turn",
        "kind",
        "call_id",
        "tool",
        "problems",
        "json",
    )


def _event_position(call_index: Column | int = -1) -> Column:
    """Build an event's sort key from its message's log position and `call_index`. The default sorts before any call."""
    return struct("logged", lit(call_index).alias("place"))


def _select_events(
    rows: DataFrame, kind: str, slot: Column, **columns: Column
) -> DataFrame:
    columns = {
        "problems": array().cast("array<string>"),
        "kind": lit(kind),
        "slot": slot,
    } | columns
    return rows.select(
        "conversation",
        "logged.turn",
        *[value.alias(name) for name, value in columns.items()],
    )


def _problem_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Join each id's first call to its first result. Both sides have one row per id, so reused ids cannot fan out."""
    first_calls = (
        calls.where("call_id IS NOT NULL")
        .groupBy(*_CALL_JOIN_KEY)
        .agg(F.min(struct("slot", "tool")).alias("call"))
    )
    first_results = results.groupBy(*_CALL_JOIN_KEY).agg(
        F.min("logged").alias("answer")
    )
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_JOIN_KEY, "left")


def _call_events(calls: DataFrame, links: DataFrame) -> DataFrame:
    refs = calls.select("conversation", "slot", explode("needs").alias("call_id")).join(
        links, _CALL_JOIN_KEY, "left"
    )
    unresolved = refs.where("call IS NULL OR call.slot > slot").select(
        "conversation", "slot", lit(True).alias("unmet")
    )
    linked_calls = calls.join(links, _CALL_JOIN_KEY, "left").join(
        unresolved.distinct(), ["conversation", "slot"], "left"
    )
    is_first = col("call.slot") == col("slot")
    flags = _problem_flags(
        missing_id=isnull("call_id"),
        duplicate_id=~is_first,
        unknown_reference=col("unmet"),
        unanswered=is_first & isnull("answer"),
    )
    passthrough_cols = {name: col(name) for name in ("call_id", "tool", "json")}
    return _select_events(
        linked_calls,
        "call",
        col("slot"),
        problems=concat("problems", flags),
        **passthrough_cols,
    )


def _result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    is_first_result = col("answer") == col("logged")
    call_id = col("call_id")
    tool = col("call.tool")
    return _select_events(
        results.join(links, _CALL_JOIN_KEY, "left"),
        "result",
        when(is_first_result, col("call.slot")).otherwise(_event_position()),
        call_id=call_id,
        tool=tool,
        problems=_problem_flags(
            orphan_result=isnull("call"), duplicate_result=~is_first_result
        ),
        json=_event_json(
            type=lit("result"), id=call_id, name=tool, content=col("text")
        ),
    )


def _event_json(**fields: Column) -> Column:
    def serialize(events: pa.Array) -> pa.Array:
        return pa.array(
            [json_values.canonical(event) for event in events.to_pylist()], pa.string()
        )

    return arrow_udf(serialize, "string")(
        struct(*[value.alias(name) for name, value in fields.items()])
    )


def _validate_calls(messages: DataFrame, tool_schemas: dict[str, dict]) -> DataFrame:
    def validate_and_sort(calls: pa.Array) -> pa.Array:
        validated = (
            [_validate_call(call or _NULL_CALL, tool_schemas) for call in call_list]
            for call_list in calls.to_pylist()
        )
        return pa.array(list(map(_in_order, validated)), _CALLS_TYPE)

    validated = arrow_udf(
        validate_and_sort, from_arrow_type(_CALLS_TYPE)
    ).asNondeterministic()("tool_calls")
    calls = messages.select(
        "conversation", "logged", posexplode(validated).alias("place", "checked")
    )
    return calls.select(
        "conversation",
        "logged",
        _event_position(col("place")).alias("slot"),
        "checked.*",
    )


def _validate_call(call: dict, tool_schemas: dict[str, dict]) -> dict:
    """Validate and serialize a single call, independently of other calls.

    Arguments that are not a JSON object are kept as raw text. Missing arguments default to `{}`.
    """
    event = {"type": "call", "id": call["id"], "name": call["name"]}
    problems = []
    if call["name"] not in tool_schemas:
        problems.append("unknown_tool")
    try:
        arguments = json_values.parse(call["arguments"] or "{}")
    except ValueError:
        arguments = None
    if isinstance(arguments, dict):
        event["arguments"] = arguments
        violations = json_values.find_violations(
            arguments, tool_schemas.get(call["name"], True)
        )
        problems += [f"invalid_arguments {violation}" for violation in violations]
    else:
        event["raw_arguments"] = call["arguments"]
        problems.append("malformed_arguments")
    event_json = json_values.canonical(event, json_values.MAX_DEPTH + 1)
    refs = set(_find_references(event.get("arguments")))
    return {
        "call_id": call["id"],
        "tool": call["name"],
        "needs": refs,
        "problems": problems,
        "json": event_json,
    }


def _find_references(value: Any) -> Iterator[str]:
    if isinstance(value, dict) and isinstance(value.get(REFERENCE_KEY), str):
        yield value[REFERENCE_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _find_references(child)


def _in_order(calls: list[dict]) -> list[dict]:
    """Topologically sort one message's calls with Kahn's algorithm, breaking ties by input order.

    Calls in or downstream of a cycle are flagged and placed last. Each call's `needs` is reduced in place to the ids
    not defined in this message.
    """
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependencies = [
        {index_by_id[ref] for ref in call["needs"] if ref in index_by_id}
        for call in calls
    ]
    dependents = defaultdict(list)
    for index, upstream in enumerate(dependencies):
        for dependency in upstream:
            dependents[dependency].append(index)

    ready = [index for index, upstream in enumerate(dependencies) if not upstream]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            dependencies[dependent].remove(order[-1])
            if not dependencies[dependent]:
                heapq.heappush(ready, dependent)
    for index, call in enumerate(calls):
        call["needs"] = sorted(ref for ref in call["needs"] if ref not in index_by_id)
        if dependencies[index]:
            call["problems"].append("circular_reference")
            order.append(index)
    return [calls[index] for index in order]
