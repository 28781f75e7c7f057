"""Chats and tool calls here are made up for these tests."""

import json

from cdcflow.llm import chat

MESSAGE = "conv_id bigint, turn bigint, role string, text string, calls array<struct<id string, name string, arguments string>>, call_id string"
TOOL = "name string, parameters array<struct<name string, type string, required boolean>>"
TOOLS = [("add", [("a", "integer", True), ("b", "number", False)]), ("say", [("text", "string", True)])]


def formatted(spark, messages):
    rows = chat.format_chats(spark.createDataFrame(messages, MESSAGE), spark.createDataFrame(TOOLS, TOOL))
    return rows.orderBy("conv_id", "at", "step", "nth", "turn").collect()


def test_results_follow_calls_and_calls_follow_what_they_use(spark):
    calls = [("z", "say", '{"text": "$y"}'), ("y", "add", '{ "b":1.5, "a":2 }')]
    messages = [(1, 0, "tool", "said", None, "z"), (1, 1, "user", "go", None, None), (1, 2, "assistant", None, calls, None), (1, 3, "tool", "3.5", None, "y"), (1, 4, "assistant", "done", None, None)]
    rows = formatted(spark, messages + messages[:2])
    assert [row["turn"] for row in rows] == [1, 2, 3, 0, 4]
    assert rows[1]["message"] == '{"role":"assistant","tool_calls":[{"arguments":"{\\"a\\":2,\\"b\\":1.5}","id":"y","name":"add"},{"arguments":"{\\"text\\":\\"$y\\"}","id":"z","name":"say"}]}'
    assert not any(row["problems"] for row in rows)


def test_problems_are_named(spark):
    wrong = {
        "a": ("add", '{"a": "1"}', "type of a"),
        "b": ("add", "{}", "missing a"),
        "c": ("add", '{"a": 1, "x": 1}', "unknown x"),
        "d": ("add", '{"a": 1} x', "not a JSON object"),
        "e": ("sub", "{}", "no such tool"),
        "f": ("say", None, "not a JSON object"),
        "g": ("say", '{"text": "$h"}', "calls in a circle"),
        "h": ("say", '{"text": "$g"}', "calls in a circle"),
    }
    messages = [(1, k, "assistant", None, [(name, tool, given)], None) for k, (name, (tool, given, _)) in enumerate(wrong.items())]
    messages += [(1, 50, "tool", "r", None, name) for name in wrong] + [(1, 60, "tool", "r", None, "lost"), (None, None, "tool", None, None, None)]
    found = {}
    for row in formatted(spark, messages):
        for call in json.loads(row["message"]).get("tool_calls", []):
            found[call["id"]] = row["problems"]
        if row["turn"] in (60, None):
            assert row["problems"] == ["no call"]
    assert found == {name: [problem] for name, (_, _, problem) in wrong.items()}


def test_calls_without_results_and_repeated_identifiers(spark):
    call = [("a", "say", '{"text": "x"}')]
    rows = formatted(spark, [(1, 0, "assistant", None, call, None), (1, 1, "assistant", None, call, None), (2, 0, "user", "", None, None)])
    assert [row["problems"] for row in rows] == [["no result", "identifier used twice"]] * 2 + [[]]
    assert formatted(spark, []) == []
