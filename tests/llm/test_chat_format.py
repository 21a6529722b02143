"""Linking, ordering and checking of tool calls. The chats are made up for the test."""

from __future__ import annotations

import json
import random

from adspark.llm.chat_format import format_chats, problems

FIELDS = ("conv_id bigint, turn int, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, "
          "tool_call_id string, made string")
SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "integer"}, "kind": {"enum": ["x", "y"]}, "more": {"type": "array", "items": {"type": "number"}}}}}


def test_results_follow_calls_and_faults_are_named(spark):
    rows = [(1, 0, "user", "hi", None, None, "m"), (1, 1, "tool", "two", None, "c2", "m"), (1, 2, "tool", "one", None, "c1", "m"),
            (1, 3, "assistant", None, [("c1", "add", '{"a": 1, "kind": "x"}'), ("c2", "add", '{"b": 1}')], None, "m"),
            (1, 4, "tool", "lost", None, "c9", "m"), (2, 0, "assistant", "é", [("c1", "none", "{"), (None, "none", None)], None, "m"),
            (None, None, None, None, None, None, None), (2, 1, "tool", "own", None, "c1", "m"), (2, 1, "tool", "own", None, "c1", "m")]
    out = format_chats(spark.createDataFrame(rows, FIELDS), SCHEMAS).collect()
    assert len(out) == len(rows)
    first = sorted((r for r in out if r.conv_id == 1), key=lambda r: r.place)
    assert [json.loads(r.message)["content"] for r in first] == ["hi", "", "one", "two", "lost"]
    assert first[1].problems == ["c2: $.a: missing", "c2: $.b: unknown"] and first[4].problems == ["c9: no such call"]
    assert first[2].message == '{"content":"one","role":"tool","tool_call_id":"c1"}'
    second = next(r for r in out if r.conv_id == 2 and r.turn == 0)
    assert second.problems == ["c1: arguments are not JSON", "None: unknown tool none"] and "é" in second.message


def _plain_places(rows):
    """The place of every message by following its calls outwards one at a time."""
    made = {}
    for turn, role, calls, answers in rows:
        for step, (call, *_) in enumerate(calls or []):
            made[call] = min(made.get(call, (turn, step, "~")), (turn, step, answers if role == "tool" and answers else "~"))
    out = []
    for turn, role, _, answers in rows:
        place, call, seen = [turn], answers if role == "tool" else None, set()
        while call in made and call not in seen:
            seen.add(call)
            outer_turn, step, outer = made[call]
            place, call = [outer_turn, step + 1, *place], outer
        out.append((turn, [turn] if call in seen else place))
    return sorted(out)


def test_chained_calls_equal_plain_search(spark):
    rng = random.Random(4)
    chats = {1: [(1, "tool", [("b", "add", "{}")], "a"), (2, "tool", None, "b"), (3, "assistant", [("a", "add", "{}")], None)],
             2: [(1, "tool", [("b", "add", "{}")], "a"), (2, "tool", [("a", "add", "{}")], "b"), (3, "tool", None, "b"), (4, "user", None, None)]}
    for conv in range(3, 30):
        names = [f"c{i}" for i in range(12)]
        makers = {name: rng.randrange(14) for name in names}
        chats[conv] = [(t, rng.choice(["tool", "tool", "assistant"]), [(n, "add", "{}") for n in names if makers[n] == t] or None,
                        rng.choice([*names, None, "none"])) for t in range(14)]
    rows = [(conv, t, role, "", calls, answers, "") for conv, chat in chats.items() for t, role, calls, answers in chat]
    out = format_chats(spark.createDataFrame(rows, FIELDS), SCHEMAS).collect()
    for conv, chat in chats.items():
        assert sorted((r.turn, r.place) for r in out if r.conv_id == conv) == _plain_places(chat)
    assert [r.turn for r in sorted((r for r in out if r.conv_id == 1), key=lambda r: r.place)] == [3, 1, 2]
    assert all("b: its calls lead back to itself" in r.problems for r in out if r.conv_id == 2 and r.turn == 3)


def test_schema_checks():
    schema = SCHEMAS["add"]
    assert problems({"a": 1, "more": [1, 2.5]}, schema) == []
    assert problems({"a": True, "kind": "z", "more": ["1"]}, schema) == [
        "$.a: not of type integer", "$.kind: not among the allowed values", "$.more[0]: not of type number"]
    assert problems([], schema) == ["$: not of type object"]
    assert problems(None, {"type": ["string", "null"]}) == [] != problems(1, {"type": ["string", "null"]})


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], FIELDS), SCHEMAS).count() == 0
