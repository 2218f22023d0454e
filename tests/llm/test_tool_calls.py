"""Tool chats: links, order, argument checks and canonical JSON; all conversations are made up for the tests."""

import json
import random

from fieldpay.llm import tool_calls

SCHEMAS = {"find": {"type": "object", "required": ["q"], "additionalProperties": False, "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}},
           "add": {"type": "object", "properties": {"x": {"type": "array", "items": {"type": "number"}}}}}
ROWS = [
    (1, 0, "user", 'Say "hi"\n/ é', None, None),
    (1, 1, "assistant", None, None, [("b", "add", '{"x": [{"$result": "a"}, 2]}'), ("a", "find", '{"q": "x",  "n": 3}'), ("c", "add", '{"x":[{"$result":"b"}]}')]),
    (1, 2, "tool", "42", "a", None), (1, 3, "tool", "44", "b", None), (1, 4, "tool", "late copy", "b", None), (1, 4, "tool", "nobody asked", "zz", None),
    (2, 0, "assistant", "", None, [("a", "find", '{"n": true}'), ("d", "find", '{"q":"x","n":true}'), ("e", "none", "{}"), ("f", "find", "{oops"), ("f", "find", '{"q":"y"}'),
                                   ("g", "add", '{"x":[{"$result":"h"}]}'), ("h", "add", '{"x":[{"$result":"g"}]}'), (None, "find", '{"q":""}')]),
    (None, None, None, None, None, None), (1, 0, "user", 'Say "hi"\n/ é', None, None),
]


def test_calls_are_linked_ordered_and_checked(spark):
    rows = tool_calls.format_tool_chats(spark.createDataFrame(ROWS, tool_calls.MESSAGES), SCHEMAS).collect()
    calls = {(r.conv_id, r.call_id): r for r in rows if r.kind == "call" and r.status != "repeated"}
    assert [calls[1, i].step for i in "abc"] == [0, 1, 2]
    assert [calls[1, i].status for i in "abc"] == ["ok", "ok", "no result"]
    assert calls[1, "a"].json == '{"arguments":{"n":3,"q":"x"},"id":"a","name":"find","result":"42"}'
    assert {i: calls[2, i].status for i in ("a", "d", "e", "f", "g", "h")} == {
        "a": "arguments: q is missing", "d": "arguments.n: not of type integer", "e": "unknown tool", "f": "arguments: not JSON", "g": "cyclic", "h": "cyclic"}
    assert sorted((r.status, r.call_id) for r in rows if r.kind == "result") == [("repeated", "b"), ("unlinked", "zz")]
    for r in rows:
        assert r.json == tool_calls.canonical(json.loads(r.json))
    said = [json.loads(r.json) for r in rows if r.kind == "message"]
    assert len(said) == 5 and said.count({"content": 'Say "hi"\n/ é', "role": "user"}) == 2
    assert len([r for r in rows if r.kind == "call"]) == 11


def test_empty_table(spark):
    assert tool_calls.format_tool_chats(spark.createDataFrame([], tool_calls.MESSAGES), SCHEMAS).count() == 0


def plain_version(messages):
    """Status and step of every call, for chats small enough to look at as a whole."""
    calls, answered = {}, {(conv, m[4]) for conv, *_ in messages for m in messages if m[0] == conv and m[4]}
    for conv, turn, _, _, _, asked in messages:
        for place, (call, name, text) in enumerate(asked or []):
            calls.setdefault((conv, call), (turn, place, json.loads(text)))
    needs = {k: tool_calls.references(value) for k, (_, _, value) in calls.items()}

    def step(key, above=()):
        if key in above:
            return None
        below = [step((key[0], n), (*above, key)) for n in needs[key] if (key[0], n) in calls]
        return None if None in below else max(below, default=-1) + 1

    rows = {}
    for conv, turn, _, _, _, asked in messages:
        for place, (call, _, _) in enumerate(asked or []):
            key, first = (conv, call), calls[conv, call][:2] == (turn, place)
            at = step(key) if first else None
            status = ("repeated" if not first else "missing reference" if any((conv, n) not in calls for n in needs[key]) else "cyclic" if at is None
                      else "ok" if key in answered else "no result")
            rows[conv, turn, place] = (status, at)
    return rows


def test_random_chats_equal_a_plain_version(spark):
    r, messages = random.Random(2), []  # made-up calls
    for conv in range(30):
        for turn in range(0, 12, 2):
            asked = [(f"c{r.randrange(14)}", "any", json.dumps({"x": [{"$result": f"c{r.randrange(16)}"} for _ in range(r.choice([0, 0, 1, 2]))]})) for _ in range(r.randrange(4))]
            messages.append((conv, turn, "assistant", "text", None, asked))
            messages.append((conv, turn + 1, "tool", "found", f"c{r.randrange(14)}", None))
    got = tool_calls.format_tool_chats(spark.createDataFrame(messages, tool_calls.MESSAGES), {"any": {}}).filter("kind = 'call'").collect()
    want = plain_version(messages)
    assert {(c.conv_id, c.turn, c.place): (c.status, c.step) for c in got} == want
    assert {s for s, _ in want.values()} == {"repeated", "missing reference", "cyclic", "ok", "no result"}


def test_no_argument_text_ends_the_job_or_gives_invalid_json(spark):
    odd = {'{"q":"\\ud800"}': "not Unicode", "[" * 3000 + "]" * 3000: "nested too deeply", '{"q":NaN}': "not JSON", '{"q":1e999}': "not JSON", "{": "not JSON",
           '{"q":' + "9" * 5000 + "}": "not JSON", '{"a":{"$result":"gone"}}': None, None: None, '{"q":"' + "long " * 100_000 + '"}': None}
    calls = [(f"c{i}", "any", text) for i, text in enumerate(odd)]
    rows = spark.createDataFrame([(1, 1, "assistant", None, None, calls)], tool_calls.MESSAGES)
    got = {r.call_id: r for r in tool_calls.format_tool_chats(rows, {"any": {}}).collect() if r.kind == "call"}
    for (call, _, _), wrong in zip(calls, odd.values(), strict=True):
        json.loads(got[call].json, parse_constant=lambda name: 1 / 0)
        assert got[call].status == (f"arguments: {wrong}" if wrong else "missing reference" if call == "c6" else "no result")
