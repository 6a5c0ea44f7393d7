"""Linked tool calls against plain Python. All calls are made up for the tests."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from ridecohort.llm.tool_calls import call_steps, link_tool_calls

SCHEMAS = {"add": {"n": ("integer", True), "note": ("string", False)}}
CALLS = "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>, parsed int"
RESULTS = "conv_id long, turn long, call_id string, content string"


def steps_by_repeated_passes(needs: dict) -> dict:
    steps, changed = {}, True
    while changed:
        ready = {c: 1 + max((steps[n] for n in ns if n in needs), default=-1) for c, ns in needs.items() if c not in steps and all(n in steps or n not in needs for n in ns)}
        steps |= ready
        changed = bool(ready)
    return steps


def test_steps_of_random_needs_chains_and_cycles(spark):
    rng = random.Random(5)
    conversations = {}
    for conv in range(12):
        order = rng.sample(range(14), 14)
        conversations[conv] = {str(c): [str(n) for n in rng.choices(order[: i + conv // 9], k=rng.randrange(4))] if i else ["absent"] for i, c in enumerate(order)}
    conversations[20] = {str(i): [str(i - 1)] for i in range(60)}
    conversations[21] = {str(i): [str((i + 1) % 3)] if i < 3 else [str(i - 1)] for i in range(7)} | {"free": []}
    conversations[22] = {a: [b for b in "abc" if b != a] for a in "abc"}
    rows = [(conv, call, needs) for conv, calls in conversations.items() for call, needs in calls.items()]
    found = {(r.conv_id, r.call_id): r.step for r in call_steps(spark.createDataFrame(rows, "conv_id long, call_id string, needs array<string>")).collect()}
    assert found == {(conv, call): step for conv, calls in conversations.items() for call, step in steps_by_repeated_passes(calls).items()}


def link(spark, calls, results=()):
    return {(r.conv_id, r.call_id): r for r in link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(list(results), RESULTS), SCHEMAS).collect()}


def test_equal_numbers_have_one_text(spark):
    rng = random.Random(6)
    texts = ["2", "2.0", "2e0", "20E-1", "0.2e+1", "-0", "0.0", "0e5", "1e37", "1" + "0" * 37, "12345678901234567890123", "1.2345678901234567890123e22", "0.5", "5e-1", "15e299", "1.5E300"]
    texts += [f"{rng.choice(['', '-'])}{rng.randrange(10**6)}.{rng.randrange(10**5):05d}e{rng.randrange(-9, 9)}" for _ in range(60)]
    found = link(spark, [(i, 0, "a", "add", f'{{"note": "say \\"1.0\\" or 2e0", "n": {t}}}', None, 1) for i, t in enumerate(texts)])
    by_value = {}
    for i, text in enumerate(texts):
        row = found[i, "a"]
        written = json.loads(row.message, parse_float=Decimal, parse_int=Decimal)["arguments"]
        assert written["n"] == Decimal(text) and written["note"] == 'say "1.0" or 2e0'
        assert by_value.setdefault(Decimal(text), row.message) == row.message
        if abs(Decimal(text)) < 10**37:
            assert row.errors == (["no result"] if Decimal(text) % 1 == 0 else ["n is no integer", "no result"])


def test_links_errors_and_odd_rows(spark):
    calls = [
        (1, 3, "a", "add", '{"note": "x", "n": 1.0}', ["b"], 1),
        (1, 3, "b", "add", '{"n": 2}', [], 1),
        (1, 9, "b", "add", '{"n": 3}', ["b"], 1),  # the id again, later
        (1, 5, "c", "add", '{"n": 1.0.5}', None, 1),
        (1, 5, "d", "add", "[1]", None, 1),
        (1, 5, "e", "sub", "{}", ["e"], 1),
        (1, 5, "f", "add", '{"m": 1}', None, 1),
        (1, 5, "g", None, None, None, None),
        (None, 5, "a", "add", "{}", None, 1),
        (1, 5, None, "add", "{}", None, 1),
    ]
    results = [(1, 4, "a", "ok"), (1, 2, "b", "early"), (1, 6, "x", "lost"), (2, 4, "a", None)]
    found = {k: (r.turn, r.result_turn, r.step, r.errors, r.message) for k, r in link(spark, calls, results).items()}
    assert found == {
        (1, "a"): (3, 4, 1, [], '{"arguments":{"n":1,"note":"x"},"id":"a","name":"add","result":"ok"}'),
        (1, "b"): (3, 2, 0, ["result before call"], '{"arguments":{"n":2},"id":"b","name":"add","result":"early"}'),
        (1, "c"): (5, None, 0, ["no JSON object", "no result"], None),
        (1, "d"): (5, None, 0, ["no JSON object", "no result"], None),
        (1, "e"): (5, None, None, ["unknown tool", "no result", "needs itself"], '{"arguments":{},"id":"e","name":"sub","result":null}'),
        (1, "f"): (5, None, 0, ["unknown field", "missing n", "no result"], '{"arguments":{"m":1},"id":"f","name":"add","result":null}'),
        (1, "g"): (5, None, 0, ["no JSON object", "no result"], None),
        (1, "x"): (6, 6, None, ["no call"], None),
        (2, "a"): (4, 4, None, ["no call"], None),
    }
    assert link(spark, []) == {}
