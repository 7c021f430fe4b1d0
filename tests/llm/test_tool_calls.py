"""Linked tool calls on made-up conversations."""

from __future__ import annotations

import json

from tollgate.llm.tool_calls import call_levels, link_tool_calls

CALLS = "conv_id long, turn long, call_id string, parent_id string, name string, arguments string"
SCHEMAS = [("find", "q", "string", True), ("find", "n", "integer", False), ("find", "deep", "object", False)]


def linked(spark, calls, results):
    got = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, call_id string, content string"),
                          spark.createDataFrame(SCHEMAS, "name string, parameter string, type string, required boolean")).collect()
    return {(r.conv_id, r.call_id): r for r in got}, len(got)


def test_links_order_and_problems(spark):
    calls = [
        (1, 1, "a", None, "find", '{"q": "x",  "deep": {"z": 1, "b": [true, null]}, "n": 3}'),
        (1, 3, "b", "a", "find", '{"q": 5}'), (1, 5, "c", "b", "find", '{"n": 1.5, "other": 1}'), (1, 7, "d", "gone", "fly", "{}"),
        (2, 1, "a", "b", "find", '{"q": "x"}'), (2, 2, "b", "a", "find", '{"q": "x"}'), (2, 3, "c", "b", "find", "no json"),
        (3, 1, "a", None, "find", '{"q": "first"}'), (3, 2, "a", None, "find", '{"q": "again"}'), (3, 3, None, None, "find", None)]
    results = [(1, "a", "ok"), (1, "b", None), (1, "c", ""), (1, "d", "ok"), (2, "a", "1"), (2, "b", "1"), (2, "c", "1"), (3, "a", "x"),
               (3, "a", "x"), (4, "lost", "y"), (4, None, "z")]
    got, rows = linked(spark, calls, results)
    assert rows == len(got) == 11
    assert {k: v.level for k, v in got.items() if k[0] == 1} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): 0}
    assert {k: v.problems for k, v in got.items()} == {
        (1, "a"): [], (1, "b"): ["q is not of type string"], (1, "c"): ["missing q", "n is not of type integer", "unknown other"],
        (1, "d"): ["unknown tool"], (2, "a"): ["cycle"], (2, "b"): ["cycle"], (2, "c"): ["cycle", "arguments are no JSON object"],
        (3, "a"): [], (3, None): ["no result", "arguments are no JSON object"], (4, "lost"): ["no call"],
        (4, None): ["no call"]}
    assert got[1, "a"].json == '{"arguments":{"deep":{"b":[true,null],"z":1},"n":3,"q":"x"},"id":"a","name":"find","result":"ok"}'
    assert json.loads(got[3, "a"].json)["arguments"] == {"q": "first"}
    assert all(r.valid == (not r.problems) for r in got.values())


def test_long_chains_and_empty_tables(spark):
    chain = [(1, i, str(i), str(i - 1), "find", "{}") for i in range(300)]
    got = call_levels(spark.createDataFrame(chain, CALLS)).collect()
    assert {int(r.call_id): r.level for r in got} == {i: i for i in range(300)}
    assert linked(spark, [], [])[1] == 0


def test_rows_without_ids_are_neither_merged_nor_dropped(spark):
    call = lambda conv, turn, name, q: (conv, turn, name, None, "find", json.dumps({"q": q}))
    calls = [call(1, 1, None, "x"), call(1, 2, None, "y"), call(1, 2, None, "y"), call(None, 1, "a", "x"), call(None, 1, "a", "z")]
    results = [(1, None, "r"), (1, None, "r"), (None, "a", "s"), (None, None, None)]
    got = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, call_id string, content string"),
                          spark.createDataFrame(SCHEMAS, "name string, parameter string, type string, required boolean")).collect()
    told = [(json.loads(r.json).get("arguments", {}).get("q"), json.loads(r.json).get("result"), *r.problems) for r in got]
    assert sorted(told, key=str) == sorted(
        [(q, None, "no result") for q in "xyyxz"] + [(None, content, "no call") for content in ("r", "r", "s", "")], key=str)
