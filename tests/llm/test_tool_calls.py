from random import Random

import pytest

from tidemark.llm.tool_calls import canonical_json, link_tool_calls, parse_json, schema_errors

SCHEMA = {"type": "object", "required": ["q"], "additionalProperties": False,
          "properties": {"q": {"type": "string"}, "n": {"type": "integer", "maximum": 5}, "from": {"type": "array", "items": {"type": "number"}}}}


def test_canonical_json_is_the_same_for_equal_values():
    assert canonical_json(parse_json('{"b": [1, 2.50], "a": "é\\u00e9"}')) == canonical_json(parse_json('{"a":"éé","b":[1,2.5]}')) == '{"a":"éé","b":[1,2.5]}'
    for wrong in ("", "{", '{"a":1,"a":2}', "NaN"):
        with pytest.raises(ValueError):
            parse_json(wrong)


def test_schema_errors():
    assert schema_errors({"q": "x", "n": 5, "from": [1, 2.5]}, SCHEMA) == []
    assert schema_errors({"n": True, "z": 1, "from": ["a"]}, SCHEMA) == ["$.q: missing", "$.z: unknown", "$.from[0]: not of type number", "$.n: not of type integer"]


def test_calls_are_linked_and_ordered(spark):
    # Made-up calls: c takes the results of a and b, b that of a; x and y wait for each other.
    take = lambda *ids: '{"q": "x", "from": [' + ",".join(f'{{"$result": "{i}"}}' for i in ids) + "]}"
    calls = [(1, "c", 0, "s", take("a", "b")), (1, "b", 1, "s", take("a")), (1, "a", 2, "s", take()), (1, "a", 3, "s", take("gone")),
             (2, "x", 0, "s", take("y")), (2, "y", 0, "s", take("x")), (2, "z", 0, "t", None), (None, None, 0, "s", take("gone"))]
    results = [(1, i, 9, f"result {i}") for i in "abc"] + [(2, "late", 1, "nothing asked"), (None, None, 1, "r")]
    linked = link_tool_calls(spark.createDataFrame(calls, "conv_id long, call_id string, turn int, tool string, arguments string"),
                             spark.createDataFrame(results, "conv_id long, call_id string, turn int, result string"), {"s": SCHEMA})
    rows = {(r["conv_id"], r["call_id"]): r for r in linked.collect()}
    assert len(rows) == 8
    assert {k: r["step"] for k, r in rows.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "x"): None, (2, "y"): None, (2, "z"): 0,
                                                       (2, "late"): None, (None, None): 0}
    assert rows[1, "a"]["n_calls"] == 2 and rows[1, "a"]["errors"] == []
    assert rows[1, "a"]["record"] == '{"arguments":{"from":[],"q":"x"},"id":"a","name":"s","result":"result a"}'
    assert rows[2, "late"]["errors"] == ["no call"] and "waits for itself" in rows[2, "x"]["errors"]
    assert rows[None, None]["errors"] == ["takes an unknown result"]


def _ordered(takes):
    """Step of each call (``takes``: what it waits for), one call after another; None in or behind a circle."""
    steps, before = {}, -1
    while len(steps) > before:
        before = len(steps)
        steps |= {c: max([steps[t] + 1 for t in ts], default=0) for c, ts in takes.items() if c not in steps and all(t in steps for t in ts)}
    return {c: steps.get(c) for c in takes}


def test_steps_of_chains_and_webs_of_calls(spark):
    # Made-up calls: a long chain, calls taking several results, circles of three and of two, and calls behind them.
    random = Random(5)
    takes = {f"chain{i}": [f"chain{i - 1}"] if i else [] for i in range(70)}
    takes |= {f"web{i}": sorted({f"web{random.randrange(i)}" for _ in range(random.randrange(4))}) if i else [] for i in range(60)}
    takes |= {f"ring{i}": [f"ring{(i + 1) % 3}"] for i in range(3)} | {"behind": ["ring0", "web5"], "after": ["behind"], "own": ["own"]}
    takes |= {"left": ["right", "chain3", "web7"], "right": ["left", "chain69"], "both": ["chain40", "web59"]}
    calls = [(1, c, 0, "s", '{"from": [' + ",".join(f'{{"$result": "{t}"}}' for t in ts) + "]}") for c, ts in takes.items()]
    linked = link_tool_calls(spark.createDataFrame(calls, "conv_id long, call_id string, turn int, tool string, arguments string"),
                             spark.createDataFrame([], "conv_id long, call_id string, turn int, result string"), {"s": {}})
    assert {r["call_id"]: r["step"] for r in linked.collect()} == _ordered(takes)
