"""Link the tool calls of conversations with their results, in an order that can be replayed.

A call has an id, a tool and arguments as JSON. An argument may take the result
of another call: ``{"$result": "<call id>"}``. Calls meet their results by
conversation and id, arguments are checked against the tool's JSON Schema, and
each call gets the first step at which all results that it takes are there.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.stage import stored
from tidemark.session import run_dir

REFERENCE = "$result"
_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}


def _unique(pairs: list[tuple[str, object]]) -> dict:
    out = dict(pairs)
    if len(out) < len(pairs):
        raise ValueError("repeated key")
    return out


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def parse_json(text: str) -> object:
    """Strict JSON: no repeated keys, no NaN or infinite numbers."""
    return json.loads(text, object_pairs_hook=_unique, parse_constant=_no_constant)


def canonical_json(value: object) -> str:
    """The same text for equal values: keys sorted by code point, no spaces, characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def schema_errors(value: object, schema: dict, at: str = "$") -> list[str]:
    """Where ``value`` departs from ``schema``; a reference to a result may stand for any value.

    Understands ``type``, ``enum``, ``required``, ``properties``,
    ``additionalProperties: false``, ``items``, ``minimum`` and ``maximum``.
    """
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return []
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{at}: not of type {kind}"]
    out = [f"{at}: not one of the values allowed"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            out += [f"{at}.{k}: unknown" for k in sorted(value.keys() - known.keys())]
        for k in sorted(value.keys() & known.keys()):
            out += schema_errors(value[k], known[k], f"{at}.{k}")
    elif isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            out += schema_errors(item, schema["items"], f"{at}[{i}]")
    elif isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            out.append(f"{at}: out of range")
    return out


def _references(value: object) -> set[str]:
    if isinstance(value, dict):
        if set(value) == {REFERENCE}:
            return {str(value[REFERENCE])}
        return set().union(*map(_references, value.values()))
    return set().union(*map(_references, value)) if isinstance(value, list) else set()


def _record(row: dict, schemas: dict[str, dict]) -> dict:
    """Errors, references and the canonical record of one call with its result."""
    errors, references, arguments = [], set(), None
    if row["turn"] is None:
        errors.append("no call")
    elif row["tool"] not in schemas:
        errors.append("unknown tool")
    if row["turn"] is not None:
        try:
            arguments = parse_json(row["arguments"] or "")
            references = _references(arguments)
            errors += schema_errors(arguments, schemas.get(row["tool"], {}))
        except (ValueError, RecursionError) as e:
            errors.append(f"arguments: {e}")
    if row["result_turn"] is None:
        errors.append("no result")
    record = {"id": row["call_id"], "name": row["tool"], "arguments": arguments, "result": row["result"]}
    return {"errors": errors, "takes": sorted(references), "record": canonical_json(record)}


def _first(df: DataFrame, turn: str, value: list[str]) -> DataFrame:
    """The earliest row of each conversation and id, and how many there are."""
    row = F.min(F.struct(turn, *value))
    return (df.groupBy("conv_id", "call_id").agg(row.alias("first"), F.count("*").alias("n"))
            .select(F.struct("conv_id", "call_id").alias("key"), "first.*", "n"))


def _steps(taken: DataFrame) -> DataFrame:
    """``key`` and ``step`` of calls that take results of others (``key``, ``takes``); null for those that wait in a circle.

    In each round a call that waits for one with at most one wait of its own
    waits for that one's instead, so a chain takes about the logarithm of its
    length in rounds. Only calls that take several results, each of which does
    too, need a round for each link. A wait over more links than there are calls
    has gone in a circle, as have all that are left once nothing moves.
    """
    spark, folder = taken.sparkSession, run_dir(taken.sparkSession, "call-steps")

    def kept(df: DataFrame, number: int) -> tuple[DataFrame, DataFrame]:
        """Calls of this round, and with them those that were done in earlier ones."""
        df.write.parquet(f"{folder}/round={number}")
        rounds = spark.read.schema(T.StructType([*df.schema, T.StructField("round", T.IntegerType())])).parquet(folder)
        return rounds.where(F.col("round") == number), rounds.where((F.size("waits") == 0) | (F.col("round") == number))

    one_link = F.struct(F.col("takes").alias("call"), F.lit(1).cast("long").alias("links"))
    current, known = kept(taken.groupBy("key").agg(F.lit(0).cast("long").alias("step"), F.collect_set(one_link).alias("waits")), 0)
    most, number, before = current.count(), 0, None
    while True:
        now = current.select(F.explode("waits.links").alias("links")).agg(F.count("*"), F.sum("links")).first()
        if now[0] == 0 or now == before:
            break
        before, number = now, number + 1
        others = known.select(F.col("key").alias("of"), F.col("step").alias("of_step"), F.col("waits").alias("of_waits"))
        met = (current.select("key", "step", F.explode("waits").alias("wait")).join(others, F.col("wait.call") == F.col("of"), "left")
               .withColumn("short", F.col("of").isNull() | (F.size("of_waits") <= 1))
               .withColumn("next", F.when(F.col("short"), F.get("of_waits", F.lit(0)))))
        links = F.col("wait.links") + F.coalesce("next.links", F.lit(0))
        beyond = F.struct(F.col("next.call").alias("call"), links.alias("links"))
        wait = F.when(~F.col("short"), F.col("wait")).when(F.col("next").isNotNull() & (links <= most), beyond)
        step = F.greatest("step", F.when(F.col("short"), F.col("wait.links") + F.coalesce("of_step", F.lit(0))), F.when(links > most, links))
        found = met.select("key", step.alias("step"), wait.alias("wait")).groupBy("key").agg(
            F.max("step").alias("step"), F.sort_array(F.collect_set("wait")).alias("waits"))
        farthest = F.filter("waits", lambda w, i: ~F.get("waits", i + 1)["call"].eqNullSafe(w["call"]))
        current, known = kept(found.withColumn("waits", farthest), number)
    done = (F.size("waits") == 0) & (F.col("step") <= most)
    return known.select("key", F.when(done, F.col("step")).alias("step"), F.lit(True).alias("waited"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each ``conv_id`` and ``call_id`` of ``calls`` or ``results``.

    ``calls`` has ``conv_id, call_id, turn, tool, arguments``, ``results`` has
    ``conv_id, call_id, turn, result``; other columns are ignored. Returns the
    ``turn`` of the call, its ``tool``, the ``step`` at which it can run (from
    0; null in a circle and without a call), ``n_calls`` and ``n_results`` with
    that id, ``errors`` and the canonical ``record``. If an id repeats, the
    earliest row counts. Nulls in ids match each other. Replaying a conversation
    in the order of ``step``, ``turn`` and ``call_id`` has every result in time.
    """
    asked = _first(calls, "turn", ["tool", "arguments"]).withColumnRenamed("n", "n_calls")
    given = _first(results.withColumnRenamed("turn", "result_turn"), "result_turn", ["result"]).select(
        F.col("key").alias("of"), "result_turn", "result", F.col("n").alias("n_results"))
    met = asked.join(given, F.col("key").eqNullSafe(F.col("of")), "full").select(
        F.coalesce("key", "of").alias("key"), F.coalesce("key", "of")["call_id"].alias("call_id"), "turn", "tool", "arguments",
        "result_turn", "result", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_calls", "n_results")])
    kept = ["key", "turn", "tool", "n_calls", "n_results"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = pa.schema([("errors", pa.list_(pa.string())), ("takes", pa.list_(pa.string())), ("record", pa.string())])
        for batch in batches:
            columns = batch.select(["call_id", "turn", "tool", "arguments", "result_turn", "result"]).to_pylist()
            new = pa.RecordBatch.from_pylist([_record(row, schemas) for row in columns], schema=made)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *new.columns], names=kept + made.names)

    texts = T.ArrayType(T.StringType())
    schema = met.select(*kept).schema.add("errors", texts).add("takes", texts).add("record", T.StringType())
    linked = stored(met.mapInArrow(run, schema), "tool-calls")
    called = linked.where("n_calls > 0")
    taken = called.select("key", F.explode("takes").alias("id")).select(
        "key", F.struct(F.col("key.conv_id"), F.col("id").alias("call_id")).alias("takes"))
    real = taken.join(called.select(F.col("key").alias("takes")), "takes", "left_semi").select("key", "takes")
    missing = taken.join(called.select(F.col("key").alias("takes")), "takes", "left_anti").select("key").distinct()
    placed = linked.join(_steps(real), "key", "left").join(missing.withColumn("missing", F.lit(True)), "key", "left")
    circle = F.col("waited").isNotNull() & F.col("step").isNull()
    more = F.array_compact(F.array(F.when(circle, F.lit("waits for itself")), F.when(F.col("missing"), F.lit("takes an unknown result"))))
    step = F.when((F.col("n_calls") > 0) & ~circle, F.coalesce("step", F.lit(0)))
    return placed.select("key.conv_id", "key.call_id", "turn", "tool", step.alias("step"), "n_calls", "n_results",
                         F.concat("errors", more).alias("errors"), "record")
