"""Format chats with tool calls as canonical JSON messages.

Results are joined to their calls by identifier, so they may arrive anywhere
in a conversation. Each message gets a place that puts a result after the
message that called for it; arguments are checked against the tools' schemas.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.common import stored

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys, no spare white space and plain characters."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def problems(value: object, schema: dict, path: str = "$") -> list[str]:
    """Where a value departs from a JSON schema (type, enum, required, properties, items, additionalProperties)."""
    kinds = schema.get("type", [])
    kinds = kinds if isinstance(kinds, list) else [kinds]
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    found = [f"{path}: not among the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k in known:
                found += problems(v, known[k], f"{path}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{path}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [p for i, v in enumerate(value) for p in problems(v, schema["items"], f"{path}[{i}]")]
    return found


def _message(role: str | None, text: str | None, calls: list | None, call_id: str | None, fault: str | None,
             schemas: dict[str, dict]) -> tuple[str, list[str]]:
    """Canonical JSON of a message and what is wrong with it."""
    message: dict = {"role": role or "", "content": text or ""}
    wrong = []
    for call in calls or []:
        name = call["name"] or ""
        try:
            arguments = json.loads(call["arguments"] or "{}")
        except ValueError:
            arguments = call["arguments"]
            wrong.append(f"{call['id']}: arguments are not JSON")
        else:
            if name in schemas:
                wrong += [f"{call['id']}: {p}" for p in problems(arguments, schemas[name])]
            else:
                wrong.append(f"{call['id']}: unknown tool {name}")
        message.setdefault("tool_calls", []).append({"id": call["id"], "name": name, "arguments": arguments})
    if role == "tool":
        message["tool_call_id"] = call_id
        if fault:
            wrong.append(f"{call_id}: {fault}")
    return canonical(message), wrong


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One canonical JSON message per row, with its place in the conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (array of ``id``, ``name``, ``arguments`` as JSON text) and
    ``tool_call_id`` (of results). Returns ``conv_id``, ``place``, ``turn``,
    ``message`` and ``problems``. Sorting a conversation by ``place`` gives a
    topological order: a result follows the message with its call, in the order
    of that message's calls, also where that message is itself a result;
    everything else keeps its turn. A result without a call, or whose calls
    lead back to itself, stays at its own turn and is named in ``problems``, as
    are arguments that break their tool's schema. If several messages make a
    call with the same identifier, the first counts.

    Only results are joined, by conversation and call, so a conversation may
    hold any share of the rows; nulls, repeated rows and other columns do no harm.
    """
    messages = messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text",
                               F.col("tool_calls").alias("calls"), "tool_call_id")
    answers = F.coalesce((F.col("role") == "tool") & F.col("tool_call_id").isNotNull(), F.lit(False))
    calls = (messages.select("conv_id", "turn", F.when(answers, F.col("tool_call_id")).alias("within"), F.posexplode("calls").alias("step", "call"))
             .filter("call.id is not null").groupBy("conv_id", F.col("call.id").alias("id"))
             .agg(F.min(F.struct("turn", "step", "within")).alias("made")))
    places = _call_places(calls.select("conv_id", "id", "made.within", F.array(
        F.col("made.turn"), (F.col("made.step") + 1).cast("bigint")).alias("place")))
    places = places.select(F.col("conv_id").alias("call_conv"), "id", F.col("place").alias("call_place"), F.lit(True).alias("called"))
    own = F.array("turn")
    results = messages.filter(answers).join(places, F.col("conv_id").eqNullSafe(F.col("call_conv")) & (F.col("tool_call_id") == F.col("id")), "left")
    fault = F.when(F.col("called").isNull(), "no such call").when(F.col("call_place").isNull(), "its calls lead back to itself")
    rows = results.select("conv_id", F.coalesce(F.concat("call_place", own), own).alias("place"), "turn", "role", "text", "calls",
                          "tool_call_id", fault.alias("fault"))
    rows = rows.unionByName(messages.filter(~answers).select(
        "*", own.alias("place"), F.when(F.col("role") == "tool", "no such call").alias("fault")))
    kept = ["conv_id", "place", "turn"]
    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_message(*row, schemas) for row in zip(*(c.to_pylist() for c in batch.columns[3:]))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([m for m, _ in made], pa.string()),
                 pa.array([p for _, p in made], pa.list_(pa.string()))], names=[*kept, "message", "problems"])

    return rows.mapInArrow(run, f"{schema}, message string, problems array<string>")


def _call_places(calls: DataFrame) -> DataFrame:
    """The whole place of each call, which starts with that of the call that its message answers (``within``).

    ``place`` holds the last part at first. Every round joins calls to the ones
    they lie within and doubles the known part; calls in a circle, which no
    round can finish, get null.
    """
    inner = calls.join(calls.select(F.col("conv_id").alias("outer_conv"), F.col("id").alias("outer_id")),
                       F.col("conv_id").eqNullSafe(F.col("outer_conv")) & (F.col("within") == F.col("outer_id")), "left_semi")
    inner = stored(inner)
    left = inner.count()
    if not left:
        return calls
    outermost = calls.join(inner.select(F.col("conv_id").alias("inner_conv"), F.col("id").alias("inner_id")),
                           F.col("conv_id").eqNullSafe(F.col("inner_conv")) & (F.col("id") == F.col("inner_id")), "left_anti")
    known = stored(outermost.withColumn("within", F.lit(None).cast("string")).unionByName(inner))
    while left:
        outer = known.select(F.col("conv_id").alias("outer_conv"), F.col("id").alias("outer_id"), F.col("within").alias("further"),
                             F.col("place").alias("start"))
        joined = known.join(outer, F.col("conv_id").eqNullSafe(F.col("outer_conv")) & (F.col("within") == F.col("outer_id")), "left")
        known = stored(joined.select("conv_id", "id", F.col("further").alias("within"), F.when(
            F.col("start").isNull(), F.col("place")).otherwise(F.concat("start", "place")).alias("place")))
        before, left = left, known.filter("within is not null").count()
        if left == before:
            break
    return known.withColumn("place", F.when(F.col("within").isNull(), F.col("place")))
