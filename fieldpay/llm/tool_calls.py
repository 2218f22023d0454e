"""Formats chats with tool calls for training.

Calls and results are linked by conversation and call id, arguments are checked against the tools' schemas, and calls are
put in an order in which each comes after the calls whose results its arguments refer to. Every message and every call is
one row with canonical JSON (sorted keys, no white space, UTF-8), so a conversation of any length is never in one task.

Input: ``messages`` (conv_id, turn, role, text, tool_call_id, tool_calls), where ``tool_calls`` is an array of (id, name,
arguments) and ``arguments`` is JSON text, and a result is a message with a ``tool_call_id``. An argument
``{"$result": "<call id>"}`` refers to another call of the conversation.

Defined cases: arguments that aren't JSON, hold numbers or characters that JSON text can't, or are nested too deeply keep
their text and get a fault; a reference to a call that doesn't exist has the status ``missing reference``; of calls or results that share an id, the first by turn counts and the others have the status
``repeated``; calls in a reference cycle have the status ``cyclic`` and no step; a result without a call is
``unlinked``; null texts become null; messages without a turn come first; very long texts are handled whole; columns other than
those above are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpay.session import cut_lineage

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
MESSAGES = ("conv_id long, turn long, role string, text string, tool_call_id string, "
            "tool_calls array<struct<id:string,name:string,arguments:string>>")


def canonical(value: Any) -> str:
    """Canonical JSON of a value."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _no_constant(name: str) -> Any:
    raise ValueError(f"{name} is not JSON")


def references(value: Any) -> set[str]:
    """Ids of the calls whose results a value refers to."""
    if isinstance(value, dict):
        if set(value) == {"$result"} and isinstance(value["$result"], str):
            return {value["$result"]}
        value = list(value.values())
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def fault(value: Any, schema: dict[str, Any], at: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema (type, enum, required, properties, additionalProperties, items), or null."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None  # known only when the other call has run
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        missing = sorted(set(schema.get("required", [])) - set(value))
        if missing:
            return f"{at}: {missing[0]} is missing"
        if schema.get("additionalProperties") is False and set(value) - set(known):
            return f"{at}: {min(set(value) - set(known))} is unknown"
        return next((f for k in sorted(set(value) & set(known)) if (f := fault(value[k], known[k], f"{at}.{k}"))), None)
    if isinstance(value, list) and "items" in schema:
        return next((f for i, v in enumerate(value) if (f := fault(v, schema["items"], f"{at}[{i}]"))), None)
    return None


def _checked(schemas: dict[str, dict[str, Any]]):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, wrong, needs = [], [], []
            for name, text in zip(batch["name"].to_pylist(), batch["arguments"].to_pylist(), strict=True):
                try:
                    value = json.loads(text or "{}", parse_constant=_no_constant)
                    row = canonical(value), fault(value, schemas[name]) if name in schemas else "unknown tool", sorted(references(value))
                    row[0].encode()  # escapes may stand for what isn't a character
                except UnicodeEncodeError:
                    row = canonical(text), "arguments: not Unicode", []
                except ValueError:
                    row = canonical(text), "arguments: not JSON", []
                except RecursionError:
                    row = canonical(text), "arguments: nested too deeply", []
                for column, cell in zip((clean, wrong, needs), row, strict=True):
                    column.append(cell)
            kept = batch.drop_columns("arguments")
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(clean, pa.string()), pa.array(wrong, pa.string()), pa.array(needs, pa.list_(pa.string()))],
                                             [*kept.schema.names, "clean", "fault", "needs"])
    return check


def _steps(calls: DataFrame) -> DataFrame:
    """(conv_id, id, step, missing): step 0 for calls that refer to no other, else one more than the largest step referred to; none for cycles.

    ``missing`` marks calls with a reference to a call that doesn't exist; such references don't count for the order.
    """
    ids = calls.select("conv_id", "id")
    needs = calls.select("conv_id", "id", F.explode("needs").alias("need")).join(
        ids.select("conv_id", F.col("id").alias("need"), F.lit(True).alias("exists")), ["conv_id", "need"], "left").distinct()
    needs = cut_lineage(needs)
    waiting = needs.filter("exists").select("conv_id", "id", "need")
    ready, step = ids.join(waiting, ["conv_id", "id"], "left_anti").withColumn("step", F.lit(0)), 0
    done = ready
    while not waiting.isEmpty():
        step += 1
        # References to calls of earlier steps are gone, so only those of the last one count.
        left = cut_lineage(waiting.join(ready.select("conv_id", F.col("id").alias("need")), ["conv_id", "need"], "left_anti"))
        ready = cut_lineage(waiting.select("conv_id", "id").distinct().join(left, ["conv_id", "id"], "left_anti").withColumn("step", F.lit(step)))
        if ready.isEmpty():
            break
        done, waiting = done.unionByName(ready), left
    missing = needs.filter("exists is null").select("conv_id", "id", F.lit(True).alias("missing")).distinct()
    return ids.join(done, ["conv_id", "id"], "left").join(missing, ["conv_id", "id"], "left")


def format_tool_chats(messages: DataFrame, schemas: dict[str, dict[str, Any]]) -> DataFrame:
    """Rows (conv_id, turn, step, place, kind, call_id, status, json) for every message without a link and every linked call.

    In the order of turn, step and place they make up the conversation. ``schemas`` holds the JSON schema of each tool's arguments.
    """
    asked = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")).select("conv_id", "turn", "place", "call.*")
    asked = cut_lineage(asked.mapInArrow(_checked(schemas), "conv_id long, turn long, place int, id string, name string, "
                                         "clean string, fault string, needs array<string>").withColumn("row", F.monotonically_increasing_id()))
    results = cut_lineage(messages.filter("tool_call_id is not null").select("conv_id", "turn", F.col("tool_call_id").alias("id"), "text")
                          .withColumn("row", F.monotonically_increasing_id()))

    def joined(rows: DataFrame, other: DataFrame) -> DataFrame:
        # The same condition for all joins, so that texts are shuffled once.
        named = other.withColumnsRenamed({"conv_id": "_conv", "id": "_id"})
        return rows.join(named, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("id").eqNullSafe(F.col("_id")), "left").drop("_conv", "_id")

    def firsts(rows: DataFrame, name: str, *order: str) -> DataFrame:
        """The row that counts of those that share an id."""
        return rows.groupBy("conv_id", "id").agg(F.min(F.struct(*order, "row")).alias(name)).select("conv_id", "id", F.col(name)["row"].alias(name))

    first, answer = cut_lineage(firsts(asked, "first", "turn", "place")), firsts(results, "answer", "turn")
    known = joined(joined(results, answer), first)
    is_answer = (F.col("row") == F.col("answer")) & F.col("first").isNotNull()
    counting = asked.select("row", "conv_id", "id", "needs").filter("id is not null and conv_id is not null").join(first.select(F.col("first").alias("row")), "row", "left_semi")
    linked = joined(joined(joined(asked, first), known.filter(is_answer).select("conv_id", "id", F.col("text").alias("said"), F.lit(True).alias("answered"))), _steps(counting))
    is_first = F.col("row") == F.col("first")
    linked = linked.withColumns({c: F.when(is_first, F.col(c)) for c in ("said", "answered", "step", "missing")})
    no_step = F.col("step").isNull() & F.col("id").isNotNull() & F.col("conv_id").isNotNull()
    status = (F.when(~is_first, "repeated").when(F.col("fault").isNotNull(), F.col("fault")).when(F.col("missing"), "missing reference").when(no_step, "cyclic")
              .when(F.col("answered").isNull(), "no result").otherwise("ok"))

    def text(c: Column) -> Column:  # canonical JSON of a string
        return F.when(c.isNull(), "null").otherwise(F.regexp_extract(F.to_json(F.struct(c.alias("x"))), r"(?s)^\{\"x\":(.*)\}$", 1))

    def row(kind: str, turn: Column, step: Column, place: Column, call: Column, state: Column, parts: list[Column]) -> list[Column]:
        return [turn.alias("turn"), step.cast("int").alias("step"), place.cast("int").alias("place"), F.lit(kind).alias("kind"), call.alias("call_id"), state.alias("status"),
                F.concat(*parts).alias("json")]

    none, zero = F.lit(None).cast("string"), F.lit(0)
    call_rows = linked.select("conv_id", *row("call", F.col("turn"), F.col("step"), F.col("place"), F.col("id"), status, [
        F.lit('{"arguments":'), F.col("clean"), F.lit(',"id":'), text(F.col("id")), F.lit(',"name":'), text(F.col("name")),
        F.lit(',"result":'), text(F.col("said")), F.lit("}")]))
    spoken = messages.filter("tool_call_id is null").select("conv_id", *row("message", F.col("turn"), F.lit(-1), zero, none, F.lit("ok"), [
        F.lit('{"content":'), text(F.col("text")), F.lit(',"role":'), text(F.col("role")), F.lit("}")]))
    others = known.filter(~is_answer).select("conv_id", *row("result", F.col("turn"), F.lit(-1), zero, F.col("id"),
        F.when(F.col("first").isNotNull(), "repeated").otherwise("unlinked"), [F.lit('{"content":'), text(F.col("text")), F.lit(',"role":"tool","tool_call_id":'), text(F.col("id")), F.lit("}")]))
    return call_rows.unionByName(spoken).unionByName(others)
