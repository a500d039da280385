"""Tool calls of conversations, linked to their results and put in order."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from workforce.llm.storage import written

KEYS = ["conv_id", "call_id"]
#: The key of an argument that stands for another call's result, as in
#: {"$result": "call-1"}.
REFERENCE = "$result"
#: What a JSON Schema type admits; true and false are no numbers.
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
         "integer": int, "number": (int, float)}
#: Arguments and schemas may be nested this deep.
MOST_LEVELS = 100
#: Half of a character that takes two UTF-16 units, without the other half.
HALF_CHARACTER = re.compile("[\ud800-\udfff]")
#: Schema keywords that are checked, with the kind of value each takes.
KEYWORDS = {"type": (str, list), "enum": list, "const": object, "minimum": (int, float), "maximum": (int, float),
            "required": list, "properties": dict, "additionalProperties": (bool, dict), "items": (bool, dict),
            "anyOf": list, "oneOf": list, "allOf": list, "$ref": str}
#: Keywords that only describe, or hold schemas that others refer to.
NOTES = {"$schema", "$id", "$comment", "$defs", "definitions", "title", "description", "default", "examples", "deprecated",
         "readOnly", "writeOnly", "format"}


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each tool call or result, in an order that can be replayed.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON text),
    ``results`` ``conv_id, turn, call_id, content`` and ``schemas`` ``name,
    schema`` (JSON Schema text); other columns are ignored, and rows without
    a conv_id or call_id left out. Of calls, results or schemas that share an
    identifier the first by turn, then by value, holds.

    Returns ``conv_id, call_id, level, turn, state`` ("linked", "unanswered",
    or "orphan" for a result without a call), ``errors`` (what is wrong with
    the arguments) and ``record``, the call and its result as canonical JSON.
    Within a conversation, order by level, turn and call_id puts every call
    after those whose results it refers to. The level is null for calls that
    wait for each other in a circle.

    Odd text never fails the job: arguments that are no JSON or nested over
    100 levels deep are null in ``record`` and named in ``errors``, and half a
    character (a lone surrogate) becomes U+FFFD. Errors that start with
    "schema:" are faults of the schema, which then isn't applied: a keyword
    with a wrong value, or one that this check doesn't know.

    Calls that refer to earlier turns only are in order as they stand. Just
    the conversations with another reference are sorted, a level at a time
    over all of them, so no conversation is ever gathered in one task.
    """
    firsts = (calls.dropna(subset=KEYS).groupBy(*KEYS)
              .agg(F.min(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "name", "arguments")).alias("call")))
    answers = (results.dropna(subset=KEYS).groupBy(*KEYS)
               .agg(F.min(F.struct("turn", "content")).alias("result")))
    known = schemas.dropna(subset=["name"]).groupBy("name").agg(F.min("schema").alias("schema"))
    linked = written(firsts.join(answers, KEYS, "full")
                     .select(*KEYS, "call.*", F.col("result.turn").alias("result_turn"), "result.content",
                             F.when(F.col("call").isNull(), "orphan").when(F.col("result").isNull(), "unanswered")
                             .otherwise("linked").alias("state"))
                     .join(known, "name", "left")
                     .mapInArrow(_check, "conv_id long, call_id string, turn long, state string, "
                                         "errors array<string>, needs array<string>, record string"))
    levels = _levels(linked.where("state <> 'orphan'").select(*KEYS, "turn", "needs"))
    return (linked.join(levels, KEYS, "left")
            .select(*KEYS, F.when(F.col("circular"), None).otherwise(F.coalesce("level", F.lit(0))).alias("level"),
                    "turn", "state", "errors", "record"))


def _levels(calls: DataFrame) -> DataFrame:
    """Levels of the calls in conversations where one needs the result of a
    call that isn't before it."""
    needed = F.struct("conv_id", F.col("call_id").alias("needs"), F.col("turn").alias("needed_turn"))
    edges = (calls.select("conv_id", "call_id", "turn", F.explode("needs").alias("needs"))
             .join(calls.select(needed.alias("x")).select("x.*"), ["conv_id", "needs"]))
    late = edges.where("needed_turn >= turn").select("conv_id").distinct()
    waiting = written(calls.select(*KEYS).join(late, "conv_id", "left_semi"))
    edges = written(edges.join(late, "conv_id", "left_semi").select("conv_id", "call_id", "needs"))
    found, level = waiting.select(*KEYS, F.lit(0).alias("level"), F.lit(False).alias("circular")).limit(0), 0
    while not waiting.isEmpty():
        ready = written(waiting.join(edges, KEYS, "left_anti"))
        if ready.isEmpty():
            return found.unionByName(waiting.select(*KEYS, F.lit(0).alias("level"), F.lit(True).alias("circular")))
        found = found.unionByName(ready.select(*KEYS, F.lit(level).alias("level"), F.lit(False).alias("circular")))
        waiting = written(waiting.join(ready, KEYS, "left_anti"))
        edges = written(edges.join(ready.withColumnRenamed("call_id", "needs"), ["conv_id", "needs"], "left_anti"))
        level += 1
    return found


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            arguments, errors = _parsed(row["arguments"])
            if row["state"] == "orphan":
                errors = []
            elif row["schema"] is None:
                errors = errors or ["unknown tool"]
            elif not errors:
                schema, faults = _schema(row["schema"])
                errors = [f"schema: {x}" for x in faults] or _violations(arguments, schema)
            record = {"call_id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}
            rows.append({"conv_id": row["conv_id"], "call_id": row["call_id"],
                         "turn": row["result_turn"] if row["state"] == "orphan" else row["turn"], "state": row["state"],
                         "errors": errors, "needs": sorted(set(references(arguments))), "record": canonical_json(record)})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("call_id", pa.string()), ("turn", pa.int64()), ("state", pa.string()),
            ("errors", pa.list_(pa.string())), ("needs", pa.list_(pa.string())), ("record", pa.string())]))


def _parsed(text: str | None) -> tuple[object, list[str]]:
    """The value of a JSON text; null and an error if it isn't one."""
    def refuse(name: str) -> None:
        raise ValueError(name)

    try:
        value = json.loads(text or "", parse_constant=refuse)
        if not _within_levels(value):
            return None, ["nested too deeply"]
        if "\\u" in text:  # only an escape can stand for half a character
            value = json.loads(HALF_CHARACTER.sub("\ufffd", json.dumps(value, ensure_ascii=False)))
        return value, []
    except RecursionError:
        return None, ["nested too deeply"]
    except ValueError:
        return None, ["not JSON"]


def _within_levels(value: object) -> bool:
    layer = [value]
    for _ in range(MOST_LEVELS + 1):
        layer = [y for x in layer if isinstance(x, (dict, list)) for y in (x.values() if isinstance(x, dict) else x)]
        if not layer:
            return True
    return False


@lru_cache(maxsize=256)
def _schema(text: str) -> tuple[object, list[str]]:
    """A schema and what is wrong with it."""
    schema, errors = _parsed(text)
    return schema, errors or list(schema_faults(schema))


def schema_faults(schema: object, path: str = "$") -> Iterator[str]:
    """Keywords of a schema, and of those within it, that can't be applied."""
    if isinstance(schema, bool):
        return
    if not isinstance(schema, dict):
        yield f"{path} is no schema"
        return
    for name, value in sorted(schema.items()):
        if name in NOTES:
            continue
        if name not in KEYWORDS:
            yield f"{path}.{name} is not supported"
        elif not isinstance(value, KEYWORDS[name]) or name in ("minimum", "maximum") and isinstance(value, bool):
            yield f"{path}.{name} has a wrong value"
        elif name == "required" and not all(isinstance(x, str) for x in value):
            yield f"{path}.{name} has a wrong value"
        elif name == "type" and not all(isinstance(x, str) and x in TYPES for x in ([value] if isinstance(value, str) else value)):
            yield f"{path}.{name} has a wrong value"
        elif name in ("additionalProperties", "items"):
            yield from schema_faults(value, f"{path}.{name}")
    for name in ("properties", "$defs", "definitions"):
        if isinstance(schema.get(name), dict):
            for key, part in sorted(schema[name].items()):
                yield from schema_faults(part, f"{path}.{name}.{key}")
    for name in ("anyOf", "oneOf", "allOf"):
        if isinstance(schema.get(name), list):
            for i, part in enumerate(schema[name]):
                yield from schema_faults(part, f"{path}.{name}[{i}]")


def canonical_json(value: object) -> str:
    """The one JSON text of a value: keys sorted, no blanks, whole numbers
    without a fraction."""
    return json.dumps(_whole(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _whole(value: object) -> object:
    if isinstance(value, dict):
        return {x: _whole(y) for x, y in value.items()}
    if isinstance(value, list):
        return [_whole(x) for x in value]
    if isinstance(value, float):
        return int(value) if value.is_integer() and abs(value) < 1e21 else value if math.isfinite(value) else None
    return value


def references(value: object) -> Iterator[str]:
    """Identifiers of the calls whose results the arguments refer to."""
    if isinstance(value, dict):
        if isinstance(value.get(REFERENCE), str):
            yield value[REFERENCE]
        value = list(value.values())
    if isinstance(value, list):
        for part in value:
            yield from references(part)


def _violations(arguments: object, schema: object) -> list[str]:
    try:
        return list(violations(arguments, schema, schema))
    except RecursionError:
        return ["schema: refers to itself"]
    except LookupError:
        return ["schema: refers to a part that it lacks"]


def violations(value: object, schema: object, whole: object, path: str = "$") -> Iterator[str]:
    """Where a value breaks a schema without faults. ``whole`` is the schema
    that references start from. A reference to a result fits any schema."""
    if schema is False:
        yield f"{path}: unexpected"
    if isinstance(schema, bool) or isinstance(value, dict) and REFERENCE in value:
        return
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_a(value, x) for x in kinds):
        yield f"{path}: not {' or '.join(kinds)}"
        return
    options = schema.get("enum", []) + ([schema["const"]] if "const" in schema else [])
    if ("enum" in schema or "const" in schema) and canonical_json(value) not in map(canonical_json, options):
        yield f"{path}: not an option"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            yield f"{path}: out of bounds"
    if isinstance(value, dict):
        properties, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        yield from (f"{path}.{x}: missing" for x in schema.get("required", []) if x not in value)
        for name, part in sorted(value.items()):
            yield from violations(part, properties.get(name, others), whole, f"{path}.{name}")
    if isinstance(value, list):
        for i, part in enumerate(value):
            yield from violations(part, schema.get("items", True), whole, f"{path}[{i}]")
    if "$ref" in schema:
        yield from violations(value, _referred(schema["$ref"], whole), whole, path)
    for part in schema.get("allOf", []):
        yield from violations(value, part, whole, path)
    for name, enough in (("anyOf", lambda x: x > 0), ("oneOf", lambda x: x == 1)):
        if name in schema and not enough(sum(not any(violations(value, x, whole, path)) for x in schema[name])):
            yield f"{path}: fits no option" if name == "anyOf" else f"{path}: doesn't fit exactly one option"


def _referred(reference: str, whole: object) -> object:
    """The part of a schema that a reference such as "#/$defs/name" names."""
    if not reference.startswith("#"):
        raise LookupError(reference)
    part = whole
    for step in reference[1:].split("/")[1:]:
        step = step.replace("~1", "/").replace("~0", "~")
        part = part[int(step) if step.isdecimal() else step] if isinstance(part, list) else dict(part)[step]
    if not isinstance(part, (dict, bool)):
        raise LookupError(reference)
    return part


def _is_a(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    if isinstance(value, float) and kind == "integer":
        return value.is_integer()
    return isinstance(value, TYPES[kind])
