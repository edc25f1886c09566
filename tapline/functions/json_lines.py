"""Facts about one NDJSON line, from a single parse.

A line is trimmed and read as one JSON value that also admits bare NaN,
Infinity and -Infinity; trailing text, single quotes and other extensions make
it malformed.  The facts say whether the line is blank, malformed, a
non-object value or an object, and for an object list its top-level entries
``(key, kind, text, fields)`` with the last value of a repeated key winning.

``kind`` is null, string, boolean, integer (a JSON number written without
fraction or exponent), number, object or array.  ``text`` is the decoded
string for strings and the literal text for numbers, so ``1.0`` is told apart
from ``1``.  ``fields`` lists the entries of a nested object, one level deep.

Spark's own functions need several parses of a line for this, since one parse
gives either kinds or literal texts.  A small Arrow function with one parse is
several times faster.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_TYPE = "array<struct<key:string,kind:string,text:string>>"
ENTRY_TYPE = f"array<struct<key:string,kind:string,text:string,fields:{FIELD_TYPE}>>"
LINE_STATUSES = ("blank", "malformed", "not_object", "object")


class _Integer(str):
    """Literal text of a number without fraction or exponent."""


class _Number(str):
    """Literal text of any other number."""


_DECODER = json.JSONDecoder(parse_int=_Integer, parse_float=_Number, parse_constant=_Number)
_KINDS = {_Integer: "integer", _Number: "number", str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _status(line: str | None) -> tuple[str, dict]:
    text = (line or "").strip()
    if not text:
        return "blank", {}
    try:
        value = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return "malformed", {}
    return ("object", value) if isinstance(value, dict) else ("not_object", {})


def _strings(values: list[str | None]) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:  # half of a surrogate pair, written as an escape
        return pa.array([v if v is None else v.encode("utf-8", "replace").decode() for v in values], pa.string())


def _entries(objects: list[dict | None], nested: bool) -> pa.Array:
    """Entries of each object as a list column; None gives null."""
    offsets, keys, values = [0], [], []
    for value in objects:
        if value:
            keys.extend(value)
            values.extend(value.values())
        offsets.append(len(keys))
    kinds = [_KINDS[type(v)] for v in values]
    texts = [v if isinstance(v, str) else str(v).lower() if isinstance(v, bool) else None for v in values]
    columns = {"key": _strings(keys), "kind": pa.array(kinds, pa.string()), "text": _strings(texts)}
    if nested:
        columns["fields"] = _entries([v if isinstance(v, dict) else None for v in values], False)
    absent = pa.array([value is None for value in objects], pa.bool_())
    entries = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries, mask=absent)


def _facts(lines: pa.Array) -> pa.Array:
    read = [_status(line) for line in lines.to_pylist()]
    entries = _entries([value if status == "object" else None for status, value in read], True)
    return pa.StructArray.from_arrays([pa.array([status for status, _ in read], pa.string()), entries], ["status", "entries"])


def with_json_facts(df: DataFrame, line: str, status: str = "status", entries: str = "entries") -> DataFrame:
    """Add ``status`` and ``entries`` columns describing the JSON text in
    column ``line`` (see the module docstring); a null line is blank."""
    # Marked as non-deterministic so that a filter on the status doesn't parse again.
    facts = F.arrow_udf(_facts, f"status string, entries {ENTRY_TYPE}").asNondeterministic()
    parsed = df.withColumn(f"__{entries}", facts(F.col(line)))
    return parsed.withColumns({status: F.col(f"__{entries}.status"), entries: F.col(f"__{entries}.entries")}).drop(f"__{entries}")


def entry_of(entries: Column, key: str) -> Column:
    """The entry struct for ``key`` (null when the key is absent)."""
    return F.get(F.filter(entries, lambda e: e["key"] == F.lit(key)), 0)


def nested_column(key: str) -> str:
    """Name of the column holding the entries of the object under ``key``."""
    return f"{key}__entries"


def with_nested_facts(df: DataFrame, key: str, entries: str = "entries") -> DataFrame:
    """Add ``nested_column(key)``: the entries of the JSON object stored under
    top-level ``key`` (null when absent, null or not an object)."""
    return df.withColumn(nested_column(key), entry_of(F.col(entries), key)["fields"])
