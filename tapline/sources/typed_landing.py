"""Typed reads of landed files that passed validation.

Columns are bound by name (CSV header names, JSON keys), never by position,
so a reordered or widened file that passed validation reads correctly.
Undeclared columns are dropped.  A value that cannot be converted to its
declared type fails the job (``raise_error``) instead of turning into null; with
``mark_failures`` it gives null and its row is marked in column ``unloadable``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.contracts import Contract
from tapline.functions.csv_fields import field_by_name
from tapline.functions.json_lines import ENTRY_TYPE, entry_of, nested_column, with_nested_facts
from tapline.functions.text import is_blank, strip_ws
from tapline.functions.tokens import (FLOAT_PATTERN, INT_PATTERN, csv_token_valid,
                                      iso_date_text_valid, type_family)
from tapline.sources.landing import csv_data_lines, json_lines
from tapline.sources.tables import unnest


def struct_fields(declared: str) -> list[tuple[str, str]]:
    """Fields of a one-level ``struct<name:type,...>`` type name."""
    inner = declared.strip()[len("struct<"):-1]
    out = []
    for part in inner.split(","):
        name, _, typ = part.partition(":")
        out.append((name.strip(), typ.strip()))
    return out


UNLOADABLE = "unloadable"


def _fail(what: str) -> Column:
    return F.raise_error(F.lit(f"cannot load {what}"))


def json_value_as(kind: Column, text: Column, declared: str, what: str,
                  nested: Column | None = None, fail: Column | None = None) -> Column:
    """Convert one JSON value (kind, text) to its declared Spark type; a
    struct reads its fields from ``nested`` (see ``with_nested_facts``).  A
    value that can't be converted gives ``fail``, by default an error."""
    fail = _fail(what) if fail is None else fail
    fam = type_family(declared)
    s = strip_ws(text)
    if fam == "struct":
        fields = [json_value_as(entry_of(nested, n)["kind"], entry_of(nested, n)["text"], t,
                                f"{what}.{n}", fail=fail).alias(n)
                  for n, t in struct_fields(declared)]
        value = F.struct(*fields)
        return (F.when(kind.isNull() | (kind == "null"), F.lit(None).cast(declared))
                .when(kind == "object", value).otherwise(fail))
    if fam == "integer":
        value = (F.when(kind == "integer", text.try_cast(declared))
                 .when((kind == "string") & s.rlike(INT_PATTERN), s.try_cast(declared)))
    elif fam == "float":
        value = (F.when(kind.isin("integer", "number"), F.regexp_replace(text, '"', "").cast(declared))
                 .when((kind == "string") & s.rlike(FLOAT_PATTERN), s.cast(declared)))
    elif fam == "boolean":
        value = F.when(kind == "boolean", text.cast("boolean"))
    elif fam == "date":
        value = F.when((kind == "string") & iso_date_text_valid(s),
                       F.to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
    elif fam == "timestamp":
        value = F.when((kind == "string") & iso_date_text_valid(s), F.try_to_timestamp(s))
    else:
        value = F.when(kind == "string", text)
    return (F.when(kind.isNull() | (kind == "null"), F.lit(None).cast(declared))
            .otherwise(F.coalesce(value, fail)))


def csv_token_as(token: Column, declared: str, what: str, fail: Column | None = None) -> Column:
    """Convert one CSV token to its declared type (null stays null)."""
    fail = _fail(what) if fail is None else fail
    fam = type_family(declared)
    if fam in ("other", "struct"):
        return token
    valid = csv_token_valid(token, fam)
    if fam == "date":
        value = F.to_date(token, "yyyy-MM-dd")
    elif fam == "boolean":
        value = F.lower(token).isin("true", "t", "yes", "1")
    else:
        value = token.try_cast(declared)
    return F.when(token.isNull(), F.lit(None).cast(declared)).otherwise(F.coalesce(F.when(valid, value), fail))


def _json_lost(kind: Column, value: Column, declared: str, nested: Column | None) -> Column:
    """Whether a JSON value, or a field of it, became null though it wasn't."""
    lost = F.coalesce(kind != "null", F.lit(False)) & value.isNull()
    if nested is not None:
        for name, _ in struct_fields(declared):
            lost = lost | (F.coalesce(entry_of(nested, name)["kind"] != "null", F.lit(False)) & value[name].isNull())
    return lost


def _among(lines: DataFrame, files: DataFrame | None) -> DataFrame:
    return lines if files is None else lines.join(files.select("file").distinct(), "file", "left_semi")


def csv_typed(landing_csv: DataFrame, contract: Contract, files: DataFrame | None = None,
              mark_failures: bool = False) -> DataFrame:
    """file, line_no and the declared columns of every data line of the
    given files (a one-column ``file`` frame; all files when omitted)."""
    lines = _among(csv_data_lines(landing_csv), files)
    tokens = {n: field_by_name(F.col("header"), F.col("fields"), n) for n in contract.raw_names}
    cols = [csv_token_as(tokens[n], t, f"{contract.dataset}.{n}", F.lit(None).cast(t) if mark_failures else None).alias(n)
            for n, t in contract.raw_columns]
    if not mark_failures:
        return lines.select("file", "line_no", *cols)
    lost = reduce(lambda a, b: a | b, [tokens[n].isNotNull() & c.isNull() for (n, _), c in zip(contract.raw_columns, cols)])
    return lines.select("file", "line_no", *cols, lost.alias(UNLOADABLE))


def ndjson_typed(landing_json: DataFrame, contract: Contract,
                 files: DataFrame | None = None, mark_failures: bool = False) -> DataFrame:
    """dataset, file, line_no and the declared raw columns (nested struct
    kept) of every non-blank line of the given files."""
    lines = json_lines(_among(landing_json.where(F.col("dataset") == contract.dataset), files)).where(F.col("status") != "blank")
    if not mark_failures:
        place = F.concat(F.lit("not a JSON object: "), F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
        lines = lines.withColumn("entries", F.when(F.col("status") == "object", F.col("entries"))
                                 .otherwise(F.raise_error(place).cast(ENTRY_TYPE)))
    cols, lost = [], F.col("status") != "object"
    for n, t in contract.raw_columns:
        e = entry_of(F.col("entries"), n)
        nested = None
        if type_family(t) == "struct":
            lines = with_nested_facts(lines, n)
            nested = F.col(nested_column(n))
        value = json_value_as(e["kind"], e["text"], t, f"{contract.dataset}.{n}", nested, F.lit(None) if mark_failures else None)
        cols.append(value.alias(n))
        lost = lost | _json_lost(e["kind"], value, t, nested)
    return lines.select("dataset", "file", "line_no", *cols, *([lost.alias(UNLOADABLE)] if mark_failures else []))


def flat_typed(landed: DataFrame, contract: Contract, files: DataFrame | None = None, mark_failures: bool = False) -> DataFrame:
    """file, line_no and the contract's columns with every struct replaced, in
    place, by its fields.  Blank lines are no rows.  Of an event dataset, only the declared flat columns
    that exist are kept (all when none exists)."""
    if contract.format == "csv":
        lines = landed.where((F.col("line_no") == 1) | ~is_blank(F.col("line")))
        flat = csv_typed(lines, contract, files, mark_failures)
    else:
        flat = ndjson_typed(landed, contract, files, mark_failures).drop("dataset")
    for name in contract.struct_columns:
        flat = unnest(flat, name)
    own = ["file", "line_no", *([UNLOADABLE] if mark_failures else [])]
    found = [c for c in flat.columns if c not in own]
    keep = [c for c in contract.flat_names if c in found] if contract.is_events else []
    return flat.select(*own, *(keep or found))
