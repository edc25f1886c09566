"""Views of the landed lines: tokens, schema drift over time, lateness,
candidate-type profiles, quarantine decisions and contract checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.contracts import Contract
from tapline.functions.csv_fields import field_by_name
from tapline.functions.json_lines import entry_of, nested_column, with_nested_facts
from tapline.functions.text import strip_ws
from tapline.functions.tokens import (DATE_PATTERN, csv_token_valid, integer_fits,
                                      iso_date_text_valid, json_value_valid, type_family)
from tapline.operators.quality import str_array
from tapline.sources.landing import csv_data_lines, csv_headers, json_lines

CSV_CANDIDATE_TYPES = ["bigint", "double", "boolean", "date", "timestamp"]
JSON_CANDIDATE_TYPES = ["bigint", "double", "boolean", "date"]


def csv_tokens(landing_csv: DataFrame) -> DataFrame:
    """file, line_no, column_name, token: one row per data line and header
    column; short lines give null tokens, extra fields are dropped."""
    lines = csv_data_lines(landing_csv)
    return (lines.select("file", "line_no", "fields", F.posexplode("header").alias("pos", "column_name"))
            .select("file", "line_no", "column_name",
                    F.get(F.col("fields"), F.col("pos")).alias("token")))


def _stack(df: DataFrame, keys: list[str], types: list[str], metrics: list[str]) -> DataFrame:
    """Turn per-type metric columns ``<metric>_<k>`` into rows."""
    parts = ", ".join(f"'{t}', " + ", ".join(f"{m}_{k}" for m in metrics)
                      for k, t in enumerate(types))
    return df.selectExpr(*keys, f"stack({len(types)}, {parts}) as (candidate_type, {', '.join(metrics)})")


def csv_token_type_matrix(landing_csv: DataFrame) -> DataFrame:
    """Per file, header column and candidate type: non-null and invalid tokens."""
    fams = [type_family(t) for t in CSV_CANDIDATE_TYPES]
    # Header columns of every file (header-only files included) with their position.
    cols = csv_headers(landing_csv).select("file", F.posexplode("header").alias("pos", "column_name"))
    lines = csv_data_lines(landing_csv).select("file", "fields", F.posexplode("header").alias("pos", "n"))
    tok = F.get(F.col("fields"), F.col("pos"))
    counts = lines.groupBy("file", "pos").agg(
        F.count_if(tok.isNotNull()).alias("nonnull"),
        *[F.count_if(~csv_token_valid(tok, fam)).alias(f"invalid_{k}") for k, fam in enumerate(fams)])
    joined = cols.join(counts, ["file", "pos"], "left").select(
        "file", "column_name", *[F.coalesce(F.col("nonnull"), F.lit(0)).alias(f"nonnull_{k}")
                                 for k in range(len(fams))],
        *[F.coalesce(F.col(f"invalid_{k}"), F.lit(0)).alias(f"invalid_{k}") for k in range(len(fams))])
    return _stack(joined, ["file", "column_name"], CSV_CANDIDATE_TYPES, ["nonnull", "invalid"])


def ndjson_token_type_matrix(landing_json: DataFrame) -> DataFrame:
    """Per file, top-level key and candidate type: present and invalid values."""
    fams = [type_family(t) for t in JSON_CANDIDATE_TYPES]
    entries = (json_lines(landing_json).where(F.col("status") == "object")
               .select("file", F.explode("entries").alias("e")))
    kind, text = F.col("e.kind"), F.col("e.text")
    counts = entries.groupBy("file", F.col("e.key").alias("column_name")).agg(
        *[F.count_if(kind != "null").alias(f"present_{k}") for k in range(len(fams))],
        *[F.count_if(~json_value_valid(kind, text, fam)).alias(f"invalid_{k}")
          for k, fam in enumerate(fams)])
    return _stack(counts, ["file", "column_name"], JSON_CANDIDATE_TYPES, ["present", "invalid"])


def column_history(landing_csv: DataFrame, landing_json: DataFrame,
                   csv_dataset: str = "pays") -> DataFrame:
    """Per dataset and source column: first and last landing day and files."""
    csv_cols = (csv_headers(landing_csv)
                .select(F.lit(csv_dataset).alias("dataset"), "file", "landing_day",
                        F.explode(F.array_distinct(F.filter("header", lambda x: x.isNotNull())))
                        .alias("column_name")))
    json_cols = (json_lines(landing_json)
                 .select("dataset", "file", "landing_day",
                         F.explode(F.transform("entries", lambda e: e["key"])).alias("column_name"))
                 .distinct())
    return (csv_cols.unionByName(json_cols)
            .groupBy("dataset", "column_name")
            .agg(F.min("landing_day").alias("first_day"), F.max("landing_day").alias("last_day"),
                 F.count_distinct("file").alias("files")))


def late_arrivals(landing_csv: DataFrame, landing_json: DataFrame, csv_dataset: str = "pays",
                  csv_date_column: str = "pay_date", json_date_key: str = "day") -> DataFrame:
    """Per dataset, landing day and lateness in days: landed lines."""
    j = json_lines(landing_json).where(F.col("status") == "object")
    e = entry_of(F.col("entries"), json_date_key)
    s = strip_ws(e["text"])
    j_day = F.when((e["kind"] == "string") & iso_date_text_valid(s),
                   F.to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
    j = j.select("dataset", "landing_day", j_day.alias("event_day"))
    c = csv_data_lines(landing_csv)
    tok = field_by_name(F.col("header"), F.col("fields"), csv_date_column)
    c_day = F.when(tok.rlike(DATE_PATTERN), F.try_to_date(tok, "yyyy-MM-dd"))
    from tapline.sources.landing import landing_day
    c = c.select(F.lit(csv_dataset).alias("dataset"), landing_day(F.col("file")).alias("landing_day"),
                 c_day.alias("event_day"))
    return (j.unionByName(c).where(F.col("event_day").isNotNull() & F.col("landing_day").isNotNull())
            .groupBy("dataset", "landing_day",
                     F.datediff("landing_day", "event_day").cast("int").alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------- quarantine

def event_contract(contracts: dict[str, Contract]) -> Contract:
    return next(c for c in contracts.values() if c.is_events)


def with_struct_facts(lines: DataFrame, contract: Contract) -> DataFrame:
    """Add the nested entries of every struct column of the contract."""
    for n, t in contract.raw_columns:
        if type_family(t) == "struct":
            lines = with_nested_facts(lines, n)
    return lines


def _too_large(text: Column, declared: str) -> Column:
    """An integer that its column cannot hold; loading it would lose the value."""
    return ~integer_fits(strip_ws(text), declared) if type_family(declared) == "integer" else F.lit(False)


def ndjson_reasons(lines: DataFrame, contracts: dict[str, Contract]) -> Column:
    """The first reason that bars an NDJSON line from loading, or null.
    Integers beyond their declared type's range count as bad values.
    ``lines`` must carry the nested entries (``with_struct_facts``)."""
    status = F.col("status")
    out = F.when(status == "malformed", F.lit("not_json")).when(status == "not_object",
                                                                 F.lit("not_object"))
    events = {n: c for n, c in contracts.items() if c.is_events}
    contract = next(iter(events.values()))
    ordered = contract.checked_columns + [(n, t) for n, t in contract.raw_columns
                                          if type_family(t) == "struct"]
    for name, declared in ordered:
        e = entry_of(F.col("entries"), name)
        fam = type_family(declared)
        if fam == "struct":
            from tapline.sources.typed_landing import struct_fields
            nested = F.col(nested_column(name))
            bad = (e["kind"] != "null") & (e["kind"] != "object")
            for fname, ftype in struct_fields(declared):
                fe = entry_of(nested, fname)
                ffam = type_family(ftype)
                if ffam == "other":
                    fbad = fe["kind"].isNotNull() & (fe["kind"] != "null") & (fe["kind"] != "string")
                else:
                    fbad = ~json_value_valid(fe["kind"], fe["text"], ffam) | _too_large(fe["text"], ftype)
                bad = bad | ((e["kind"] == "object") & F.coalesce(fbad, F.lit(False)))
        else:
            bad = ~json_value_valid(e["kind"], e["text"], fam) | _too_large(e["text"], declared)
        out = out.when(F.coalesce(bad, F.lit(False)), F.lit(f"bad_{name}"))
    return out


def ndjson_quarantine(landing_json: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """line_id, dataset, file, line_no, status (loaded | quarantined), reason."""
    lines = with_struct_facts(json_lines(landing_json).where(F.col("status") != "blank"),
                              event_contract(contracts))
    reason = ndjson_reasons(lines, contracts)
    return lines.select("line_id", "dataset", "file", "line_no",
                        F.when(reason.isNull(), "loaded").otherwise("quarantined").alias("status"),
                        reason.alias("reason"), "line", "entries",
                        nested_column("event_data"))


def csv_reasons(contract: Contract) -> Column:
    header = F.col("header")
    missing = reduce(lambda a, b: a | b,
                     [~F.coalesce(F.array_contains(header, n), F.lit(False))
                      for n in contract.raw_names])
    out = F.when(missing, F.lit("missing_column"))
    for name, declared in contract.raw_columns:
        fam = type_family(declared)
        if fam in ("other", "struct"):
            continue
        tok = field_by_name(header, F.col("fields"), name)
        out = out.when(~csv_token_valid(tok, fam) | _too_large(tok, declared), F.lit(f"bad_{name}"))
    return out


def csv_quarantine(landing_csv: DataFrame, contract: Contract) -> DataFrame:
    """line_id, file, line_no, status (loaded | quarantined), reason."""
    lines = csv_data_lines(landing_csv)
    reason = csv_reasons(contract)
    return lines.select("line_id", "file", "line_no",
                        F.when(reason.isNull(), "loaded").otherwise("quarantined").alias("status"),
                        reason.alias("reason"), "line", "header", "fields")


# ----------------------------------------------------------- contract checks

_SIMPLE_TYPES = ["tinyint", "smallint", "int", "bigint", "float", "double", "boolean", "string",
                 "date", "timestamp"]
_SIMPLE = "(?:" + "|".join(_SIMPLE_TYPES) + ")"
_KNOWN_TYPE = (r"(?i)\A\s*(?:" + _SIMPLE + r"|struct<\s*[A-Za-z_][A-Za-z0-9_]*\s*:\s*" + _SIMPLE
               + r"\s*(?:,\s*[A-Za-z_][A-Za-z0-9_]*\s*:\s*" + _SIMPLE + r"\s*)*>)\s*\z")


def contract_check(catalog: DataFrame) -> DataFrame:
    """Per dataset: format, types, ordinals, flat rows and flags are sound."""
    cat = catalog.dropDuplicates()
    per_stage = (cat.groupBy("dataset", "stage")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("ordinal").alias("n_ord"),
                      F.min("ordinal").alias("lo"), F.max("ordinal").alias("hi"),
                      F.count_distinct("column_name").alias("n_names"))
                 .select("dataset", ((F.col("n") == F.col("n_ord")) & (F.col("lo") == 1)
                                     & (F.col("hi") == F.col("n"))
                                     & (F.col("n_names") == F.col("n"))).alias("stage_ok"))
                 .groupBy("dataset").agg(F.bool_and("stage_ok").alias("ordinals_ok")))
    per_ds = cat.groupBy("dataset").agg(
        F.bool_and(F.col("format").isin("csv", "ndjson")).alias("format_known"),
        F.bool_and(F.coalesce(F.col("declared_type").rlike(_KNOWN_TYPE), F.lit(False)))
        .alias("types_known"),
        F.count_if(F.col("stage") == "flat").alias("flat_rows"),
        F.count_if(F.col("stage") == "raw").alias("raw_rows"),
        F.first("format").alias("fmt"),
        (F.count_distinct("run_order") == 1).alias("same_order"),
        (F.count_distinct("format") == 1).alias("same_format"),
        (F.count_distinct("allow_new_columns") == 1).alias("same_allow"))
    out = per_ds.join(per_stage, "dataset").select(
        "dataset", "format_known", "types_known",
        (F.col("ordinals_ok") & (F.col("raw_rows") > 0)).alias("ordinals_ok"),
        F.when(F.col("fmt") == "ndjson", F.col("flat_rows") > 0)
        .otherwise(F.col("flat_rows") == 0).alias("flat_ok"),
        (F.col("same_order") & F.col("same_format") & F.col("same_allow")).alias("flags_ok"))
    return out.withColumn("ok", F.col("format_known") & F.col("types_known") & F.col("ordinals_ok")
                          & F.col("flat_ok") & F.col("flags_ok"))


# ----------------------------------------------------------- flat checks

def flat_check(dataset: str, expected: list[str], present: list[str]) -> dict:
    """Column-set comparison of a loaded table with its declared flat columns."""
    missing = [c for c in expected if c not in present]
    new = [c for c in present if c not in expected]
    ok = not missing and not new
    failure = None if ok else ("both" if missing and new else "missing" if missing else "new")
    return {"dataset": dataset, "expected_columns": list(expected),
            "present_columns": list(present), "missing_columns": missing,
            "new_columns": new, "ok": ok, "failure": failure}
