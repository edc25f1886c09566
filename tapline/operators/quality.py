"""Raw-file validation: per-file reports, value audits and verdicts.

A raw report of one landed file says how many rows it has, which columns it
holds (CSV header names, or top-level keys of NDJSON object lines), which
declared columns are missing, which are new, and which declared columns hold
at least one invalid value.  ``ok`` means no missing column, no wrong type,
and new columns only when the contract allows them.

Every audit is a single aggregation over the landed lines grouped by file;
per-column checks are column predicates evaluated in the same pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.contracts import Contract
from tapline.functions.csv_fields import field_by_name
from tapline.functions.json_lines import entry_of
from tapline.functions.tokens import csv_token_valid, json_value_valid, type_family
from tapline.sources.landing import csv_data_lines, csv_headers, json_lines

REPORT_COLUMNS = ["dataset", "file", "landing_day", "rows", "source_columns",
                  "missing_columns", "new_columns", "wrong_types", "ok"]


def str_array(values) -> Column:
    """A literal array<string> (empty arrays keep their type)."""
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _names_where(pairs: list[tuple[str, Column]]) -> Column:
    """Sorted names whose condition holds."""
    if not pairs:
        return str_array([])
    return F.array_sort(F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]),
                                 lambda x: x.isNotNull()))


def verdict(missing: Column, new: Column, wrong: Column, allow_new: Column) -> Column:
    return (F.size(missing) == 0) & (F.size(wrong) == 0) & (allow_new | (F.size(new) == 0))


def _by_dataset(contracts: dict[str, Contract], fn, default: Column) -> Column:
    """CASE dataset WHEN name THEN fn(contract) ... ELSE default END."""
    out = None
    for name, c in contracts.items():
        cond = F.col("dataset") == F.lit(name)
        out = F.when(cond, fn(c)) if out is None else out.when(cond, fn(c))
    return default if out is None else out.otherwise(default)


# ---------------------------------------------------------------- CSV files

def csv_line_checks(lines: DataFrame, contract: Contract) -> list[tuple[str, Column]]:
    """(column, invalid-token predicate) for each declared column of a CSV
    contract; string columns never hold invalid tokens."""
    out = []
    for name, declared in contract.raw_columns:
        token = field_by_name(F.col("header"), F.col("fields"), name)
        out.append((name, ~csv_token_valid(token, type_family(declared))))
    return out


def csv_file_counts(landing_csv: DataFrame, contract: Contract) -> DataFrame:
    """file, landing_day, header, rows, bad (array<struct<name, invalid>>):
    one row per file, header-only files included."""
    lines = csv_data_lines(landing_csv)
    checks = csv_line_checks(lines, contract)
    counts = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(cond).alias(f"i{k}") for k, (_, cond) in enumerate(checks)])
    bad = F.array(*[F.struct(F.lit(name).alias("name"),
                             F.coalesce(F.col(f"i{k}"), F.lit(0)).alias("invalid"))
                    for k, (name, _) in enumerate(checks)])
    return (csv_headers(landing_csv).join(counts, "file", "left")
            .select("file", "landing_day", "header",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    bad.alias("bad")))


def raw_report_csv(landing_csv: DataFrame, contract: Contract) -> DataFrame:
    """One raw report row per landed CSV file of ``contract``."""
    files = csv_file_counts(landing_csv, contract)
    header = F.filter(F.col("header"), lambda x: x.isNotNull())
    declared = str_array(contract.raw_names)
    missing = F.array_sort(F.array_except(declared, header))
    new = F.array_sort(F.array_except(header, declared))
    wrong = F.array_sort(F.transform(
        F.filter("bad", lambda b: (b["invalid"] > 0) & F.array_contains(header, b["name"])),
        lambda b: b["name"]))
    return files.select(
        F.lit(contract.dataset).alias("dataset"), "file", "landing_day", "rows",
        F.array_sort(F.array_distinct(header)).alias("source_columns"),
        missing.alias("missing_columns"), new.alias("new_columns"), wrong.alias("wrong_types"),
        verdict(missing, new, wrong, F.lit(contract.allow_new_columns)).alias("ok"))


def csv_type_audit(landing_csv: DataFrame, contract: Contract) -> DataFrame:
    """file, column_name, invalid: declared columns present in each header,
    zero counts kept."""
    files = csv_file_counts(landing_csv, contract)
    header = F.filter(F.col("header"), lambda x: x.isNotNull())
    present = F.filter("bad", lambda b: F.array_contains(header, b["name"]))
    return (files.select("file", F.explode(present).alias("b"))
            .select("file", F.col("b.name").alias("column_name"),
                    F.col("b.invalid").cast("bigint").alias("invalid")))


# ------------------------------------------------------------- NDJSON files

def ndjson_checks(contracts: dict[str, Contract]) -> list[tuple[str, Column]]:
    """(column, invalid-value predicate) over ``entries`` for every checked
    (non-struct) column declared by any event contract; a line of a dataset
    that does not declare the column is never invalid for it."""
    names: dict[str, None] = {}
    for c in contracts.values():
        for n, _ in c.checked_columns:
            names.setdefault(n, None)
    out = []
    for name in names:
        e = entry_of(F.col("entries"), name)
        conds = []
        for ds, c in contracts.items():
            fam = dict(c.checked_columns).get(name)
            if fam is None:
                continue
            conds.append((F.col("dataset") == F.lit(ds))
                         & ~json_value_valid(e["kind"], e["text"], type_family(fam)))
        bad = (F.col("status") == "object") & reduce(lambda a, b: a | b, conds)
        out.append((name, F.coalesce(bad, F.lit(False))))
    return out


def ndjson_file_counts(landing_json: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """dataset, file, landing_day, line counts by status, bad array and the
    sorted union of top-level keys: one row per file."""
    events = {n: c for n, c in contracts.items() if c.is_events}
    lines = json_lines(landing_json)
    checks = ndjson_checks(events)
    flags = {"lines": F.lit(True), **{s: F.col("status") == s for s in ("blank", "malformed", "not_object")},
             "objects": F.col("status") == "object", **{f"i{k}": cond for k, (_, cond) in enumerate(checks)}}
    # Each line gives one row without a key, which counts, and one for each of its keys: lines are parsed once.
    keys = F.concat(F.array(F.lit(None).cast("string")),
                    F.coalesce(F.transform("entries", lambda e: e["key"]), str_array([])))
    # The checks come before the explode, else each key would repeat them.
    checked = lines.select("dataset", "file", "landing_day", *[c.alias(n) for n, c in flags.items()], keys.alias("keys"))
    per_key = (checked.select("dataset", "file", "landing_day", *flags, F.explode("keys").alias("key"))
               .groupBy("dataset", "file", "landing_day", "key").agg(*[F.count_if(n).alias(n) for n in flags]))
    counts = per_key.groupBy("dataset", "file", "landing_day").agg(
        F.array_sort(F.collect_list("key")).alias("keys"),
        *[F.sum(F.when(F.col("key").isNull(), F.col(n))).alias(n) for n in flags])
    bad = F.array(*[F.struct(F.lit(name).alias("name"), F.col(f"i{k}").alias("invalid"))
                    for k, (name, _) in enumerate(checks)]) if checks else \
        F.array().cast("array<struct<name:string,invalid:bigint>>")
    return (counts.select("dataset", "file", "landing_day", "lines", "blank", "malformed",
                    "not_object", "objects",
                    (F.col("lines") - F.col("blank")).alias("rows"),
                    "keys", bad.alias("bad")))


def raw_report_ndjson(landing_json: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """One raw report row per landed NDJSON file."""
    events = {n: c for n, c in contracts.items() if c.is_events}
    files = ndjson_file_counts(landing_json, contracts)
    declared = _by_dataset(events, lambda c: str_array(c.raw_names), str_array([]))
    allow = _by_dataset(events, lambda c: F.lit(c.allow_new_columns), F.lit(False))
    missing = F.array_sort(F.array_except(declared, F.col("keys")))
    new = F.array_sort(F.array_except(F.col("keys"), declared))
    wrong = F.array_sort(F.transform(F.filter("bad", lambda b: b["invalid"] > 0),
                                     lambda b: b["name"]))
    return files.select("dataset", "file", "landing_day", F.col("rows").cast("bigint"),
                        F.col("keys").alias("source_columns"),
                        missing.alias("missing_columns"), new.alias("new_columns"),
                        wrong.alias("wrong_types"),
                        verdict(missing, new, wrong, allow).alias("ok"))


def ndjson_type_audit(landing_json: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """file, column_name, invalid for checked columns with invalid > 0."""
    files = ndjson_file_counts(landing_json, contracts)
    return (files.select("file", F.explode(F.filter("bad", lambda b: b["invalid"] > 0)).alias("b"))
            .select("file", F.col("b.name").alias("column_name"),
                    F.col("b.invalid").cast("bigint").alias("invalid")))


def ndjson_line_audit(landing_json: DataFrame) -> DataFrame:
    """Per file: lines, blank, rows, malformed, not_object, objects."""
    lines = json_lines(landing_json)
    s = F.col("status")
    return (lines.groupBy("dataset", "file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(s == "blank").alias("blank"),
                 F.count_if(s != "blank").alias("rows"),
                 F.count_if(s == "malformed").alias("malformed"),
                 F.count_if(s == "not_object").alias("not_object"),
                 F.count_if(s == "object").alias("objects")))


# ------------------------------------------------------------ whole landing

def raw_validation_run(landing_csv: DataFrame, landing_json: DataFrame,
                       contracts: dict[str, Contract]) -> DataFrame:
    """Raw report of every landed file (CSV files belong to the CSV contract)."""
    parts = []
    for c in contracts.values():
        if c.format == "csv":
            parts.append(raw_report_csv(landing_csv, c))
    if any(c.is_events for c in contracts.values()):
        events = {n: c for n, c in contracts.items() if c.is_events}
        parts.append(raw_report_ndjson(
            landing_json.where(F.col("dataset").isin(list(events))), contracts))
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


def apply_policy(reports: DataFrame, contracts: dict[str, Contract], strict: bool = True,
                 allow_new_columns: bool | None = None) -> DataFrame:
    """dataset, file, report_ok, passed under a strict or lenient policy.

    ``report_ok`` recomputes the verdict with the new-column allowance (the
    catalog's unless overridden); ``passed`` equals it when strict and is true
    for every readable file when lenient.
    """
    if allow_new_columns is None:
        allow = _by_dataset(contracts, lambda c: F.lit(c.allow_new_columns), F.lit(False))
    else:
        allow = F.lit(allow_new_columns)
    report_ok = verdict(F.col("missing_columns"), F.col("new_columns"),
                        F.col("wrong_types"), allow)
    passed = report_ok if strict else F.lit(True)
    return reports.select("dataset", "file", report_ok.alias("report_ok"), passed.alias("passed"))


def _sorted_union(col: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(col))))


def validation_summary(reports: DataFrame) -> DataFrame:
    """Per dataset and landing day: files, failures, rows and drift lists."""
    failed = ~F.col("ok")
    return (reports.groupBy("dataset", "landing_day")
            .agg(F.count(F.lit(1)).alias("files"), F.count_if(failed).alias("failed_files"),
                 F.sum("rows").cast("bigint").alias("rows"),
                 F.coalesce(F.sum(F.when(failed, F.col("rows"))), F.lit(0)).cast("bigint")
                 .alias("failed_rows"),
                 _sorted_union("missing_columns").alias("missing_columns"),
                 _sorted_union("new_columns").alias("new_columns"),
                 _sorted_union("wrong_types").alias("wrong_types")))


def quality_history(summary: DataFrame) -> DataFrame:
    """Each landing day's figures next to the previous landing day's.  The
    window holds one row per landing day of a dataset (a calendar bound)."""
    from pyspark.sql import Window
    w = Window.partitionBy("dataset").orderBy("landing_day")
    prev_day = F.lag("landing_day").over(w)
    prev_rows = F.lag("rows").over(w)
    prev_failed = F.lag("failed_files").over(w)
    out = summary.select("dataset", "landing_day", "files", "failed_files", "rows",
                         prev_day.alias("prev_day"), prev_rows.alias("prev_rows"),
                         prev_failed.alias("prev_failed_files"))
    return out.select("*", (F.col("rows") - F.col("prev_rows")).alias("row_change"),
                      ((F.col("failed_files") > 0)
                       & (F.col("prev_failed_files").isNull() | (F.col("prev_failed_files") == 0)))
                      .alias("newly_failing"))


def dataset_raw_report(reports: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """One raw report per dataset, all its landed files taken as one source."""
    declared = _by_dataset(contracts, lambda c: str_array(c.raw_names), str_array([]))
    allow = _by_dataset(contracts, lambda c: F.lit(c.allow_new_columns), F.lit(False))
    spark = reports.sparkSession
    names = spark.createDataFrame([(n,) for n in contracts], "dataset string")
    per = (reports.groupBy("dataset")
           .agg(F.sum("rows").cast("bigint").alias("rows"),
                _sorted_union("source_columns").alias("source_columns"),
                _sorted_union("wrong_types").alias("wrong_types")))
    # Every declared dataset gets a row; one with no landed file has no source.
    per = F.broadcast(names).join(per, "dataset", "left")
    src = F.coalesce("source_columns", str_array([]))
    wrong = F.coalesce("wrong_types", str_array([]))
    missing = F.array_sort(F.array_except(declared, src))
    new = F.array_sort(F.array_except(src, declared))
    return per.select("dataset", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      src.alias("source_columns"), missing.alias("missing_columns"),
                      new.alias("new_columns"), wrong.alias("wrong_types"),
                      verdict(missing, new, wrong, allow).alias("ok"))
