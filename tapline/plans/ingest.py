"""Line-level ingestion: every landed line is loaded or quarantined.

Unlike the file-level gate, one bad line does not stop its file: the line is
written to the quarantine with its reason and raw text, and the other lines
are typed and appended to the prepared tables.  Both outputs are kept by
landing day: a run adds the days it reads and replaces them when it reads them
again, so a rerun never loads a line twice and earlier days stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.contracts import Contract
from tapline.functions.csv_fields import field_by_name
from tapline.functions.json_lines import entry_of, nested_column
from tapline.functions.text import strip_ws
from tapline.functions.tokens import INT_PATTERN, iso_date_text_valid
from tapline.operators.landing_views import csv_quarantine, ndjson_quarantine
from tapline.sources import sinks
from tapline.sources.landing import landing_day

LOADED_SCHEMA = ("line_id bigint, dataset string, day date, position bigint, "
                 "value_prop string, user_id bigint, total double")


def _int_value(e: Column) -> Column:
    """An integer-like JSON value (integer, boolean, or digits in a string)."""
    s = strip_ws(e["text"])
    return (F.when(e["kind"] == "integer", e["text"].try_cast("bigint"))
            .when(e["kind"] == "boolean", F.when(e["text"] == "true", 1).otherwise(0).cast("bigint"))
            .when((e["kind"] == "string") & s.rlike(INT_PATTERN), s.try_cast("bigint")))


def json_day() -> Column:
    day = entry_of(F.col("entries"), "day")
    s = strip_ws(day["text"])
    return F.when((day["kind"] == "string") & iso_date_text_valid(s), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def csv_day() -> Column:
    return F.try_to_date(field_by_name(F.col("header"), F.col("fields"), "pay_date"), "yyyy-MM-dd")


def loaded_ndjson_rows(sorted_lines: DataFrame, *more: Column) -> DataFrame:
    """Typed flat rows of the loaded NDJSON lines (see ``ndjson_quarantine``), with further columns."""
    loaded = sorted_lines.where(F.col("status") == "loaded")
    ev = entry_of(F.col("entries"), "event_data")
    nested = F.col(nested_column("event_data"))
    vp = entry_of(nested, "value_prop")
    return loaded.select(
        "line_id", "dataset",
        json_day().alias("day"),
        F.when(ev["kind"] == "object", _int_value(entry_of(nested, "position"))).alias("position"),
        F.when((ev["kind"] == "object") & (vp["kind"] == "string"), vp["text"]).alias("value_prop"),
        _int_value(entry_of(F.col("entries"), "user_id")).alias("user_id"),
        F.lit(None).cast("double").alias("total"), *more)


def loaded_csv_rows(sorted_lines: DataFrame, contract: Contract, *more: Column) -> DataFrame:
    """Typed flat rows of the loaded CSV lines, bound by header name, with further columns."""
    loaded = sorted_lines.where(F.col("status") == "loaded")

    def tok(name: str) -> Column:
        return field_by_name(F.col("header"), F.col("fields"), name)

    return loaded.select(
        "line_id", F.lit(contract.dataset).alias("dataset"),
        csv_day().alias("day"),
        F.lit(None).cast("bigint").alias("position"),
        tok("value_prop").alias("value_prop"),
        tok("user_id").try_cast("bigint").alias("user_id"),
        tok("total").try_cast("double").alias("total"), *more)


def _write(stored: DataFrame, loaded: DataFrame, barred: DataFrame, root: str, name: str) -> None:
    """Store both kinds of lines under the landing days of ``stored``."""
    days = [r[0] for r in stored.select(landing_day(F.col("file"))).distinct().collect()]
    sinks.replace_days(loaded, days, f"{root}/prepared_lines/{name}")
    sinks.replace_days(barred.withColumn("landing_day", landing_day(F.col("file"))), days, f"{root}/quarantine/{name}")


def quarantine_ndjson(landing_json: DataFrame, contracts: dict[str, Contract], root: str) -> DataFrame:
    spark = landing_json.sparkSession
    sorted_lines = ndjson_quarantine(landing_json, contracts)
    # Decisions and parsed entries are stored once; both outputs read them.
    sinks.write_parquet(sorted_lines, f"{root}/line_status/ndjson")
    stored = spark.read.parquet(f"{root}/line_status/ndjson")
    _write(stored, loaded_ndjson_rows(stored, landing_day(F.col("file")).alias("landing_day")), stored.where(F.col("status") == "quarantined")
           .select("line_id", "dataset", "file", "line_no", "reason", "line"), root, "ndjson")
    return stored.select("line_id", "dataset", "file", "line_no", "status", "reason")


def quarantine_csv(landing_csv: DataFrame, contract: Contract, root: str) -> DataFrame:
    spark = landing_csv.sparkSession
    sorted_lines = csv_quarantine(landing_csv, contract)
    sinks.write_parquet(sorted_lines, f"{root}/line_status/csv")
    stored = spark.read.parquet(f"{root}/line_status/csv")
    _write(stored, loaded_csv_rows(stored, contract, landing_day(F.col("file")).alias("landing_day")),
           stored.where(F.col("status") == "quarantined")
           .select("line_id", "file", "line_no", "reason", "line"), root, "csv")
    return stored.select("line_id", "file", "line_no", "status", "reason")
