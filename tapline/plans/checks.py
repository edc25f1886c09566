"""Flat column checks of loaded tables and reports for unreadable sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.contracts import Contract
from tapline.operators import quality
from tapline.operators.landing_views import flat_check
from tapline.plans.pipeline import Landing, dataset_reports, load_flat, table_columns

FLAT_REPORT_SCHEMA = ("dataset string, rows bigint, expected_columns array<string>, "
                      "present_columns array<string>, missing_columns array<string>, "
                      "new_columns array<string>, ok boolean, failure string")


def flat_report(spark: SparkSession, landing_csv: DataFrame, landing_json: DataFrame,
                contracts: dict[str, Contract], root: str) -> DataFrame:
    """Per event dataset: rows loaded from its passing files and the column
    check of the unnested table; one flat report written per dataset."""
    landing = Landing(landing_csv, landing_json, contracts)
    out = []
    for name, c in contracts.items():
        if not c.is_events:
            continue
        ok_files = dataset_reports(landing, c).where(F.col("ok")).select("file")
        loaded = load_flat(landing, c, ok_files)
        rows = loaded.agg(F.count(F.lit(1))).first()[0]
        out.append({**flat_check(name, c.flat_names, table_columns(loaded)), "rows": rows})
    df = spark.createDataFrame(out, FLAT_REPORT_SCHEMA) if out else spark.createDataFrame([], FLAT_REPORT_SCHEMA)
    df = df.select("dataset", "rows", "expected_columns", "present_columns", "missing_columns",
                   "new_columns", "ok", "failure")
    df.write.mode("overwrite").partitionBy("dataset").json(f"{root}/reports/flat_all")
    return df


def flat_report_generic(spark: SparkSession, landing_csv: DataFrame, landing_json: DataFrame,
                        contracts: dict[str, Contract]) -> DataFrame:
    """Column-set check of every dataset's loaded table (no row count)."""
    landing = Landing(landing_csv, landing_json, contracts)
    out = []
    for name, c in contracts.items():
        ok_files = dataset_reports(landing, c).where(F.col("ok")).select("file")
        report = flat_check(name, c.flat_names, table_columns(load_flat(landing, c, ok_files)))
        report.pop("failure")
        out.append(report)
    return spark.createDataFrame(
        out, "dataset string, expected_columns array<string>, present_columns array<string>, "
             "missing_columns array<string>, new_columns array<string>, ok boolean").select(
        "dataset", "expected_columns", "present_columns", "missing_columns", "new_columns", "ok")


def stand_in_path(contract: Contract) -> str:
    ext = "csv" if contract.format == "csv" else "json"
    return f"raw/{contract.dataset}/missing.{ext}"


def read_error_report(spark: SparkSession, landing_csv: DataFrame, landing_json: DataFrame,
                      contracts: dict[str, Contract], root: str,
                      extra_paths: dict[str, str] | None = None) -> DataFrame:
    """Reports for the landed files plus one requested path per dataset that
    names no landed file.  An unreadable path gives a failed report with the
    read error instead of failing the job."""
    requested = extra_paths or {n: stand_in_path(c) for n, c in contracts.items()}
    reports = quality.raw_validation_run(landing_csv, landing_json, contracts)
    readable = reports.select(
        "dataset", F.col("file").alias("path"), "rows", "source_columns", "missing_columns",
        "new_columns", "wrong_types", F.lit(False).alias("read_error"), "ok",
        F.lit(None).cast("string").alias("error"))
    asked = spark.createDataFrame(list(requested.items()), "dataset string, path string")
    # A requested path is readable only when it has landed lines.
    missing = asked.join(readable.select("path"), "path", "left_anti")
    empty = quality.str_array([])
    failed = missing.select(
        "dataset", "path", F.lit(0).cast("bigint").alias("rows"), empty.alias("source_columns"),
        empty.alias("missing_columns"), empty.alias("new_columns"), empty.alias("wrong_types"),
        F.lit(True).alias("read_error"), F.lit(False).alias("ok"),
        F.concat(F.lit("no landed lines at "), F.col("path")).alias("error"))
    out = readable.unionByName(failed)
    policy_pass = F.col("ok") & ~F.col("read_error")
    out = out.withColumn("passed", policy_pass)
    out.where(F.col("read_error")).write.mode("overwrite").json(f"{root}/reports/read_errors")
    return out.select("dataset", "path", "rows", "source_columns", "missing_columns",
                      "new_columns", "wrong_types", "read_error", "ok", "passed")
