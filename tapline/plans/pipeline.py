"""The batch job: validate landed files, load what passed, build and export
the weekly features.

Stages, in order, for each dataset of the catalog (run order):

1. raw validation of the dataset's landed files in the landing-day window;
   one report per file is written, pass or fail;
2. typed read of the files by column name, unnesting of ``event_data`` and a
   flat column check (one flat report per event dataset);
3. the prepared flat rows are written as Parquet (the hand-over to the export
   step, and a lineage cut).

The first failing dataset stops the run with ``GateFailure``; later datasets
are neither validated nor reported.  After all datasets pass, the features are
computed from the prepared rows and exported as CSV and Parquet.

Every stage recomputes from the full current input and overwrites what it
owns, so a rerun after a stop or a failure ends with the same outputs as one
uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.contracts import Contract
from tapline.operators import quality
from tapline.functions.weeks import week_start
from tapline.operators.features import OUTPUT_COLUMNS, table_windows, weekly_features
from tapline.operators.landing_views import flat_check
from tapline.operators.weeks import HISTORY_SPAN, in_weeks
from tapline.sources import sinks
from tapline.sources.landing import landing_day
from tapline.sources.tables import DATE_COLUMN
from tapline.sources.typed_landing import UNLOADABLE, flat_typed

PREPARED_SCHEMA = ("dataset string, file string, line_no int, day date, position bigint, "
                   "value_prop string, user_id bigint, total double")
FEATURE_SCHEMA = ("day date, position bigint, value_prop string, user_id bigint, "
                  "cantidad_vistas bigint, cantidad_taps bigint, hizo_click boolean, "
                  "cantidad_pagos bigint, total_pagos bigint")


class GateFailure(RuntimeError):
    """A dataset failed a stage; names the dataset, the stage and the report."""

    def __init__(self, dataset: str, stage: str, report: str, detail: str = ""):
        super().__init__(f"{stage} check failed for {dataset} (report: {report}) {detail}".strip())
        self.dataset, self.stage, self.report = dataset, stage, report


@dataclass(frozen=True)
class Landing:
    csv: DataFrame
    json: DataFrame
    contracts: dict[str, Contract]


FLAT_REPORT_SCHEMA = ("dataset string, expected_columns array<string>, present_columns array<string>, "
                      "missing_columns array<string>, new_columns array<string>, ok boolean, failure string")


def in_window(df: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    day = landing_day(F.col("file"))
    if first is not None:
        df = df.where(day >= F.lit(first))
    if last is not None:
        df = df.where(day <= F.lit(last))
    return df


def expected_schema(contract: Contract):
    return F.create_map(*[x for n, t in contract.raw_columns for x in (F.lit(n), F.lit(t))])


def dataset_reports(landing: Landing, contract: Contract) -> DataFrame:
    """Raw reports of one dataset's files, with its declared schema."""
    if contract.format == "csv":
        rep = quality.raw_report_csv(landing.csv, contract)
    else:
        rep = quality.raw_report_ndjson(
            landing.json.where(F.col("dataset") == contract.dataset), landing.contracts)
    return rep.select(*quality.REPORT_COLUMNS).withColumn("expected_schema", expected_schema(contract))


def write_raw_reports(reports: DataFrame, root: str) -> str:
    path = f"{root}/reports/raw"
    sinks.write_reports(reports, path, ["dataset", "landing_day"])
    return path


def load_flat(landing: Landing, contract: Contract, files: DataFrame) -> DataFrame:
    """The loaded table: file, line_no and the contract's flat columns of the given files."""
    return flat_typed(landing.csv if contract.format == "csv" else landing.json, contract, files)


def table_columns(flat: DataFrame) -> list[str]:
    """Columns of a loaded table, without those that tell where a row landed."""
    return [c for c in flat.columns if c not in ("file", "line_no", UNLOADABLE)]


def shared_layout(flat: DataFrame, dataset: str) -> DataFrame:
    """Flat rows of any dataset in the columns that all share; absent ones are null."""
    flat = flat.withColumnRenamed("pay_date", "day")
    types = {f.name: f.dataType for f in T._parse_datatype_string(PREPARED_SCHEMA).fields}
    return flat.withColumn("dataset", F.lit(dataset)).select(
        *[F.col(n) if n in flat.columns or n == "dataset" else F.lit(None).cast(t).alias(n) for n, t in types.items()])


def gated_load(spark: SparkSession, landing: Landing, root: str,
               first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Validate, load and hand over every dataset; raise GateFailure at the
    first failing dataset.  Returns the prepared rows (read back from the
    written Parquet)."""
    window = Landing(in_window(landing.csv, first, last), in_window(landing.json, first, last),
                     landing.contracts)
    prepared = f"{root}/prepared"
    for name, contract in landing.contracts.items():
        reports = dataset_reports(window, contract)
        path = write_raw_reports(reports, root)
        landed = (window.csv if contract.format == "csv" else window.json).select("file").distinct()
        # Reports of files that are no longer landed, or lie outside the window, don't count.
        verdicts = (spark.read.schema(reports.schema).json(path).where(F.col("dataset") == name)
                    .join(landed, "file", "left_semi"))
        n_files, n_failed = verdicts.agg(F.count(F.lit(1)), F.count_if(~F.col("ok"))).first()
        if n_files == 0:
            raise GateFailure(name, "raw", path, "no readable file in the window")
        if n_failed:
            raise GateFailure(name, "raw", path, f"{n_failed} of {n_files} files failed")
        flat = load_flat(window, contract, verdicts.select("file"))
        if contract.is_events:
            report = flat_check(name, contract.flat_names, table_columns(flat))
            flat_path = f"{root}/reports/flat/{name}"
            spark.createDataFrame([report], FLAT_REPORT_SCHEMA).write.mode("overwrite").json(flat_path)
            if not report["ok"]:
                raise GateFailure(name, "flat", flat_path, report["failure"])
        try:
            sinks.write_parquet(shared_layout(flat, name), f"{prepared}/{name}")
        except Exception as exc:
            if "[USER_RAISED_EXCEPTION]" not in str(exc):
                raise  # a lost executor or full disk is no fault of the data
            raise GateFailure(name, "load", path, str(exc).splitlines()[0]) from exc
    parts = [spark.read.parquet(f"{prepared}/{n}") for n in landing.contracts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prepared_as_tables(prepared: DataFrame) -> dict[str, DataFrame]:
    """Prepared rows in the typed-table shapes the features read."""
    def ev(name: str) -> DataFrame:
        return prepared.where(F.col("dataset") == name).select(
            "day", F.struct("position", "value_prop").alias("event_data"), "user_id")

    pays = prepared.where(F.col("dataset") == "pays").select(
        F.col("day").alias("pay_date"), "total", "user_id", "value_prop")
    return {"prints": ev("prints"), "taps": ev("taps"), "pays": pays}


def prepare_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Store the rows that weekly features can use, and a report of their number.

    Those are the rows of each table's newest observed weeks, and undated ones,
    which count as a week of their own; older history is not copied.
    """
    prepared = {}
    for name, window in table_windows(tables).items():
        day = F.col(DATE_COLUMN[name])
        needed = tables[name].where(in_weeks(day, window.observed[-HISTORY_SPAN:]) | day.isNull())
        prepared[name] = sinks.replace(needed, f"{root}/prepared/{name}")
    counts = reduce(DataFrame.unionByName, [
        df.groupBy(week_start(F.col(DATE_COLUMN[name])).alias("week_start")).agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("table_name"), "week_start", "rows") for name, df in prepared.items()])
    counts.write.mode("overwrite").json(f"{root}/reports/load")
    return prepared


def export_features(features: DataFrame, folder: str) -> DataFrame:
    """Write the feature rows as Parquet and as headed CSV, replacing earlier
    output, and return them read back from the Parquet copy.

    The rows are computed once: the CSV copy is written from the Parquet copy.
    """
    spark = features.sparkSession
    sinks.write_parquet(features.select(*OUTPUT_COLUMNS), f"{folder}/parquet")
    stored = spark.read.parquet(f"{folder}/parquet")
    sinks.write_csv(stored, f"{folder}/csv")
    return stored


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_csv(spark, f"{folder}/csv", FEATURE_SCHEMA)


def dated_export(features: DataFrame, folder: str, run_date: dt.date) -> DataFrame:
    """Store the rows under ``run_date`` in both formats, replacing only that
    date's partition (also by no rows); return (run_date, rows) for every stored date
    that has rows."""
    spark = features.sparkSession
    today = sinks.replace(features.select(*OUTPUT_COLUMNS), f"{folder}/parquet/run_date={run_date}")
    sinks.write_csv(today, f"{folder}/csv/run_date={run_date}")
    stored = spark.read.parquet(f"{folder}/parquet")
    return (stored.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("run_date").cast("date"), "rows"))


def end_to_end(spark: SparkSession, landing: Landing, root: str,
               first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Gated load then features on the loaded rows then both exports.
    Raises GateFailure (and exports nothing) when any stage fails."""
    prepared = gated_load(spark, landing, root, first, last)
    features = weekly_features(prepared_as_tables(prepared))
    return export_features(features, f"{root}/features")


def with_retry(job, retries: int = 1, wait_seconds: float = 0.0):
    """Run ``job()``; after a failure run it again, up to ``retries`` times.
    Each attempt recomputes everything and overwrites partial output."""
    for attempt in range(retries + 1):
        try:
            return job()
        except GateFailure:
            raise  # bad input: rerunning on the same input fails the same way
        except Exception:
            if attempt == retries:
                raise
            time.sleep(wait_seconds)
