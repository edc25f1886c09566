"""Load of landed files from storage, each file on its own merits.

Every file is checked against its dataset's contract and converted; a report
for each tells what was found.  Files that pass give their rows.  Others,
unreadable, missing and empty ones included, give none and stop nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.contracts import Contract
from tapline.operators.quality import REPORT_COLUMNS, str_array
from tapline.plans.pipeline import Landing, dataset_reports, shared_layout
from tapline.sources import sinks
from tapline.sources.stored_files import csv_records, ndjson_records, stored_lines
from tapline.sources.typed_landing import UNLOADABLE, flat_typed


def read_files(spark: SparkSession, contract: Contract, folder: str, root: str,
               requested: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows and reports of the files below ``folder``.

    Rows have file and the contract's columns, structs replaced by their fields.
    Reports have the columns of raw reports, unloadable (rows with a value that
    can't be converted), read_error (null, or why there is nothing to read) and
    accepted.  ``requested`` (column file) names files that must be there: each
    gets a report, also without any content.  Records, typed rows and reports are
    stored under ``root``, replacing those of earlier runs.
    """
    name = contract.dataset
    lines = stored_lines(spark, folder)
    records = csv_records(lines) if contract.format == "csv" else ndjson_records(lines, name)
    landed = sinks.replace(records, f"{root}/records/{name}")
    typed = sinks.replace(flat_typed(landed, contract, mark_failures=True), f"{root}/typed/{name}")

    found = dataset_reports(Landing(landed, landed, {name: contract}), contract).drop("landing_day", "dataset")
    lost = typed.groupBy("file").agg(F.count_if(UNLOADABLE).alias("unloadable"))
    files = found.select("file") if requested is None else found.select("file").union(requested.select("file")).distinct()
    lists = [c for c in REPORT_COLUMNS if c.endswith(("_columns", "_types"))]
    reports = files.join(found, "file", "left").join(lost, "file", "left").select(
        F.lit(name).alias("dataset"), "file", F.coalesce("rows", F.lit(0)).alias("rows"),
        *[F.coalesce(c, str_array([])).alias(c) for c in lists], F.coalesce("unloadable", F.lit(0)).alias("unloadable"),
        F.when(F.col("ok").isNull(), F.lit("missing, or without any record")).alias("read_error"),
        (F.coalesce("ok", F.lit(False)) & (F.coalesce("unloadable", F.lit(0)) == 0)).alias("accepted"))
    reports = sinks.replace(reports, f"{root}/file_reports/{name}")
    accepted = reports.where("accepted").select("file")
    return typed.join(accepted, "file", "left_semi").drop("line_no", UNLOADABLE), reports


def load_stored_files(spark: SparkSession, contracts: dict[str, Contract], folder: str, root: str,
                      requested: DataFrame | None = None) -> DataFrame:
    """Rows of all datasets' acceptable files in the columns that all share.

    A dataset's files lie below ``folder/<dataset>``; ``requested`` has dataset
    and file, relative to ``folder``.
    """
    parts = []
    for name, contract in contracts.items():
        asked = None if requested is None else requested.where(F.col("dataset") == name).select(
            F.regexp_replace("file", f"^{name}/", "").alias("file"))
        rows, _ = read_files(spark, contract, f"{folder}/{name}", root, asked)
        parts.append(shared_layout(rows.withColumn("line_no", F.lit(None).cast("int")), name)
                     .withColumn("file", F.concat(F.lit(f"{name}/"), "file")).drop("line_no"))
    return reduce(DataFrame.unionByName, parts)
