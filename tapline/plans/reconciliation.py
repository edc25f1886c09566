"""What became of every landed line: quarantined, or used by the weekly features, or not."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.contracts import Contract
from tapline.operators.landing_views import csv_quarantine, ndjson_quarantine
from tapline.operators.weeks import in_weeks, week_windows
from tapline.plans.ingest import csv_day, json_day


def daily_line_counts(landing_csv: DataFrame, landing_json: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """dataset, file, status (loaded or quarantined), day and lines of every landed file.

    Each file also has a row of no lines and no status, so that files without
    data stay visible.
    """
    pays = next(c for c in contracts.values() if c.format == "csv")
    parts = [
        ndjson_quarantine(landing_json, contracts).select("dataset", "file", "status", json_day().alias("day")),
        csv_quarantine(landing_csv, pays).select(F.lit(pays.dataset).alias("dataset"), "file", "status", csv_day().alias("day")),
        landing_json.select("dataset", "file", F.lit(None).alias("status"), F.lit(None).alias("day")),
        landing_csv.select(F.lit(pays.dataset).alias("dataset"), "file", F.lit(None).alias("status"), F.lit(None).alias("day"))]
    return (reduce(DataFrame.unionByName, parts).groupBy("dataset", "file", "status", "day")
            .agg(F.count("status").alias("lines")))


def reconcile(counts: DataFrame) -> DataFrame:
    """One row for each file, from ``daily_line_counts``, which should be stored as it is read more than once.

    ``latest`` counts impressions of their newest week, ``history`` lines of
    the weeks that the features look back on, and ``unused`` loaded lines in
    neither.  The weeks are those of all loaded lines of the dataset.
    """
    loaded = F.col("status") == "loaded"
    windows = week_windows({name: (counts.where(loaded & (F.col("dataset") == name)), "day")
                            for name in ("prints", "taps", "pays")})
    newest = windows["prints"].latest
    latest = (F.col("dataset") == "prints") & in_weeks(F.col("day"), [newest] if newest else [])
    history = reduce(or_, [(F.col("dataset") == name) & in_weeks(F.col("day"), window.history)
                           for name, window in windows.items()])

    def lines(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))

    used = F.coalesce(latest | history, F.lit(False))
    return counts.groupBy("dataset", "file").agg(
        F.sum("lines").alias("rows"), lines(F.col("status") == "quarantined").alias("quarantined"),
        lines(loaded).alias("loaded"), lines(loaded & F.col("day").isNull()).alias("undated"),
        lines(loaded & latest).alias("latest"), lines(loaded & history).alias("history"),
        lines(loaded & ~used).alias("unused"))
