"""Typed event tables and their flat forms.

``prints`` and ``taps`` hold ``day date, event_data struct<position bigint,
value_prop string>, user_id bigint``; ``pays`` holds ``pay_date date, total
double, user_id bigint, value_prop string``.  Tables are Parquet datasets
named ``<name>.parquet`` under a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_TABLES = ("prints", "taps")
TYPED_TABLES = ("prints", "taps", "pays")
DATE_COLUMN = {"prints": "day", "taps": "day", "pays": "pay_date"}
FLAT_COLUMNS = ["day", "position", "value_prop", "user_id"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_typed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """prints, taps and pays of the folder."""
    return {name: read_table(spark, folder, name) for name in TYPED_TABLES}


def unnest(df: DataFrame, struct_col: str = "event_data") -> DataFrame:
    """Replace a struct column, in place, by its fields (a null struct gives
    null fields); a frame without that column is returned unchanged."""
    if struct_col not in df.columns:
        return df
    cols = []
    for c in df.columns:
        if c == struct_col:
            cols.append(F.col(f"{struct_col}.*"))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def flat_events(df: DataFrame) -> DataFrame:
    """day, position, value_prop, user_id of a prints or taps table."""
    return df.select("day", F.col("event_data.position").alias("position"),
                     F.col("event_data.value_prop").alias("value_prop"), "user_id")


def flat_pays(df: DataFrame) -> DataFrame:
    """day (the payment date), position (null), value_prop, user_id, total."""
    return df.select(F.col("pay_date").alias("day"),
                     F.lit(None).cast("bigint").alias("position"),
                     "value_prop", "user_id", "total")


def activity(tables: dict[str, DataFrame]) -> DataFrame:
    """All three tables as one frame: table_name, day, position, value_prop,
    user_id, total.  One plan over the union lets a single aggregation serve
    every table (one shuffle instead of three)."""
    parts = []
    for name in TYPED_TABLES:
        df = tables[name]
        flat = flat_pays(df) if name == "pays" else flat_events(df).withColumn(
            "total", F.lit(None).cast("double"))
        parts.append(flat.select(F.lit(name).alias("table_name"), "day", "position",
                                 "value_prop", "user_id", "total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
