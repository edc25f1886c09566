"""Writers: headed CSV and Parquet exports, run-date partitions, reports.

Every writer replaces what it owns and nothing else: a full overwrite for a
whole export, a dynamic partition overwrite for one run date or one landing
day of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV as the consumers read it: header line, quotes doubled inside quoted
# fields, quoting only when needed, no trimming, null as an empty field and
# the empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # What an unquoted empty field becomes; unlike "", it tells null from the empty string.
    "nullValue": "\0",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)


def replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet in place of all that ``path`` holds, also if it
    has no rows, and return the rows read back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_days(df: DataFrame, days: list, path: str) -> None:
    """Write ``df`` in place of what ``path`` holds for ``days``, its only
    values of landing_day; other days stay.  A day that had rows and has none
    now becomes an empty partition."""
    spark = df.sparkSession
    write_parquet(df, path, ["landing_day"])
    kept = spark.read.schema(df.schema).parquet(path).select("landing_day").distinct()
    now = {r[0] for r in df.select("landing_day").distinct().collect()}
    for (day,) in kept.collect():
        if day in days and day not in now:
            partition = "__HIVE_DEFAULT_PARTITION__" if day is None else day
            df.drop("landing_day").limit(0).write.mode("overwrite").parquet(f"{path}/landing_day={partition}")


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark, path: str, schema: str) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_reports(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """JSON reports, replacing only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).json(path))
