"""Landed raw lines.

``landing_csv`` holds ``line_id, file, line_no, line`` for the pays CSV files
(line 1 is the header); ``landing_json`` holds ``line_id, dataset, file,
line_no, line`` for the prints and taps NDJSON files.  A file is its lines in
``line_no`` order and its landing day is the ``dt=yyyy-mm-dd`` path segment.

Lines of one file are never gathered into one task: a data line is bound to
its file's header by an equi-join on ``file`` against a one-row-per-file
header table, which AQE broadcasts when small and splits when one file is
huge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.csv_fields import split_csv_line
from tapline.functions.json_lines import with_json_facts


def landing_day(file: Column) -> Column:
    """Date of the ``dt=`` segment of a landed file path."""
    return F.try_to_date(F.regexp_extract(file, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                         "yyyy-MM-dd")


def csv_headers(landing_csv: DataFrame) -> DataFrame:
    """file, landing_day, header (array of names as written): one row per file."""
    return (landing_csv.where(F.col("line_no") == 1)
            .select("file", landing_day(F.col("file")).alias("landing_day"),
                    split_csv_line(F.col("line")).alias("header")))


def csv_data_lines(landing_csv: DataFrame) -> DataFrame:
    """line_id, file, line_no, line, fields, header: every line after the
    header, with its file's header attached."""
    data = (landing_csv.where(F.col("line_no") > 1)
            .select("line_id", "file", "line_no", "line",
                    split_csv_line(F.col("line")).alias("fields")))
    return data.join(csv_headers(landing_csv).select("file", "header"), "file", "left")


def json_lines(landing_json: DataFrame) -> DataFrame:
    """line_id, dataset, file, line_no, landing_day, line, status, entries.

    ``status`` is blank, malformed, not_object or object; ``entries`` lists the
    top-level (key, kind, text) of object lines (see ``with_json_facts``).
    """
    lines = landing_json.select("line_id", "dataset", "file", "line_no", "line",
                                        landing_day(F.col("file")).alias("landing_day"))
    return with_json_facts(lines, "line")
