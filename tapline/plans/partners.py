"""Payment files of partner shops, each with its own way of writing dates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.contracts import Contract
from tapline.functions.csv_fields import field_by_name
from tapline.functions.date_forms import day_in_form
from tapline.operators.landing_views import csv_reasons
from tapline.sources import sinks
from tapline.sources.landing import csv_data_lines, landing_day

PLAIN_FORMS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy", "dd.MM.yyyy")
DAY_FIRST, MONTH_FIRST = "dd/MM/yyyy", "MM/dd/yyyy"
RECENT_DAYS = 21


def typed_partner_lines(landing: DataFrame, contract: Contract, date_column: str = "pay_date") -> DataFrame:
    """partner, file, line_no, the contract's columns, reason and line: every line after a file's header.

    Dates are read by their form.  ``nn/nn/yyyy`` is day-first or month-first for
    a whole file: whichever puts more of its dates within the three weeks before
    the file's landing day, day-first if equal.  ``reason`` tells why a line can't
    be loaded; its typed columns are then null.
    """
    token = field_by_name(F.col("header"), F.col("fields"), date_column)
    lines = csv_data_lines(landing).join(landing.where(F.col("line_no") == 1).select("file", "partner"), "file")
    lines = lines.withColumns({"token": token, "landed": landing_day(F.col("file"))})

    def recent(form: str):
        return F.count_if(F.datediff("landed", day_in_form(F.col("token"), form)).between(0, RECENT_DAYS))
    order = lines.where(F.contains("token", F.lit("/"))).groupBy("file").agg((recent(MONTH_FIRST) > recent(DAY_FIRST)).alias("month_first"))
    slashed = F.when(F.coalesce("month_first", F.lit(False)), day_in_form(F.col("token"), MONTH_FIRST)).otherwise(day_in_form(F.col("token"), DAY_FIRST))
    day = F.coalesce(*[day_in_form(F.col("token"), form) for form in PLAIN_FORMS], slashed)

    others = replace(contract, raw_columns=tuple(c for c in contract.raw_columns if c[0] != date_column))
    reason = csv_reasons(others)
    reason = (F.when(~F.array_contains("header", date_column) | (reason == "missing_column"), "missing_column")
              .when(F.col("token").isNotNull() & F.col("day").isNull(), f"bad_{date_column}").otherwise(reason))
    judged = lines.join(order, "file", "left").withColumn("day", day).withColumn("reason", reason)
    loaded = F.col("reason").isNull()
    typed = [F.when(loaded, F.col("day") if n == date_column else field_by_name(F.col("header"), F.col("fields"), n).try_cast(t)).alias(n)
             for n, t in contract.raw_columns]
    return judged.select("partner", "file", "line_no", *typed, "reason", "line")


def load_partner_files(landing: DataFrame, contract: Contract, root: str) -> DataFrame:
    """Type every line; store loaded ones in the form of the contract's table and
    the others with their reason and text, both by landing day."""
    judged = sinks.replace(typed_partner_lines(landing, contract), f"{root}/judged")
    by_day = judged.withColumn("landing_day", landing_day(F.col("file")))
    days = [r[0] for r in by_day.select("landing_day").distinct().collect()]
    sinks.replace_days(by_day.where("reason is null").select(*contract.raw_names, "landing_day"), days, f"{root}/loaded")
    sinks.replace_days(by_day.where("reason is not null").select("partner", "file", "line_no", "reason", "line", "landing_day"), days, f"{root}/rejected")
    return judged.drop("line")
