"""Date columns of CSV files under one form for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.contracts import Contract
from tapline.functions.csv_fields import field_by_name
from tapline.functions.date_forms import DATE_FORMS, day_in_form
from tapline.functions.tokens import type_family
from tapline.sources.landing import csv_data_lines


def date_form_audit(landing_csv: DataFrame, contract: Contract) -> DataFrame:
    """file, column_name, date_form, tokens, invalid: one row for each file and
    declared date column in its header.

    The form of a column in a file is the one that reads most of its tokens, of
    equals the first of ``DATE_FORMS``, and null if none reads any.  ``invalid``
    counts the tokens that this form doesn't read; null tokens don't count.
    """
    columns = [n for n, t in contract.raw_columns if type_family(t) == "date"]
    tokens = F.array(*[F.struct(F.lit(n).alias("column_name"), field_by_name(F.col("header"), F.col("fields"), n).alias("token")) for n in columns])
    lines = (csv_data_lines(landing_csv).select("file", "header", F.explode(tokens).alias("c")).select("file", "header", "c.*")
             .where(F.array_contains("header", F.col("column_name"))))
    read = [F.struct(F.count_if(day_in_form(F.col("token"), form).isNotNull()).alias("n"), F.lit(-i).alias("order"), F.lit(form).alias("form"))
            for i, form in enumerate(DATE_FORMS)]
    return (lines.groupBy("file", "column_name").agg(F.count("token").alias("tokens"), F.greatest(*read).alias("best"))
            .select("file", "column_name", F.when(F.col("best.n") > 0, F.col("best.form")).alias("date_form"),
                    "tokens", (F.col("tokens") - F.col("best.n")).alias("invalid")))
