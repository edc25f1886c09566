import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline.functions.csv_fields import split_csv_line
from tapline.plans import runs


def test_clean_window_returns_rows_of_all_datasets(spark, data_dir):
    rows = runs.gated_load(spark, f"{data_dir}/sf0.001", dt.date(2025, 4, 10), dt.date(2025, 4, 11))
    assert {r[0] for r in rows.select("dataset").distinct().collect()} == {"pays", "prints", "taps"}


@pytest.mark.parametrize("line, fields", [
    ('x "a,b" y,2', ['x "a,b" y', "2"]),
    ('"' + "long, " * 20_000 + '",z', ["long, " * 20_000, "z"]),
    ('"say ""hi""",,3', ['say "hi"', None, "3"]),
    ('a,"never closed, b', ["a", '"never closed', " b"]),
    ("", [None]),
    (",", [None, None]),
])
def test_csv_lines_split_outside_quotes(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(split_csv_line(F.col("line"))).first()
    assert row[0] == fields
