"""Files read by path; all contents are made up for the tests."""

import datetime as dt

import pytest

from tapline.contracts import Contract
from tapline.plans.stored_load import load_stored_files, read_files
from tapline.sources.stored_files import csv_records, stored_lines

SALES = Contract("sales", 1, "csv", True, (("sold", "date"), ("total", "double"), ("buyer", "bigint"), ("note", "string")))
VISITS = Contract("visits", 2, "ndjson", False,
                  (("day", "date"), ("place", "struct<floor:bigint,name:string>"), ("visitor", "bigint")),
                  (("day", "date"), ("floor", "bigint"), ("name", "string"), ("visitor", "bigint")))


def _write(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


@pytest.fixture(params=["128m", "16b"])
def block_size(spark, request):
    """Whole files, and blocks so small that records and quotes lie across them."""
    usual = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in usual:
        spark.conf.set(name, request.param)
    yield
    for name, value in usual.items():
        spark.conf.set(name, value)


def test_records_end_outside_quotes(spark, tmp_path, block_size):
    long = "\n".join(["line, of \"\"many\"\""] * 40)
    folder = _write(tmp_path, {
        "a/one.csv": '﻿x,y\r\n1,"two\r\nlines"\r\n\r\n2,b\r\n',
        "a/two.csv": f'\n\nx,y\n"{long}",c\n3,d',
        "b/open.csv": 'x,y\n1,"never closed\n2,b\n',
        "b/empty.csv": "",
    })
    rows = csv_records(stored_lines(spark, folder)).collect()
    got = {}
    for row in sorted(rows, key=lambda r: r.line_no):
        got.setdefault(row.file, []).append((row.line_no, row.line))
    assert got == {"a/one.csv": [(1, "x,y"), (2, '1,"two\r\nlines"'), (5, "2,b")],
                   "a/two.csv": [(1, "x,y"), (4, f'"{long}",c'), (44, "3,d")],
                   "b/open.csv": [(1, "x,y"), (2, '1,"never closed\n2,b')]}


def test_each_file_on_its_own_merits(spark, tmp_path):
    folder = _write(tmp_path / "in", {
        "sales/good.csv": 'sold,buyer,note,total,extra\n2031-05-06,7,"a, ""b""\n c ",1.5,x\n,,"",,\n2031-05-06,7,"a, ""b""\n c ",1.5,x\n',
        "sales/bad_day.csv": "sold,total,buyer,note\n2031-02-30,1,1,a\n",
        "sales/too_large.csv": "sold,total,buyer,note\n2031-02-03,1,99999999999999999999,a\n",
        "sales/short.csv": "sold,total\n2031-02-03,1\n",
        "sales/header_only.csv": "sold,total,buyer,note\n",
        "sales/empty.csv": "",
        "visits/good.json": '{"day": "2031-05-06T10:00:00Z", "place": {"floor": " 3 ", "name": "Hall"}, "visitor": 5}\r\n \r\n{"day": null, "place": null, "visitor": "6"}',
        "visits/bad_floor.json": '{"day": "2031-05-06", "place": {"floor": "x"}, "visitor": 5}\n',
        "visits/not_json.json": '{"day": "2031-05-06", "place": {}, "visitor": 5}\nsomething\n',
        "visits/new_key.json": '{"day": "2031-05-06", "place": {}, "visitor": 5, "more": 1}\n',
    })
    asked = spark.createDataFrame([("good.csv",), ("empty.csv",), ("missing.csv",)], "file string")
    rows, reports = read_files(spark, SALES, f"{folder}/sales", str(tmp_path / "out"), asked)
    sale = ("good.csv", dt.date(2031, 5, 6), 1.5, 7, 'a, "b"\n c ')
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([sale, sale, ("good.csv", None, None, None, "")], key=str)
    found = {r["file"]: r for r in reports.collect()}
    assert {f for f, r in found.items() if r["accepted"]} == {"good.csv", "header_only.csv"}
    assert {f for f, r in found.items() if r["read_error"]} == {"empty.csv", "missing.csv"}
    assert found["too_large.csv"]["unloadable"] == 1 and found["too_large.csv"]["wrong_types"] == []
    assert found["short.csv"]["missing_columns"] == ["buyer", "note"] and found["good.csv"]["rows"] == 3

    rows, reports = read_files(spark, VISITS, f"{folder}/visits", str(tmp_path / "out"))
    assert rows.columns == ["file", "day", "floor", "name", "visitor"]
    assert {tuple(r)[1:] for r in rows.collect()} == {(dt.date(2031, 5, 6), 3, "Hall", 5), (None, None, None, 6)}
    assert {r["file"] for r in reports.collect() if not r["accepted"]} == {"bad_floor.json", "not_json.json", "new_key.json"}


def test_folder_that_does_not_exist(spark, tmp_path):
    asked = spark.createDataFrame([("sales", "sales/a.csv")], "dataset string, file string")
    rows = load_stored_files(spark, {"sales": SALES, "visits": VISITS}, str(tmp_path / "none"), str(tmp_path / "out"), asked)
    assert rows.count() == 0 and rows.columns == ["dataset", "file", "day", "position", "value_prop", "user_id", "total"]
    report = spark.read.parquet(str(tmp_path / "out/file_reports/sales")).collect()
    assert [(r["file"], r["accepted"]) for r in report] == [("a.csv", False)]
