"""Proposals, alarms and loads over landed lines; all lines are made up for the tests."""

import datetime as dt
import itertools
import random

from tapline.contracts import Contract, load_contracts
from tapline.functions.assignment import edits, pair_names
from tapline.operators import quality
from tapline.operators.date_audit import date_form_audit
from tapline.operators.landing_views import contract_check
from tapline.operators.proposals import propose_contracts
from tapline.operators.renames import renamed_columns
from tapline.operators.volume import volume_alarms
from tapline.plans.partners import load_partner_files

JSON = "dataset string, file string, line_no int, line_id bigint, line string"
PAYS = Contract("pays", 1, "csv", False, (("pay_date", "date"), ("total", "double"), ("user_id", "bigint"), ("value_prop", "string")))
TAPS = Contract("taps", 2, "ndjson", True, (("day", "date"), ("event_data", "struct<position:bigint>"), ("user_id", "bigint")), (("day", "date"),))


def _landed(spark, files):
    """dataset, file and lines of each file as landed lines."""
    rows = [(dataset, file, i, i, line) for (dataset, file), lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, JSON)


def test_pairs_equal_a_search_of_all():
    rng = random.Random(4)
    for _ in range(300):
        missing = rng.sample(["day", "user_id", "total", "value", "Pay"], rng.randint(0, 4))
        fits = {n: {m for m in missing if rng.random() < 0.6} for n in rng.sample(["event_day", "uid", "Total", "val", "x"], rng.randint(0, 4))}
        order, found = sorted(missing), []
        for choice in itertools.product(*[[None] + [n for n in fits if m in fits[n]] for m in order]):
            used = [n for n in choice if n]
            if len(set(used)) == len(used):
                distance = sum(edits(m.lower(), n.lower()) for m, n in zip(order, choice) if n)
                found.append((-len(used), distance, [(n is None, n or "") for n in choice], choice))
        assert pair_names(missing, fits) == dict(zip(order, min(found, key=lambda f: f[:3])[3]))


def test_renamed_columns(spark):
    good = ["pay_date,total,user_id,value_prop", *["2031-03-02,1.5,7,loan", "2031-03-02,2.5,8,pass"] * 2]
    csv = _landed(spark, {
        ("pays", "good"): good,
        ("pays", "case"): ["Pay_Date,total,user_id,offer", "2031-03-02,1,2,loan", "2031-03-02,1,2,new one"],
        ("pays", "other_texts"): ["pay_date,total,user_id,note", "2031-03-02,1,2,hello", ",1,2,loan", ",1,2,there"],
        ("pays", "left_over"): ["pay_date,total,user_id,offer,more", "2031-03-02,1,2,loan,3"],
        ("pays", "no_lines"): ["pay_date,total,uid,value_prop"],
    })
    json = _landed(spark, {
        ("taps", "named"): ['{"event_day": "2031-03-02", "data": {"position": 1}, "user_id": 1}', '{"event_day": null}'],
        ("taps", "bad"): ['{"event_day": "soon", "event_data": {}, "user_id": 1}'],
    })
    contracts = {"pays": PAYS, "taps": TAPS}
    reports = quality.raw_validation_run(csv, json, contracts)
    got = {(r["file"], r["column_name"]): (r["proposed"], r["ok_after"]) for r in renamed_columns(csv, json, contracts, reports).collect()}
    assert got == {
        ("case", "pay_date"): ("Pay_Date", True), ("case", "value_prop"): ("offer", True),
        ("other_texts", "value_prop"): (None, False), ("left_over", "value_prop"): ("offer", False),
        ("no_lines", "user_id"): ("uid", True),
        ("named", "day"): ("event_day", True), ("named", "event_data"): ("data", True), ("bad", "day"): (None, False)}


def test_date_forms(spark):
    csv = _landed(spark, {
        ("pays", "slashes"): ["pay_date,total", "03/04/2031,1", "25/04/2031,1", "2031-04-25,1", ",1", "04/31/2031,"],
        ("pays", "none"): ["total,pay_date", "1,soon"], ("pays", "absent"): ["total", "1"], ("pays", "tie"): ["pay_date", "01/02/2031"]})
    got = {r["file"]: tuple(r)[2:] for r in date_form_audit(csv, PAYS).collect()}
    assert got == {"slashes": ("dd/MM/yyyy", 4, 2), "none": (None, 1, 1), "tie": ("dd/MM/yyyy", 1, 0)}


def test_volume_alarms(spark):
    first = dt.date(2031, 1, 6)
    counts = [10, 12, 11, 30, 4, None, 11]
    files = {("taps", f"raw/dt={first + dt.timedelta(weeks=w)}/a"): ["{}"] * n + [" "] for w, n in enumerate(counts) if n}
    rows = volume_alarms(_landed(spark, {("pays", "raw/dt=2031-02-03/a"): ["head", "1", "1"]}), _landed(spark, files)).collect()
    assert [(r["dataset"], r["rows"], r["baseline"]) for r in rows if r["dataset"] == "pays"] == [("pays", 2, None)]
    weekly = {(r["landing_day"] - first).days // 7: (r["rows"], r["baseline"], r["alarm"])
              for r in rows if r["dataset"] == "taps" and (r["landing_day"] - first).days % 7 == 0}
    assert weekly == {0: (10, None, None), 1: (12, None, None), 2: (11, 11.0, None), 3: (30, 11.0, "high"), 4: (4, 11.5, "low"),
                      5: (0, 11.5, "low"), 6: (11, 7.5, None)}
    assert sum(r["dataset"] == "taps" for r in rows) == 43


def test_partner_files(spark, tmp_path):
    landing = _landed(spark, {
        ("a", "dt=2031-03-10/months"): ["pay_date,total,user_id,value_prop,x", "03/05/2031,1.5,7,loan,1", "03/09/2031,,,,", "02/30/2031,1,1,a,", "pending,1,1,a,"],
        ("b", "dt=2031-03-10/days"): ["value_prop,user_id,total,pay_date", "a,1,2,05/03/2031", "a,x,2,2031/03/05", "a,1,$2,05.03.2031", "a,1,2,05-03-2031"],
        ("b", "dt=2031-03-10/short"): ["pay_date,total", "2031-03-05,1"],
    }).withColumnRenamed("dataset", "partner")
    rows = {(r["file"].split("/")[1], r["line_no"]): tuple(r)[3:] for r in load_partner_files(landing, PAYS, str(tmp_path)).collect()}
    day, none = dt.date(2031, 3, 5), (None,) * 4
    assert rows == {
        ("months", 2): (day, 1.5, 7, "loan", None), ("months", 3): (dt.date(2031, 3, 9), None, None, None, None),
        ("months", 4): (*none, "bad_pay_date"), ("months", 5): (*none, "bad_pay_date"),
        ("days", 2): (day, 2.0, 1, "a", None), ("days", 3): (*none, "bad_user_id"), ("days", 4): (*none, "bad_total"), ("days", 5): (day, 2.0, 1, "a", None),
        ("short", 2): (*none, "missing_column")}
    assert spark.read.parquet(f"{tmp_path}/loaded").count() == 4
    assert {r["line"] for r in spark.read.parquet(f"{tmp_path}/rejected").collect()} >= {"pending,1,1,a,", "2031-03-05,1"}


def test_proposed_contracts(spark):
    csv = _landed(spark, {("shop", f"f{i}"): ["b,a,never", *["yes,2031-01-02,"] * 19, "maybe,2031-01-02 10:00:00,"] for i in range(10)}
                  | {("shop", "f10"): ["a,b,never,rare", "2031-01-02,no,,1"]})
    line = '{"when": "2031-01-02T10:00:00Z", "at": {"n": 2.5, "name": "x", "deep": {"z": 1}}, "flag": %s, "empty": {}}'
    json = _landed(spark, {("seen", "g1"): [line % "0", line % "true", "", "nothing"], ("seen", "g2"): [line % "null"]})
    catalog = propose_contracts(csv, json)
    assert all(r["ok"] for r in contract_check(catalog).collect())
    found = load_contracts(catalog)
    assert found["shop"].raw_columns == (("a", "date"), ("b", "boolean"), ("never", "string"))
    assert found["seen"].raw_columns == (("at", "struct<deep:string,n:double,name:string>"), ("empty", "string"), ("flag", "boolean"), ("when", "date"))
    assert found["seen"].flat_names == ["deep", "n", "name", "empty", "flag", "when"]
