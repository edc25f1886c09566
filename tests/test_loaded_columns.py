"""Column checks of loaded tables and the gate, on landed lines made up for the tests."""

import datetime as dt

from tapline.contracts import load_contracts
from tapline.plans import checks, pipeline

JSON = "line_id bigint, dataset string, file string, line_no int, line string"
CSV = "line_id bigint, file string, line_no int, line string"
CATALOG = ("dataset string, run_order int, format string, stage string, ordinal int, column_name string, "
           "declared_type string, allow_new_columns boolean")


def _contracts(spark, flat):
    rows = [("pays", 1, "csv", "raw", i, n, t, True) for i, (n, t) in
            enumerate([("pay_date", "date"), ("total", "double"), ("user_id", "bigint"), ("value_prop", "string")], 1)]
    for order, name in ((2, "taps"), (3, "prints")):
        rows += [(name, order, "ndjson", "raw", i, n, t, False) for i, (n, t) in
                 enumerate([("day", "date"), ("event_data", "struct<position:bigint,value_prop:string>"), ("user_id", "bigint")], 1)]
        rows += [(name, order, "ndjson", "flat", i, n, "string", False) for i, n in enumerate(flat[name], 1)]
    return load_contracts(spark.createDataFrame(rows, CATALOG))


def _landing(spark, contracts, extra=()):
    line = '{"day": "2031-03-04", "event_data": {"position": 2, "value_prop": "x"}, "user_id": %d}'
    events = [(i, name, f"raw/{name}/dt=2031-03-05/a.json", 1, line % i) for i, name in enumerate(("taps", "prints"))]
    sales = ["pay_date,total,user_id,value_prop", "2031-03-04,1.5,7,x", ""]
    csv = [(i, "raw/pays/dt=2031-03-05/a.csv", i + 1, text) for i, text in enumerate(sales)]
    return pipeline.Landing(spark.createDataFrame(csv, CSV), spark.createDataFrame([*events, *extra], JSON), contracts)


def test_flat_reports_see_the_loaded_columns(spark, tmp_path):
    usual = ["day", "position", "value_prop", "user_id"]
    contracts = _contracts(spark, {"taps": [*usual, "shop"], "prints": ["slot"]})
    landing = _landing(spark, contracts)
    got = {r["dataset"]: r for r in checks.flat_report(spark, landing.csv, landing.json, contracts, str(tmp_path)).collect()}
    assert (got["taps"]["failure"], got["taps"]["missing_columns"], got["taps"]["rows"]) == ("missing", ["shop"], 1)
    assert (got["prints"]["failure"], got["prints"]["new_columns"], got["prints"]["missing_columns"]) == ("both", usual, ["slot"])
    generic = {r["dataset"]: r for r in checks.flat_report_generic(spark, landing.csv, landing.json, contracts).collect()}
    assert generic["pays"]["new_columns"] == ["pay_date", "total", "user_id", "value_prop"]
    assert not generic["prints"]["ok"] and generic["taps"]["missing_columns"] == ["shop"]


def test_gate(spark, tmp_path):
    usual = ["day", "position", "value_prop", "user_id"]
    contracts = _contracts(spark, {"taps": usual, "prints": usual})
    rows = pipeline.gated_load(spark, _landing(spark, contracts), str(tmp_path)).collect()
    day = dt.date(2031, 3, 4)
    assert {(r["dataset"], r["day"], r["position"], r["value_prop"], r["user_id"], r["total"]) for r in rows} == {
        ("pays", day, None, "x", 7, 1.5), ("taps", day, 2, "x", 0, None), ("prints", day, 2, "x", 1, None)}
    assert len(rows) == 3  # the empty line is no row

    # A nested value passes the raw checks but can't be loaded.
    bad = (9, "prints", "raw/prints/dt=2031-03-06/b.json", 1, '{"day": "2031-03-04", "event_data": {"position": "x"}, "user_id": 1}')
    for window, stage in (((None, None), "load"), ((dt.date(2031, 4, 1), None), "raw")):
        try:
            pipeline.gated_load(spark, _landing(spark, contracts, [bad]), str(tmp_path), *window)
            raise AssertionError("no failure")
        except pipeline.GateFailure as failure:
            assert failure.stage == stage and failure.dataset == ("prints" if stage == "load" else "pays")
