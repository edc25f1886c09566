import datetime as dt

from pyspark.sql import functions as F

from tapline.operators.attribution import payment_attribution
from tapline.operators.drift import feature_drift
from tapline.operators.features import weekly_features
from tapline.plans import reconciliation
from tapline.sources import sinks
from test_features import _tables
from test_validation import PAYS, PRINTS, _csv, _json

DAY = dt.date(2031, 6, 2)


def _day(n):
    return DAY + dt.timedelta(days=n)


def test_last_tap_wins_over_newer_impression(spark):
    prints = [(_day(20), (0, "pet_cover"), 1), (_day(20), (0, "pet_cover"), 2), (None, (0, "pet_cover"), 3)]
    taps = [(_day(1), (0, "pet_cover"), 1), (_day(3), (0, "pet_cover"), 1), (_day(3), (0, "pet_cover"), 1),
            (_day(22), (0, "pet_cover"), 1), (_day(0), (0, "bike_loan"), 4)]
    pays = [(_day(21), 5.0, 1, "pet_cover"), (_day(21), 5.0, 1, "pet_cover"), (_day(20), None, 2, "pet_cover"),
            (_day(21), 1.0, 3, "pet_cover"), (_day(21), 1.0, 4, "bike_loan"), (_day(22), 1.0, 4, "bike_loan"),
            (None, 1.0, 1, "pet_cover"), (_day(21), 1.0, None, "pet_cover"), (_day(21), 1.0, 1, "Pet_cover")]
    got = [(r.user_id, r.touch, r.touch_day, r.lag_days)
           for r in payment_attribution(_tables(spark, prints, taps, pays)).collect()]
    want = [(1, "tap", _day(3), 18)] * 2 + [(2, "print", _day(20), 0), (4, "tap", _day(0), 21)]
    want += [(u, "none", None, None) for u in (3, 4, 1, None, 1)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_heavy_key_beside_many_light_ones(spark):
    # One account with half of all impressions, 1,500 with one each.
    prints = [(DAY, (0, "pet_cover"), 7)] * 1500 + [(DAY, (0, "pet_cover"), 100 + i) for i in range(1500)]
    out = weekly_features(_tables(spark, prints, [(DAY, (0, "pet_cover"), 101)], []))
    got = {(r.user_id, r.cantidad_vistas, r.cantidad_taps): r["count"]
           for r in out.groupBy("user_id", "cantidad_vistas", "cantidad_taps").count().collect()}
    assert got == {(7, 1500, 0): 1500, (101, 1, 1): 1} | {(100 + i, 1, 0): 1 for i in range(1500) if i != 1}


def test_distance_between_weeks(spark):
    weeks = {_day(0): [0, 0, 5000, 12], _day(14): [12, 12], _day(21): [99999, 12345, 70000]}
    rows = [(w, v, 1, v > 12, 0, -v) for w, values in weeks.items() for v in values]
    df = spark.createDataFrame(rows, "anchor_week date, cantidad_vistas bigint, cantidad_taps bigint, "
                                     "hizo_click boolean, cantidad_pagos bigint, total_pagos bigint")
    got = {(r.anchor_week, r.feature): r for r in feature_drift(df).collect()}
    assert len(got) == 10
    for week, before in ((_day(14), _day(0)), (_day(21), _day(14))):
        for feature, change in (("cantidad_vistas", lambda v: v), ("hizo_click", lambda v: int(v > 12)),
                                ("cantidad_taps", lambda v: 1), ("total_pagos", lambda v: -v)):
            new, old = [[change(v) for v in weeks[w]] for w in (week, before)]
            want = max(abs(sum(v <= x for v in new) / len(new) - sum(v <= x for v in old) / len(old)) for x in new + old)
            row = got[week, feature]
            assert (row.prev_week, row.rows, row.prev_rows) == (before, len(new), len(old))
            assert abs(row.distance - want) < 1e-12 and abs(row.mean - sum(new) / len(new)) < 1e-9
    assert feature_drift(df.where(F.col("anchor_week") == DAY)).count() == 0


def test_drift_reads_features_once(spark, tmp_path):
    rows = [(_day(7 * (i % 3)), i % 5, i % 2, i % 2 > 0, 0, i % 4) for i in range(600)]
    df = spark.createDataFrame(rows, "anchor_week date, cantidad_vistas bigint, cantidad_taps bigint, "
                                     "hizo_click boolean, cantidad_pagos bigint, total_pagos bigint")
    features = sinks.replace(df, str(tmp_path / "features"))
    drift = feature_drift(features, str(tmp_path / "values"))
    assert {file.split("/")[-2] for file in drift.inputFiles()} == {"values"}
    assert sorted(drift.collect()) == sorted(feature_drift(features).collect())


def test_lines_of_each_file_are_accounted_for(spark, tmp_path):
    # Landed lines made up for the test: five weeks of impressions, one bad and one undated line.
    lines = [f'{{"day": "{_day(7 * i)}", "user_id": 1}}' for i in range(5)]
    landed = _json(spark, {"raw/prints/dt=2031-07-01/a.json": [*lines, "oops", '{"user_id": 2}', " "],
                           "raw/prints/dt=2031-07-01/b.json": [""]})
    pays = _csv(spark, {"raw/pays/dt=2031-07-01/c.csv": ["pay_date,total,user_id,value_prop", "2031-06-02,1,1,x", "2031-06-02,1,z,x"]})
    counts = sinks.replace(reconciliation.daily_line_counts(pays, landed, {"pays": PAYS, "prints": PRINTS}), str(tmp_path / "counts"))
    got = {r.file.split("/")[-1]: tuple(r)[2:] for r in reconciliation.reconcile(counts).collect()}
    assert got == {"a.json": (7, 1, 6, 1, 1, 3, 2), "b.json": (0,) * 7, "c.csv": (2, 1, 1, 0, 0, 1, 0)}
