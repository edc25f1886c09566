import datetime as dt

from tapline.operators.features import weekly_features
from tapline.operators.weeks import choose_history

PRINTS = "day date, event_data struct<position:bigint,value_prop:string>, user_id bigint"
TAPS = PRINTS
PAYS = "pay_date date, total double, user_id bigint, value_prop string"


def _tables(spark, prints, taps, pays):
    return {"prints": spark.createDataFrame(prints, PRINTS),
            "taps": spark.createDataFrame(taps, TAPS),
            "pays": spark.createDataFrame(pays, PAYS)}


def test_only_week_is_its_own_history(spark):
    monday = dt.date(2031, 6, 2)
    thursday = monday + dt.timedelta(days=3)
    prints = [(monday, (4, "bike_loan"), 11), (thursday, (4, "bike_loan"), 11), (thursday, (5, "pet_cover"), 12)]
    taps = [(thursday, (4, "bike_loan"), 11), (thursday, (5, "pet_cover"), 13)]
    pays = [(monday, 40.5, 12, "pet_cover"), (thursday, 3.25, 12, "pet_cover")]
    got = sorted((r.user_id, r.cantidad_vistas, r.cantidad_taps, r.hizo_click, r.cantidad_pagos, r.total_pagos)
                 for r in weekly_features(_tables(spark, prints, taps, pays)).collect())
    assert got == [(11, 2, 1, True, 0, 0), (11, 2, 1, True, 0, 0), (12, 1, 0, False, 2, 43)]


def test_history_rules():
    w = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(9)]
    assert choose_history(w[:5], False) == tuple(w[1:4])          # five weeks
    assert choose_history([w[0], w[1], w[4], w[8]], False) == (w[0], w[1], w[4])  # gaps
    assert choose_history(w[:3], False) == tuple(w[:3])           # three weeks include latest
    assert choose_history(w[:3], True) == tuple(w[:2])            # null date is the oldest week


def test_truncation_refund_duplicates_null_key(spark):
    d = dt.date(2024, 1, 8)
    prints = [(d, (0, "a"), 1), (d, (0, "a"), 1), (d, (1, "b"), 2), (d, (2, "c"), None)]
    pays = [(d, 7.60, 1, "a"), (d, 7.60, 1, "a"), (d, -7.9, 2, "b"), (d, None, 2, "b")]
    out = weekly_features(_tables(spark, prints, [], pays)).collect()
    assert len(out) == 4  # exact copies give copies
    by = {}
    for r in out:
        by.setdefault((r.user_id, r.value_prop), []).append(r)
    assert all(r.total_pagos == 15 and r.cantidad_pagos == 2 for r in by[(1, "a")])
    assert by[(2, "b")][0].total_pagos == -7 and by[(2, "b")][0].cantidad_pagos == 2
    assert by[(None, "c")][0].cantidad_vistas == 0  # null keys never match


def test_current_tap_only(spark):
    w = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(5)]
    prints = [(x, (0, "a"), 1) for x in w]
    taps = [(w[4], (0, "a"), 1)] + [(x, (0, "z"), 9) for x in w[:4]]
    out = weekly_features(_tables(spark, prints, taps, [])).collect()
    assert len(out) == 1 and out[0].hizo_click is False and out[0].cantidad_vistas == 3
