import datetime as dt

from pyspark.sql import functions as F

from tapline.operators.approx import heavy_user_counters, heavy_users
from tapline.operators.ranking import offer_ranking
from tapline.operators.reach import span_reach, weekly_sketches
from test_features import _tables

MONDAY = dt.date(2031, 6, 2)


def _day(n):
    return MONDAY + dt.timedelta(days=n)


def test_returning_users_count_once_in_a_span(spark):
    prints = [(_day(0), (0, "pet_cover"), user) for user in range(2000)]
    prints += [(_day(20), (0, "pet_cover"), user) for user in range(1000, 3000)] * 2
    prints += [(_day(8), (0, "bike_loan"), 1), (_day(9), None, None), (None, (0, "bike_loan"), 5)]
    sketches = weekly_sketches(_tables(spark, prints, [], [])["prints"])

    def reached(**last):
        return {(r.value_prop, r.first_week): r.users_estimate for r in span_reach(sketches, **last).collect()}

    want = {("pet_cover", _day(0)): 3000, ("pet_cover", _day(7)): 2000, ("pet_cover", _day(14)): 2000,
            ("bike_loan", _day(0)): 1, ("bike_loan", _day(7)): 1, (None, _day(0)): 0, (None, _day(7)): 0}
    got = reached()
    assert got.keys() == want.keys()
    assert all(abs(got[key] - users) <= 0.05 * users for key, users in want.items())
    assert reached(last_week=_day(7)).keys() == {k for k in want if k != ("pet_cover", _day(7)) and k[1] <= _day(7)}
    assert span_reach(sketches.limit(0)).count() == 0


def test_own_taps_rank_before_popular_offers(spark):
    prints = [(_day(0), (0, offer), user) for user in (1, 2) for offer in ("a", "b", "c", "d")]
    prints += [(_day(1), None, 3), (_day(1), (0, "a"), None), (_day(7), (0, "new"), 4)]
    taps = [(_day(0), (0, "d"), 1), *[(_day(0), (0, "b"), 2)] * 3, (_day(0), (0, "unseen"), 1),
            (_day(1), (0, "a"), 9), *[(_day(7), (0, "c"), 1)] * 9]
    ranked = offer_ranking(_tables(spark, prints, taps, []))
    got = {r.user_id: r.offers for r in ranked.orderBy("rank").groupBy("user_id")
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "value_prop"))), lambda x: x.value_prop).alias("offers")).collect()}
    assert got == {1: ["d", "b", "a"], 2: ["b", "a", "d"], 3: ["b", "a", "d"]}
    assert offer_ranking(_tables(spark, [], [], [])).count() == 0


def test_heavy_users_of_each_table(spark):
    prints = [(MONDAY, (0, "a"), user) for user in range(3000)] + [(MONDAY, None, 7)] * 60 + [(MONDAY, None, None)] * 900
    taps = [(MONDAY, (0, "a"), 7), (MONDAY, (0, "a"), 8), (None, None, 8)]
    found = heavy_users(heavy_user_counters(_tables(spark, prints, taps, [])))
    got = {(r.table_name, r.user_id): r.est_rows for r in found.collect()}
    assert got.keys() == {("prints", 7), ("taps", 7), ("taps", 8)}
    assert 57 <= got["prints", 7] <= 61 and got["taps", 8] == 2
