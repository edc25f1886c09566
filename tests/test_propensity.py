import datetime as dt

from pyspark.sql import functions as F

from tapline.operators.propensity import click_propensity
from test_features import _tables

MONDAY = dt.date(2031, 6, 2)


def _day(n):
    return MONDAY + dt.timedelta(days=n)


def test_past_impressions_that_look_alike_are_stored_once(spark, tmp_path):
    prints = [(_day(week * 7), (slot, "pet_cover"), user) for week in range(2) for slot in range(2) for user in range(300)]
    taps = [(day, event, user) for day, event, user in prints if user % 3 == 0 and event[0] == 0]
    newest = [(_day(14), (0, "pet_cover"), user) for user in range(4)] + [(_day(15), (1, None), None)] * 3
    path = f"{tmp_path}/described"
    scored = click_propensity(_tables(spark, prints + newest + [(None, (0, "a"), 1)], taps, []), path)
    rows = [(r.day, r.position, r.value_prop, r.user_id) for r in scored.collect()]
    assert sorted(rows, key=str) == sorted([(day, *event, user) for day, event, user in newest], key=str)
    scores = {r.user_id: r.score for r in scored.collect()}
    assert scores[0] == scores[3] > scores[1] == scores[2]

    past = spark.read.parquet(path).where(F.col("week") < F.lit(_day(14)))
    assert past.agg(F.sum("n"), F.sum("clicks")).first() == (1200, 200)
    assert past.count() == 6  # the second week tells users with a tap from others
