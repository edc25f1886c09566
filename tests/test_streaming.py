import datetime as dt
from decimal import Decimal

from tapline.streaming import jobs
from test_features import _tables

MONDAY = dt.date(2031, 6, 2)


def _write(spark, folder, part, prints, taps=(), pays=()):
    for name, rows in _tables(spark, list(prints), list(taps), list(pays)).items():
        rows.write.parquet(f"{folder}/{name}{part}.parquet")


def test_late_rows_add_only_their_own_groups(spark, tmp_path):
    folder = str(tmp_path)
    _write(spark, folder, "", [])
    assert jobs.streaming_offer_week_summary(spark, folder).count() == 0
    assert jobs.streaming_weekly_counts(spark, folder).count() == 0

    _write(spark, folder, "_1", [(MONDAY, (0, "a"), user) for user in range(50)] * 2, [(MONDAY, (0, "a"), 1)])
    jobs.streaming_offer_week_summary(spark, folder)
    _write(spark, folder, "_2", [(MONDAY, (1, "a"), 7)], pays=[(MONDAY, 2.5, 7, "a")])
    for _ in range(2):  # a restart without new rows changes nothing
        (row,) = jobs.streaming_offer_week_summary(spark, folder).collect()
        assert row[:7] == ("a", MONDAY, 101, 1, 1, 50, Decimal("2.50"))

    batches = spark.read.parquet(jobs._root(spark, "offer_week_summary", folder) + "/grain_batches")
    assert sorted(r["count"] for r in batches.groupBy("batch_id").count().collect()) == [2, 51]
    assert [r[1:] for r in jobs.streaming_weekly_counts(spark, folder).orderBy("table_name").collect()] == [
        (MONDAY, 1, 1, 1), (MONDAY, 101, 50, 1), (MONDAY, 1, 1, 1)]
