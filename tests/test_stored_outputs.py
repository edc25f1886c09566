import datetime as dt

from pyspark.sql import functions as F

from tapline.operators import landing_views
from tapline.plans import pipeline
from tapline.sources import sinks
from test_validation import PAYS, PRINTS, _csv, _json


def test_rerun_replaces_its_own_date_only(spark, tmp_path):
    rows = spark.range(3).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in spark.createDataFrame([], pipeline.FEATURE_SCHEMA).schema])
    first, second = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
    pipeline.dated_export(rows, str(tmp_path), first)
    both = pipeline.dated_export(rows.limit(2), str(tmp_path), second).collect()
    assert {r.run_date: r.rows for r in both} == {first: 3, second: 2}
    left = pipeline.dated_export(rows.limit(0), str(tmp_path), second).collect()
    assert {r.run_date: r.rows for r in left} == {first: 3}


def test_replaced_table_keeps_no_earlier_partition(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.range(4).select((F.col("id") % 2).alias("part"), "id")
    assert sinks.replace(rows, path, ["part"]).columns == ["part", "id"]
    assert {r.id for r in sinks.replace(rows.where("part = 1"), path, ["part"]).collect()} == {1, 3}
    assert sinks.replace(rows.limit(0), path, ["part"]).count() == 0


def test_ids_beyond_their_type_are_quarantined(spark):
    # Landed lines made up for the test.
    lines = ['{"user_id": 12}', '{"user_id": 12345678901234567890}', '{"user_id": "-99999999999999999999"}',
             '{"event_data": {"position": 12345678901234567890}}', '{"user_id": null}']
    rows = landing_views.ndjson_quarantine(_json(spark, {"raw/prints/dt=2025-03-03/a.json": lines}), {"prints": PRINTS})
    assert [r.reason for r in rows.orderBy("line_id").collect()] == [None, "bad_user_id", "bad_user_id", "bad_event_data", None]
    lines = ["pay_date,total,user_id,value_prop", "2025-03-03,1,12345678901234567890,x", "2025-03-03,1,7,x"]
    rows = landing_views.csv_quarantine(_csv(spark, {"raw/pays/dt=2025-03-03/a.csv": lines}), PAYS)
    assert [r.reason for r in rows.orderBy("line_id").collect()] == ["bad_user_id", None]
