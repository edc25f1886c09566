"""What runs leave behind for the next one; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tapline.operators.features import weekly_features
from tapline.plans import ingest, pipeline, runs

JSON = "line_id bigint, dataset string, file string, line_no int, line string"


def _lines(spark, day, texts):
    return spark.createDataFrame([(i + 100 * day, "taps", f"raw/taps/dt=2031-03-0{day}/a.json", i, t) for i, t in enumerate(texts, 1)], JSON)


def test_quarantine_keeps_earlier_days(spark, data_dir, tmp_path):
    contracts = runs._landing(spark, f"{data_dir}/sf0.001")[2]
    good, bad = '{"day": "2031-03-01", "user_id": 5}', "[]"

    def stored(name):
        return sorted((r["landing_day"].day, r["line_id"]) for r in spark.read.parquet(f"{tmp_path}/{name}/ndjson").collect())

    for day, texts in ((1, [good, bad, good]), (2, [good, bad]), (1, [good, good])):
        ingest.quarantine_ndjson(_lines(spark, day, texts), contracts, str(tmp_path))
    assert stored("prepared_lines") == [(1, 101), (1, 102), (2, 201)]
    assert stored("quarantine") == [(2, 202)]  # the bad line of the first day was mended


def test_status_of_every_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for window, ok in (((dt.date(1999, 1, 1), dt.date(1999, 1, 2)), False), ((dt.date(2025, 4, 10), dt.date(2025, 4, 11)), True)):
        runs.gated_load(spark, folder, *window)
        status = spark.read.schema("ok boolean, dataset string, stage string").json(f"{runs.output_root(spark)}/run_status").collect()
        assert [tuple(r) for r in status] == [(ok, None if ok else "pays", None if ok else "raw")]


def test_prepared_tables_give_the_same_features(spark, tmp_path):
    rows = [(dt.date(2031, 1, 6) + dt.timedelta(weeks=w), (1, "x"), 7) for w in range(7) for _ in range(w + 1)]
    events = "day date, event_data struct<position:bigint,value_prop:string>, user_id bigint"
    for undated in ([], [(None, (1, "x"), 7)]):
        for first in (0, 12):  # seven observed weeks, and three
            seen = spark.createDataFrame(rows[first and 15:] + undated, events)
            pays = seen.select(F.col("day").alias("pay_date"), F.lit(2.5).alias("total"), "user_id", F.col("event_data.value_prop").alias("value_prop"))
            tables = {"prints": seen, "taps": seen, "pays": pays}
            prepared = pipeline.prepare_tables(tables, str(tmp_path))
            assert prepared["taps"].count() <= tables["taps"].count()
            assert sorted(map(str, weekly_features(prepared).collect())) == sorted(map(str, weekly_features(tables).collect()))
