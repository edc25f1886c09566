"""CSV exports read back with nothing lost, on rows made up for the tests."""

import datetime as dt

from tapline.plans import pipeline

OFFERS = ["plain", " spaces ", "", None, 'a "quote"', "comma, and\nbreak", "back\\slash", "null", "Été ", '"']


def test_csv_export_reads_back(spark, tmp_path):
    rows = [(dt.date(2031, 1, 2) if i % 2 else None, i, offer, None if i == 3 else i, 1, 0, i % 2 == 0, 0, -7) for i, offer in enumerate(OFFERS)]
    stored = pipeline.export_features(spark.createDataFrame(rows, pipeline.FEATURE_SCHEMA), str(tmp_path))
    back = pipeline.read_csv_export(spark, str(tmp_path))
    assert sorted(map(str, back.collect())) == sorted(map(str, stored.collect()))

