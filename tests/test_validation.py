from tapline.contracts import Contract
from tapline.operators import quality

PAYS = Contract("pays", 1, "csv", True, (("pay_date", "date"), ("total", "double"),
                                          ("user_id", "bigint"), ("value_prop", "string")))
PRINTS = Contract("prints", 3, "ndjson", True,
                  (("day", "date"), ("event_data", "struct<position:bigint,value_prop:string>"),
                   ("user_id", "bigint")),
                  (("day", "date"), ("position", "bigint"), ("value_prop", "string"),
                   ("user_id", "bigint")))


def _csv(spark, files):
    rows, i = [], 0
    for f, lines in files.items():
        for n, line in enumerate(lines, 1):
            i += 1
            rows.append((i, f, n, line))
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no int, line string")


def _json(spark, files):
    rows, i = [], 0
    for f, lines in files.items():
        for n, line in enumerate(lines, 1):
            i += 1
            rows.append((i, "prints", f, n, line))
    return spark.createDataFrame(rows, "line_id bigint, dataset string, file string, line_no int, line string")


def test_csv_report(spark):
    # Made-up landed files: a clean one, a reordered header, bad tokens, a missing column.
    files = {
        "raw/pays/dt=2025-03-03/a.csv": ["pay_date,total,user_id,value_prop", "2025-03-03,1.5,7,x"],
        "raw/pays/dt=2025-03-04/b.csv": ["user_id,value_prop,pay_date,total", '8,"a,b",2025-03-04,2.'],
        "raw/pays/dt=2025-03-05/c.csv": ["pay_date,total,user_id,value_prop",
                                         "19/03/2025,$1,7,x", "2025-03-05,1, 7,x"],
        "raw/pays/dt=2025-03-06/d.csv": ["pay_date,total,user_id"],
    }
    got = {r.file.split("/")[-1]: r for r in quality.raw_report_csv(_csv(spark, files), PAYS).collect()}
    assert got["a.csv"].ok and got["a.csv"].rows == 1
    assert got["b.csv"].ok
    assert got["c.csv"].wrong_types == ["pay_date", "total", "user_id"] and not got["c.csv"].ok
    assert got["d.csv"].missing_columns == ["value_prop"] and got["d.csv"].rows == 0


def test_ndjson_report(spark):
    files = {
        "raw/prints/dt=2025-03-03/a.json": [
            '{"day": "2025-03-03", "event_data": {"position": "x", "value_prop": "q"}, "user_id": " 12 "}',
            "", "[1]", "notjson", '{"day": "2025-03-03T10:00:00Z", "event_data": null, "user_id": true}'],
        "raw/prints/dt=2025-03-04/b.json": [
            '{"day": 20250304, "event_data": {}, "user_id": 123.0, "extra": 1}'],
    }
    got = {r.file.split("/")[-1]: r
           for r in quality.raw_report_ndjson(_json(spark, files), {"prints": PRINTS}).collect()}
    a, b = got["a.json"], got["b.json"]
    assert a.rows == 4 and a.ok and a.source_columns == ["day", "event_data", "user_id"]
    assert b.wrong_types == ["day", "user_id"] and b.new_columns == ["extra"] and not b.ok
