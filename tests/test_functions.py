from pyspark.sql import functions as F

from tapline.functions.csv_fields import split_csv_line
from tapline.functions.json_lines import entry_of, nested_column, with_json_facts, with_nested_facts
from tapline.functions.tokens import csv_token_valid, json_value_valid


def test_csv_split(spark):
    cases = {
        'x,,"y"': ["x", None, "y"],
        '"a,b",c': ["a,b", "c"],
        '"he said ""hi""",2': ['he said "hi"', "2"],
        '"",x': ["", "x"],
        "ab\"c,d": ['ab"c', "d"],
        " 12 ,x": [" 12 ", "x"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", split_csv_line(F.col("line")).alias("f")).collect()}
    assert got == cases


def test_json_facts(spark):
    lines = ['{"a": 1}', '  ', '[1]', 'notjson', '{"a": 1} trailing', '{"a": NaN}',
             '{"a": 1, "a": "two"}', '{"a": 1.0}', 'null', '{"a": true}', '{"a": 1}] trailing', '1]', '1, 2', '"x"',
             '{"a": {"b": 1, "b": 2}}', '{"a": 1', '{"a": 1}, {"b": 2}', '{}']
    df = with_json_facts(spark.createDataFrame([(x,) for x in lines], "line string"), "line")
    e = entry_of(F.col("entries"), "a")
    got = {r.line: (r.status, r.kind, r.text)
           for r in df.select("line", "status", e["kind"].alias("kind"), e["text"].alias("text")).collect()}
    assert got['{"a": 1}'] == ("object", "integer", "1")
    assert got["  "][0] == "blank"
    assert got["[1]"][0] == "not_object"
    assert got["null"][0] == "not_object"
    assert got["notjson"][0] == "malformed"
    assert got['{"a": 1} trailing'][0] == "malformed"
    assert got['{"a": NaN}'][:2] == ("object", "number")
    assert got['{"a": 1, "a": "two"}'] == ("object", "string", "two")
    assert got['{"a": 1.0}'][:2] == ("object", "number")
    assert got['{"a": true}'][:2] == ("object", "boolean")
    assert {got[x][0] for x in ('{"a": 1}] trailing', '1]', '1, 2', '{"a": 1', '{"a": 1}, {"b": 2}')} == {"malformed"}
    assert got['"x"'][0] == "not_object" and got["{}"] == ("object", None, None)
    assert got['{"a": {"b": 1, "b": 2}}'][:2] == ("object", "object")


def test_nested_json_facts(spark):
    lines = ['{"a": {"b": NaN, "c": 1.50, "b": "x"}}', '{"a": {"b": NaN}}', '{"a": {}}', '{"a": 3}', None, '{"a": "\\ud800"}', "[" * 100_000]
    df = with_nested_facts(with_json_facts(spark.createDataFrame([(x,) for x in lines], "line string"), "line"), "a")
    got = [(r.status, r.fields and [tuple(f) for f in r.fields]) for r in df.select("status", F.col(nested_column("a")).alias("fields")).collect()]
    assert got == [("object", [("b", "string", "x"), ("c", "number", "1.50")]), ("object", [("b", "number", "NaN")]),
                   ("object", []), ("object", None), ("blank", None), ("object", None), ("malformed", None)]


def test_csv_tokens(spark):
    rows = [("12", "integer", True), (" 12", "integer", False), ("1.", "float", True),
            (".5", "float", True), ("NaN", "float", False), ("inf", "float", False),
            ("Yes", "boolean", True), ("maybe", "boolean", False), ("2024-02-29", "date", True),
            ("2025-02-29", "date", False), ("19/03/2025", "date", False), (None, "integer", True),
            ("$12.50", "float", False), ("12,50", "float", False)]
    df = spark.createDataFrame(rows, "t string, fam string, want boolean")
    for fam in {r[1] for r in rows}:
        sub = df.where(F.col("fam") == fam)
        got = sub.select("want", csv_token_valid(F.col("t"), fam).alias("got")).collect()
        assert all(r.want == r.got for r in got), fam


def test_json_values(spark):
    # Built from the grammar: (kind, text, family, valid).
    rows = [("null", None, family, True) for family in ("integer", "float", "boolean", "date")]
    for digits in ("7", "0042", "905" * 9):
        rows += [("integer", digits, "integer", True), ("number", f"{digits}.5", "integer", False),
                 ("number", f"{digits}.5", "float", True), ("string", f"{digits}..5", "float", False)]
        for sign in ("", "+", "-"):
            rows += [("string", f"\t{sign}{digits} ", "integer", True), ("string", f"{sign}{digits}k", "integer", False),
                     ("string", f"{sign}{digits}.25E-3", "float", True)]
    for day, exists in (("2032-02-29", True), ("2031-04-31", False)):
        rows += [("string", day + time, "date", exists) for time in ("", "T06:45:10Z", "T06:45:10+02:30")]
    rows += [("string", "Yes", "boolean", True), ("string", "perhaps", "boolean", False),
             ("integer", "20320229", "date", False)]
    df = spark.createDataFrame(rows, "kind string, text string, fam string, want boolean")
    for fam in {r[2] for r in rows}:
        got = (df.where(F.col("fam") == fam)
               .select("kind", "text", "want",
                       json_value_valid(F.col("kind"), F.col("text"), fam).alias("got")).collect())
        assert all(r.want == r.got for r in got), [r for r in got if r.want != r.got]
