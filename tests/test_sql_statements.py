"""Each query with a stored SQL statement returns what the statement says,
on the smallest folder of the test tables."""

import collections
import decimal
import math

import duckdb
import pytest

from tapline import sql_statements
from tapline.plans import runs

TABLES = ["prints", "taps", "pays", "landing_json", "landing_csv", "schema_catalog"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", [n for n in sql_statements.available() if hasattr(runs, n)])
def test_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    df = getattr(runs, name)(spark, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.execute(sql_statements.statement(name))
    assert df.columns == [d[0] for d in res.description]
    want = collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    assert got == want
