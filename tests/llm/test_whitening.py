"""Whitened vectors against numpy, on rows made up for the tests."""

import numpy as np
import pytest

from tapline.llm.whitening import LARGEST, whiten_vectors

SCHEMA = "vec_id bigint, vector array<bigint>, weight string, n int"


def _vectors():
    rng = np.random.default_rng(5)
    x = np.rint(rng.normal(0, 9, (80, 6)) @ rng.normal(0, 1, (6, 6))).astype(int) + 1_000_000
    x[40:] = x[7]  # half of the rows are one vector
    return x


@pytest.mark.parametrize("count_copies", [False, True])
def test_equals_plain_whitening(spark, count_copies):
    x = _vectors()
    rows = [(i, v, "other column", 1) for i, v in enumerate(x.tolist())]
    odd = [(900, None, None, None), (901, [], None, None), (902, [1, None, 3, 4, 5, 6], None, None),
           (903, [LARGEST + 1] * 6, None, None), (None, x[0].tolist(), None, None), (0, x[0].tolist(), None, None)]
    got = {}
    for row in whiten_vectors(spark.createDataFrame(rows + odd, SCHEMA), 4, count_copies).collect():
        got.setdefault(row["vec_id"], []).append(row)
    assert set(got) == {None, *range(80)} and len(got[0]) == 2

    fit = np.vstack([x, x[:1], x[:1]]) if count_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    for i in range(80):
        row = got[i][0]
        assert row["n"] == n
        assert row["deviation"] == int(((n * x[i] - sums) ** 2).sum())
        np.testing.assert_allclose(np.abs(row["whitened"]), np.abs((x[i] - sums / n) @ axes[:, :4] / np.sqrt(values[:4])), atol=1e-8)
        np.testing.assert_allclose(row["explained"], values[:4] / values.sum())
        assert row["identity_error"] < 1e-9


def test_degenerate_tables(spark):
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    equal = whiten_vectors(spark.createDataFrame([(1, [5, 6], "", 0), (2, [5, 6], "", 0)], SCHEMA)).collect()
    assert [r["deviation"] for r in equal] == [0, 0] and np.isnan(equal[0]["whitened"]).all()
    # Lengths are fitted apart; the second entry never varies.
    mixed = whiten_vectors(spark.createDataFrame([(1, [1, 7], "", 0), (2, [3, 7], "", 0), (3, [1], "", 0), (4, [LARGEST], "", 0)], SCHEMA))
    rows = {r["vec_id"]: r for r in mixed.collect()}
    assert abs(rows[1]["whitened"][0]) == pytest.approx(1) and np.isnan(rows[1]["whitened"][1])
    assert rows[3]["n"] == 2 and rows[3]["deviation"] is None  # beyond 64 bits
