"""Whitening of quantised vectors, with one fit and one projection for each distinct vector.

Equal vectors are grouped first.  Sums and the centred products of all distinct
vectors give the covariance; each distinct vector is projected on its leading
components once, and the rows get their result by a join on the vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.shared_tables import store

LARGEST = 1 << 40  # of an entry, so that sums of many rows stay exact
MOMENTS = "dims int, i int, j int, value double"


@dataclass(frozen=True)
class Whitening:
    """Fit of all vectors of one length; ``sums`` are exact."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def offsets(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole and fractional part of the mean, the whole one taken from ``x``."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        return x - whole, rest

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less the mean, without losing digits to large common offsets."""
        whole, rest = self.offsets(x)
        return whole - rest / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum of squares of ``n * x - sums``, exact; None beyond 64 bits."""
        whole, rest = self.offsets(x)
        if x.shape[1] * (float(self.n) * (float(np.abs(whole).max(initial=0)) + 1)) ** 2 < 2.0 ** 62:
            return ((self.n * whole - rest) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * a - b) ** 2 for a, b in zip(row, rest.tolist())) for row in whole.tolist()]
        return [d if d < 1 << 63 else None for d in exact]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Projections scaled to unit variance; NaN for components without variance."""
        flat = self.values <= self.trace * 1e-13
        return self.centred(x) @ self.vectors / np.sqrt(np.where(flat, np.nan, self.values))


def _rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a list column as one matrix for each length, with their places."""
    lengths = np.asarray(column.value_lengths())
    for dims in np.unique(lengths):
        at = np.flatnonzero(lengths == dims)
        yield at, np.asarray(column.take(pa.array(at)).flatten()).reshape(len(at), dims)


def _products(column: str, centred: Callable[[np.ndarray], np.ndarray]):
    """Weighted products of the centred entries i and j, summed over a task's rows."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = np.asarray(batch["weight"], np.float64)
            for at, x in _rows(batch[column]):
                c = centred(x)
                total[x.shape[1]] = total.get(x.shape[1], 0) + c.T @ (c * weights[at, None])
        for dims, matrix in total.items():
            i, j = np.triu_indices(dims)
            yield pa.record_batch({"dims": pa.array(np.full(len(i), dims), pa.int32()), "i": pa.array(i, pa.int32()),
                                   "j": pa.array(j, pa.int32()), "value": matrix[i, j]})
    return products


def _covariances(rows: DataFrame, column: str, centred, n: dict[int, int]) -> dict[int, np.ndarray]:
    """Covariance for each length of vector; its size depends on the length alone."""
    out = {}
    sums = rows.select(column, "weight").mapInArrow(_products(column, centred), MOMENTS).groupBy("dims", "i", "j").agg(F.sum("value").alias("value"))
    for dims, part in sums.toPandas().groupby("dims"):
        matrix = np.zeros((dims, dims))
        matrix[part["i"], part["j"]] = matrix[part["j"], part["i"]] = part["value"]
        out[dims] = matrix
    return {dims: matrix / n[dims] for dims, matrix in out.items()}


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact weighted sums of each entry, added up in two parts that stay within 64 bits."""
    for batch in batches:
        weights = np.asarray(batch["weight"])
        for at, x in _rows(batch["vector"]):
            high, low = weights[at] @ (x >> 20), weights[at] @ (x & ((1 << 20) - 1))
            totals = [(h << 20) + part for h, part in zip(high.tolist(), low.tolist())]
            yield pa.record_batch({"dims": pa.array([len(totals)] * len(totals), pa.int32()), "i": pa.array(range(len(totals)), pa.int32()),
                                   "n": pa.array([int(weights[at].sum())] * len(totals), pa.int64()),
                                   "total": pa.array(totals, pa.decimal128(38, 0))})


def _project(fits: dict[int, Whitening]):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _rows(batch["vector"]):
                fit = fits[x.shape[1]]
                share = fit.values / fit.trace if fit.trace > 0 else np.full(len(fit.values), np.nan)
                part = batch.take(pa.array(at))
                yield pa.record_batch({
                    "vector": part["vector"], "weight": part["weight"],
                    "n": pa.array([fit.n] * len(at), pa.int64()), "deviation": pa.array(fit.deviation(x), pa.int64()),
                    "whitened": pa.array(list(fit.whiten(x)), pa.list_(pa.float64())),
                    "explained": pa.array([share] * len(at), pa.list_(pa.float64()))})
    return project


def whiten_vectors(vectors: DataFrame, components: int = 16, count_copies: bool = False) -> DataFrame:
    """Every vector on the leading principal components, each scaled to unit variance.

    ``vectors`` has vec_id and vector, an array of whole numbers; other columns
    are ignored.  A distinct vector counts once in the fit, or as often as it
    occurs with ``count_copies``.  Returns for each row vec_id, n (weight of all
    vectors in the fit), deviation (squared distance from the mean, times n
    squared; null beyond 64 bits), whitened (at most ``components`` values, by
    falling variance), explained (their shares of all variance) and
    identity_error (the largest difference between the covariance of the
    whitened vectors and the identity).

    Rows without a vector, with an empty one, or with a null entry or one beyond
    2^40 are left out; repeated rows and rows without id stay.  Vectors of
    different lengths are fitted apart.  Components without variance have the
    value NaN, and the shares of vectors that are all equal are NaN.
    """
    whole = (F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull() & v.between(-LARGEST, LARGEST))
    usable = vectors.where(F.coalesce(whole, F.lit(False))).select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
    weight = F.count("*") if count_copies else F.lit(1).cast("bigint")
    distinct = store(usable.groupBy("vector").agg(weight.alias("weight")))

    totals = (distinct.mapInArrow(_sums, "dims int, i int, n bigint, total decimal(38,0)")
              .groupBy("dims", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dims", "i").collect())
    n = {row["dims"]: row["n"] for row in totals}
    sums = {dims: [int(row["total"]) for row in totals if row["dims"] == dims] for dims in n}
    means = {dims: Whitening(n[dims], sums[dims], np.zeros(0), np.zeros(0), 0.0) for dims in n}
    fits = {}
    for dims, covariance in _covariances(distinct, "vector", lambda x: means[x.shape[1]].centred(x), n).items():
        values, axes = np.linalg.eigh(covariance)
        order = np.argsort(-values)[:components]
        fits[dims] = Whitening(n[dims], sums[dims], np.maximum(values[order], 0), axes[:, order], float(np.trace(covariance)))

    schema = "vector array<bigint>, weight bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>"
    projected = store(distinct.mapInArrow(_project(fits), schema))
    return usable.join(projected.drop("weight"), "vector").drop("vector").withColumn("identity_error", _identity_error(projected))


def _identity_error(projected: DataFrame):
    """One literal: how far the whitened vectors are from unit covariance."""
    usable = projected.withColumn("whitened", F.filter("whitened", lambda v: ~F.isnan(v))).where(F.size("whitened") > 0)
    n = {row["dims"]: row["n"] for row in usable.groupBy(F.size("whitened").alias("dims")).agg(F.sum("weight").alias("n")).collect()}
    found = _covariances(usable, "whitened", lambda x: x, n)
    return F.lit(max((float(np.abs(c - np.eye(len(c))).max()) for c in found.values()), default=0.0))
