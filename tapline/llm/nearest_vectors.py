"""Exact nearest neighbours by inner product, as a join of matrix blocks.

Query blocks meet candidate blocks.  Within a pair of blocks the vectors are
rounded to int8; the product of the codes gives every inner product up to a
proven error.  Only pairs that can still be among a query's nearest are computed
again from the original vectors, in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.shared_tables import store

CANDIDATES, QUERIES = 16384, 2048  # expected vectors in a block
STRIP = 256


def _codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale, and the norm of what rounding lost."""
    scale = np.maximum(np.abs(x).max(axis=1), 1e-300) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def _nearest_in_block(k: int):
    def nearest(rows: pa.Table) -> pa.Table:
        ids, side = np.asarray(rows["vec_id"]), np.asarray(rows["is_query"])
        dims = rows["dims"][0].as_py()
        x = np.asarray(rows["embedding"].combine_chunks().flatten(), np.float64).reshape(len(ids), dims)
        queries, ids_q, found, ids_f = x[side], ids[side], x[~side], ids[~side]
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(found):
            # Products of codes are whole numbers, exact in this type.
            exact = np.float32 if dims * 127 ** 2 < 1 << 24 else np.float64
            fc, fs, fe = _codes(found)
            fc, fn = fc.astype(exact).T, np.linalg.norm(found, axis=1)
            for at in range(0, len(queries), STRIP):
                q, own = queries[at:at + STRIP], ids_q[at:at + STRIP]
                qc, qs, qe = _codes(q)
                about = (qc.astype(exact) @ fc) * qs[:, None] * fs
                error = np.linalg.norm(q, axis=1)[:, None] * fe + qe[:, None] * (fn + fe)
                error += 1e-6 * (np.abs(about) + error)  # rounding of this bound itself
                about[own[:, None] == ids_f] = -np.inf
                least = (about - error)
                if len(found) > k:
                    least = np.partition(least, len(found) - k, axis=1)[:, -k]
                else:
                    least = np.full(len(q), -np.inf)
                i, j = np.nonzero((about + error >= least[:, None]) & (about > -np.inf))
                score = np.einsum("ij,ij->i", q[i], found[j])
                order = np.lexsort((ids_f[j], -score, i))
                i, j, score = i[order], j[order], score[order]
                rank = np.arange(len(i)) - np.searchsorted(i, i)
                out.append((own[i][rank < k], ids_f[j][rank < k], score[rank < k]))
        a, b, c = (np.concatenate(parts) for parts in zip(*out))
        return pa.table({"query_id": a.astype(np.int64), "vec_id": b.astype(np.int64), "score": c.astype(np.float64)})
    return nearest


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by inner product.

    ``vectors`` has vec_id and embedding; the column ``is_query`` marks the
    queries, and all rows are candidates.  Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id.  Vectors that are null,
    empty, zero or hold a null or non-finite component, and rows without id,
    take no part.  Vectors are compared with those of the same length only;
    repeated rows count once.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = store(vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
                   .select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
                   .dropDuplicates(["vec_id", "embedding"]))
    # Of equal vectors only the k + 1 smallest ids can be anyone's nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = usable.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)
    n = usable.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    tiles, strips = -(-n["all"] // CANDIDATES) or 1, -(-n["queries"] // QUERIES) or 1
    tile, strip = F.pmod(F.xxhash64("vec_id"), F.lit(tiles)), F.pmod(F.xxhash64("vec_id"), F.lit(strips))
    both = (candidates.select("vec_id", "embedding", F.lit(False).alias("is_query"), tile.alias("tile"),
                              F.explode(F.sequence(F.lit(0), F.lit(strips - 1)).cast("array<bigint>")).alias("strip"))
            .union(usable.where("is_query").select(
                "vec_id", "embedding", "is_query",
                F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)).cast("array<bigint>")).alias("tile"), strip.alias("strip"))))
    near = (both.withColumn("dims", F.size("embedding")).groupBy("dims", "tile", "strip")
            .applyInArrow(_nearest_in_block(k), "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
