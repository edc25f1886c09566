"""Approximate aggregates with stated error bounds.

* distinct users: HyperLogLog++ (``approx_count_distinct``) per group;
* heavy users: a Misra-Gries summary per partition, merged across partitions,
  so each task keeps at most ``k`` counters whatever the number of users;
* payment quantiles: Greenwald-Khanna (``percentile_approx``), which returns
  actual amounts of the group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.weeks import week_start
from tapline.sources.tables import activity

# Relative standard deviation of the HLL++ sketch; 0.5% keeps every group well
# inside a 5% error bound.
DISTINCT_RSD = 0.005


def approx_distinct_users(tables: dict[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null users per table, offer text and week."""
    rows = activity(tables).where(F.col("day").isNotNull())
    return (rows.groupBy("table_name", "value_prop", week_start(F.col("day")).alias("week_start"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def _misra_gries(k: int):
    """mapInPandas body: at most k user counters for each table, and its rows under a null user."""
    def run(batches):
        rows: dict[str, int] = {}
        counters: dict[str, pd.Series] = {}
        for pdf in batches:
            for table, users in pdf.groupby("table_name")["user_id"]:
                rows[table] = rows.get(table, 0) + len(users)
                counts = users.dropna().astype("int64").value_counts()
                kept = counters.get(table, counts[:0]).add(counts, fill_value=0).astype("int64")
                if len(kept) > k:
                    # Subtracting the (k+1)-th largest count keeps at most k
                    # counters and under-counts any user by at most n / (k + 1).
                    cut = kept.nlargest(k + 1).iloc[-1]
                    kept = kept[kept > cut] - cut
                counters[table] = kept
        for table, kept in counters.items():
            yield pd.DataFrame({"table_name": table, "user_id": pd.array([None, *kept.index], "Int64"),
                                "c": [rows[table], *kept]})
    return run


def heavy_user_counters(tables: dict[str, DataFrame], error: float = 0.001) -> DataFrame:
    """table_name, user_id and c: rows of frequent users, ``error`` of the table's
    rows below the exact count at most and never above; a null user_id holds all rows.

    One pass over all tables, with 1 / ``error`` counters a table in each task.
    The tasks' counters add up, and so do their errors, each bounded by its own rows.
    """
    return (activity(tables).select("table_name", "user_id")
            .mapInPandas(_misra_gries(int(round(1 / error))), "table_name string, user_id bigint, c bigint")
            .groupBy("table_name", "user_id").agg(F.sum("c").alias("c")))


def heavy_users(counters: DataFrame, share: float = 0.01) -> DataFrame:
    """Users above ``share`` of a table's rows, from stored counters.

    Listing those above the middle of ``share / 2`` and ``share`` keeps every
    user above ``share`` and drops every user at or below ``share / 2``, for
    counters with an error below ``share / 4``.
    """
    totals = counters.where("user_id is null").select("table_name", F.col("c").alias("n"))
    return (counters.where("user_id is not null").join(F.broadcast(totals), "table_name")
            .where(F.col("c") > 0.75 * share * F.col("n"))
            .select("table_name", "user_id", F.col("c").alias("est_rows")))


QUANTILES = [0.5, 0.9, 0.99]


def approx_amount_quantiles(pays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per offer text.
    Rank error is at most n / accuracy."""
    rows = pays.where(F.col("total").isNotNull() & ~F.isnan("total"))
    per = rows.groupBy("value_prop").agg(
        F.percentile_approx("total", QUANTILES, accuracy).alias("amounts"),
        F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return (per.select("value_prop", "n", F.arrays_zip(qs.alias("q"), F.col("amounts")).alias("z"))
            .select("value_prop", F.explode("z").alias("z"), "n")
            .select("value_prop", F.col("z.q").cast("double").alias("q"),
                    F.col("z.amounts").cast("double").alias("amount"), "n"))
