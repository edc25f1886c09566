"""Left joins that stay balanced when a few keys hold much of the rows.

A load-test account can hold a tenth of all impressions.  In a plain shuffle
join all of them land in one task, and AQE can't split that task where an
aggregate or a window lies between the shuffle and the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_SHARE = 0.001


def heavy_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that hold over ``HEAVY_SHARE`` of the rows; there are fewer than 1 / ``HEAVY_SHARE``."""
    least = rows.count() * HEAVY_SHARE
    found = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > least).select(*keys))
    return rows.sparkSession.createDataFrame(found.collect(), found.schema)


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], within: list[str] = []) -> DataFrame:
    """Left-join ``rows`` to ``facts`` on ``keys`` and ``within``.

    ``facts`` must have one row for each value of these columns, and ``within``
    only few values for each key, such as days or weeks.  The facts of heavy
    keys are then few enough to broadcast, so their rows stay where they are;
    all other rows are shuffled.
    """
    heavy = F.broadcast(heavy_keys(rows, keys))
    on = [*within, *keys]
    usual = rows.join(heavy, keys, "left_anti").join(facts, on, "left")
    few = F.broadcast(facts.join(heavy, keys, "left_semi"))
    return usual.unionByName(rows.join(heavy, keys, "left_semi").join(few, on, "left"))
