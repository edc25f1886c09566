"""How far each feature's distribution moves from one week to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.features import FEATURE_COLUMNS
from tapline.sources import sinks

WEEK = ["anchor_week", "feature"]
SPAN = 1000  # neighbouring values summed together before sums run over all values


def _share_below(column: str, below: str, all_rows: str) -> Column:
    """Share of a week's rows with this value or a smaller one."""
    own = Window.partitionBy(*WEEK, "span").orderBy("value")
    return (F.col(below) + F.sum(column).over(own)) / F.col(all_rows)


def _value_counts(features: DataFrame) -> DataFrame:
    """Rows of each week with each value of each feature.  Rows with equal features
    are counted before they are split into five."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("value"))
                                 for c in FEATURE_COLUMNS])).alias("f")
    return (features.groupBy("anchor_week", *FEATURE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
            .select("anchor_week", values, "n").select("anchor_week", "f.*", "n")
            .groupBy(*WEEK, "value").agg(F.sum("n").alias("n")))


def feature_drift(features: DataFrame, path: str | None = None) -> DataFrame:
    """Each week's features against those of the latest earlier week that has any.

    ``features`` holds the feature columns of several anchor weeks.  With a
    ``path`` it is read once and its counts are stored there, otherwise it is read
    again for each use of them.  ``distance`` is the largest gap
    between the two cumulative distributions (the Kolmogorov-Smirnov distance),
    from 0 for equal ones to 1 for separate ones.  A flag counts as 1 or 0.
    """
    counts = _value_counts(features)
    if path:
        counts = sinks.replace(counts, path)
    earlier = Window.partitionBy("feature").orderBy("anchor_week")  # one row for each week
    weeks = (counts.groupBy(*WEEK)
             .agg(F.sum("n").alias("rows"), F.sum(F.col("n").cast("decimal(19,0)") * F.col("value")).alias("total"))
             .select(*WEEK, "rows", (F.col("total").cast("double") / F.col("rows")).alias("mean"))
             .withColumns({f"prev_{c}": F.lag(name).over(earlier)
                           for c, name in {"week": "anchor_week", "rows": "rows", "mean": "mean"}.items()})
             .where("prev_week is not null"))

    # Both weeks' counts side by side; the table of weeks has few rows.
    pairs = F.broadcast(weeks.select(*WEEK, "prev_week"))
    now = counts.join(pairs, WEEK, "left_semi").select(*WEEK, "value", "n", F.lit(0).cast("bigint").alias("prev_n"))
    before = (counts.withColumnRenamed("anchor_week", "prev_week").join(pairs, ["prev_week", "feature"])
              .select(*WEEK, "value", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("prev_n")))
    both = (now.unionByName(before).groupBy(*WEEK, "value").agg(F.sum("n").alias("n"), F.sum("prev_n").alias("prev_n"))
            .withColumn("span", F.floor(F.col("value") / SPAN)))
    lower = Window.partitionBy(*WEEK).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (both.groupBy(*WEEK, "span").agg(F.sum("n").alias("n"), F.sum("prev_n").alias("prev_n"))
             .select(*WEEK, "span", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("below"),
                     F.coalesce(F.sum("prev_n").over(lower), F.lit(0)).alias("prev_below")))
    gaps = (both.join(spans, [*WEEK, "span"]).join(F.broadcast(weeks.select(*WEEK, "rows", "prev_rows")), WEEK)
            .select(*WEEK, F.abs(_share_below("n", "below", "rows")
                                 - _share_below("prev_n", "prev_below", "prev_rows")).alias("gap")))
    return (weeks.join(gaps.groupBy(*WEEK).agg(F.max("gap").alias("distance")), WEEK)
            .select("anchor_week", "feature", "prev_week", "rows", "prev_rows", "mean", "prev_mean", "distance"))
