"""Distinct users that an offer reached over spans of weeks.

Users who come back in a later week count once, so weekly reach can't be added
up.  Each offer and week therefore leaves a small mergeable sketch of its users;
any span is answered from the stored sketches, without reading events again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.weeks import week_start
from tapline.sources.tables import flat_events

SKETCH_BITS = 14  # 16,384 registers: a standard error of 0.8 percent


def weekly_sketches(prints: DataFrame) -> DataFrame:
    """value_prop, week and users, a HyperLogLog sketch of the week's non-null users."""
    return (flat_events(prints).where("day is not null")
            .groupBy("value_prop", week_start(F.col("day")).alias("week"))
            .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")))


def span_reach(sketches: DataFrame, last_week: dt.date | None = None) -> DataFrame:
    """Estimated users of every offer from each observed week to the end of ``last_week``.

    ``last_week`` is a Monday, by default the newest week.  A span in which an
    offer has no impressions gives no row; one with only null users gives 0.
    """
    # Weeks are bounded by the calendar, so they fit a literal.
    weeks = sorted(r.week for r in sketches.select("week").distinct().collect())
    last_week = last_week or (weeks[-1] if weeks else None)
    newest_first = Window.partitionBy("value_prop").orderBy(F.desc("week"))
    merged = sketches.where(F.col("week") <= F.lit(last_week).cast("date")).select(
        "value_prop", "week", F.lead("week").over(newest_first).alias("earlier"),
        F.hll_union_agg("users").over(newest_first).alias("users"))
    # Spans that begin in a week without the offer reach as many users as from its next week on.
    begins = F.filter(F.array(*map(F.lit, weeks)).cast("array<date>"),
                      lambda week: (week <= F.col("week")) & (F.col("earlier").isNull() | (week > F.col("earlier"))))
    return merged.select("value_prop", F.explode(begins).alias("first_week"), F.lit(last_week).cast("date").alias("last_week"),
                         F.hll_sketch_estimate("users").cast("double").alias("users_estimate"))
