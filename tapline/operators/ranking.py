"""Offers to show each user first, learned from the weeks before the newest one.

A user's own taps say most, the offers shown to them something, and what everyone
taps fills the gaps.  An impression weighs as much as impressions have yielded in
taps on average, and the popularity of an offer as much as one tap shared among
all offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.weeks import week_windows
from tapline.sources.tables import flat_events


def offer_ranking(tables: dict[str, DataFrame], k: int = 3) -> DataFrame:
    """The ``k`` likeliest offers (user_id, rank, value_prop) of each user with earlier impressions.

    Offers are the texts of earlier impressions, exactly as written; a user gets
    fewer than ``k`` only if there are fewer.  Ties go to the text that sorts first.
    """
    newest = F.lit(week_windows({"prints": (tables["prints"], "day")})["prints"].latest).cast("date")
    events = [flat_events(tables[name]).where(F.col("day") < newest)
              .select("user_id", "value_prop", F.lit(int(name == "taps")).alias("tap")) for name in ("prints", "taps")]
    counts = [F.count_if(F.col("tap") == 0).alias("prints"), F.count_if(F.col("tap") == 1).alias("taps")]
    past = events[0].unionByName(events[1]).groupBy("user_id", "value_prop").agg(*counts)

    totals = (events[0].unionByName(events[1]).where("value_prop is not null")
              .groupBy("value_prop").agg(*counts).where("prints > 0"))
    prints, taps = totals.agg(F.coalesce(F.sum("prints"), F.lit(0)), F.coalesce(F.sum("taps"), F.lit(0))).first()
    rate = (taps + 1) / (prints + 1)
    worth = F.col("taps") + rate * F.col("prints")
    offers = totals.select("value_prop", (worth / (taps + rate * prints + 1)).alias("share"))

    # A user's own offers score above their popularity, so of the others only the k most popular can be chosen.
    popular = [F.struct(F.lit(o.value_prop), F.lit(o.share)) for o in offers.orderBy(F.desc("share"), "value_prop").limit(k).collect()]
    popular = F.array(*popular).cast("array<struct<value_prop:string,score:double>>")
    users = past.where("user_id is not null").groupBy("user_id").agg(F.sum("prints").alias("prints")).where("prints > 0")
    own = (past.join(offers, "value_prop").join(users.select("user_id"), "user_id", "left_semi")
           .select("user_id", "value_prop", (worth + F.col("share")).alias("score")))
    scored = (users.select("user_id", F.inline(popular)).unionByName(own)
              .groupBy("user_id", "value_prop").agg(F.max("score").alias("score")))
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), "value_prop")
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("user_id", "rank", "value_prop")
