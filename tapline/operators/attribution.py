"""Which tap or impression a payment is credited to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.skew import join_facts
from tapline.sources.tables import flat_events

KEYS = ["user_id", "value_prop"]


def payment_attribution(tables: dict[str, DataFrame], days: int = 21) -> DataFrame:
    """Every payment with the user's last tap on that offer, else the last impression.

    Only taps and impressions of the payment's day and the ``days`` days before
    it count, and a tap wins over any impression.  ``touch`` is tap, print or
    none; ``touch_day`` and ``lag_days`` are null for none.  Payments without a
    date, user or offer are credited to nothing.

    All tables are first reduced to one row for each user, offer and day, so a
    window over a key holds at most one row for each calendar day.
    """
    nothing = F.lit(None).cast("date")
    pays = tables["pays"].select("pay_date", "total", *KEYS)
    taps, prints = flat_events(tables["taps"]), flat_events(tables["prints"])
    parts = [taps.select(*KEYS, "day", F.col("day").alias("tap"), nothing.alias("print"), F.lit(False).alias("paid")),
             prints.select(*KEYS, "day", nothing.alias("tap"), F.col("day").alias("print"), F.lit(False).alias("paid")),
             pays.select(*KEYS, F.col("pay_date").alias("day"), nothing.alias("tap"), nothing.alias("print"),
                         F.lit(True).alias("paid"))]
    daily = (reduce(DataFrame.unionByName, parts).dropna(subset=[*KEYS, "day"]).groupBy(*KEYS, "day")
             .agg(F.max("tap").alias("tap"), F.max("print").alias("print"), F.max("paid").alias("paid")))
    before = Window.partitionBy(*KEYS).orderBy(F.unix_date("day")).rangeBetween(-days, 0)
    last = (daily.select(*KEYS, F.col("day").alias("pay_date"), "paid",
                         F.max("tap").over(before).alias("tap"), F.max("print").over(before).alias("print"))
            .where("paid").drop("paid"))

    complete = F.col("pay_date").isNotNull() & F.col("user_id").isNotNull() & F.col("value_prop").isNotNull()
    credited = join_facts(pays.where(complete), last, KEYS, ["pay_date"]).unionByName(
        pays.where(~complete).withColumns({"tap": nothing, "print": nothing}))
    touch_day = F.coalesce("tap", "print")
    return credited.select(
        "pay_date", "total", *KEYS,
        F.when(F.col("tap").isNotNull(), "tap").when(F.col("print").isNotNull(), "print").otherwise("none").alias("touch"),
        touch_day.alias("touch_day"), F.date_diff("pay_date", touch_day).alias("lag_days"))
