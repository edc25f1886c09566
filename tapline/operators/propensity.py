"""Tap propensity of the newest impressions.

An impression is labelled clicked when a tap has the same day, slot, user and
offer.  Every impression of week W is described only by rows dated before W:
the user's earlier impressions and taps on the same offer and overall, and the
tap rate of its slot and of its offer in earlier weeks.  A logistic regression
learnt on the impressions before the newest week scores the newest week.

All impressions are shuffled once, by user, in one row for each day, slot and
offer; a user's earlier impressions and taps then come from windows over these
rows.  Past impressions that look alike to the model are counted together and
learnt from with that count as weight, so only the newest week's impressions
are stored one by one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.weeks import week_start
from tapline.operators.skew import HEAVY_SHARE
from tapline.operators.weeks import week_windows
from tapline.sources import sinks
from tapline.sources.tables import flat_events

CLICK_KEYS = ["day", "position", "value_prop", "user_id"]


def _gathered_by_user(rows: DataFrame) -> DataFrame:
    """Rows added up by ``CLICK_KEYS``, with all of a user in one partition.

    A heavy user's rows, and those without a user, are added up before they are
    moved: few days, slots and offers remain of them.
    """
    most = int(2 / HEAVY_SHARE)
    top = rows.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(user_id, {most}, {10 * most})").alias("top")).first()
    heavy = [t["item"] for t in top["top"] or [] if t["item"] is not None and t["count"] > top["rows"] * HEAVY_SHARE]
    is_heavy = F.col("user_id").isNull() | F.coalesce(F.col("user_id").isin(heavy), F.lit(False))

    def added(df: DataFrame) -> DataFrame:
        return df.groupBy(*CLICK_KEYS).agg(F.sum("n").alias("n"), F.max("tapped").alias("tapped"))

    return added(rows.where(~is_heavy).unionByName(added(rows.where(is_heavy))).repartition("user_id"))


def labelled_impressions(tables: dict[str, DataFrame], latest: dt.date) -> DataFrame:
    """Dated impressions by day, slot, offer and user: their number ``n``, their
    ``clicks`` before week ``latest``, and those of the user's earlier weeks,
    on the same offer (``uo_n``, ``uo_c``) and overall (``u_n``, ``u_c``)."""
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in CLICK_KEYS])
    prints = (flat_events(tables["prints"]).where(F.col("day").isNotNull())
              .select(*CLICK_KEYS, F.lit(1).cast("bigint").alias("n"), F.lit(False).alias("tapped")))
    # Newest-week labels never feed a feature.
    taps = (flat_events(tables["taps"]).where(has_key & (F.col("day") < F.lit(latest)))
            .select(*CLICK_KEYS, F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("tapped")))
    imps = (_gathered_by_user(prints.unionByName(taps)).where("n > 0")
            .select(*CLICK_KEYS, "n", F.when(F.col("tapped"), F.col("n")).otherwise(0).alias("clicks"),
                    week_start(F.col("day")).alias("week")))

    def earlier(keys: list[str], prefix: str) -> dict[str, Column]:
        w = (Window.partitionBy(*keys).orderBy(F.unix_date("week"))
             .rangeBetween(Window.unboundedPreceding, -1))
        known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        return {f"{prefix}_{short}": F.when(known, F.coalesce(F.sum(name).over(w), F.lit(0))).otherwise(0)
                for short, name in (("n", "n"), ("c", "clicks"))}

    return imps.withColumns(earlier(["user_id"], "u") | earlier(["user_id", "value_prop"], "uo"))


def _prior(stored: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per key and week: impressions and clicks of all earlier weeks."""
    w = Window.partitionBy(key).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    return (stored.groupBy(key, "week").agg(F.sum("n").alias("n"), F.sum("clicks").alias("c"))
            .select(key, "week", F.sum("n").over(w).alias(f"{prefix}_n"), F.sum("c").over(w).alias(f"{prefix}_c")))


def click_propensity(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Newest-week impressions with a tap-likelihood score in [0, 1]; the
    described impressions are stored at ``path``."""
    latest = week_windows({"prints": (tables["prints"], "day")})["prints"].latest
    spark = tables["prints"].sparkSession
    if latest is None:
        return spark.createDataFrame([], "day date, position bigint, value_prop string, "
                                         "user_id bigint, score double")
    newest = F.col("week") == F.lit(latest)
    alike = ["week", "position", "value_prop", "uo_n", "uo_c", "u_n", "u_c"]
    stored = sinks.replace(
        labelled_impressions(tables, latest)
        .groupBy(*alike, F.when(newest, F.col("day")).alias("day"), F.when(newest, F.col("user_id")).alias("user_id"))
        .agg(F.sum("n").alias("n"), F.sum("clicks").alias("clicks")), path)
    # Slots and offers are few: their weekly figures are broadcast.
    feats = stored
    for key, prefix in (("position", "p"), ("value_prop", "o")):
        feats = feats.join(F.broadcast(_prior(stored, key, prefix)), [key, "week"], "left")

    def rate(prefix: str, prior: float, weight: float = 5.0):
        return ((F.coalesce(F.col(f"{prefix}_c"), F.lit(0)) + prior * weight)
                / (F.coalesce(F.col(f"{prefix}_n"), F.lit(0)) + weight))

    cols = {
        "uo_rate": rate("uo", 0.06), "u_rate": rate("u", 0.06),
        "p_rate": rate("p", 0.06, 50.0), "o_rate": rate("o", 0.06, 50.0),
        "uo_seen": F.log1p(F.col("uo_n").cast("double")),
        "u_seen": F.log1p(F.col("u_n").cast("double")),
    }
    feats = feats.select(*CLICK_KEYS, "week", "n", "clicks",
                         *[c.cast("double").alias(n) for n, c in cols.items()])
    assembled = VectorAssembler(inputCols=list(cols), outputCol="features").transform(feats)
    # Weeks without any tap (a logging outage) carry no label information.
    tapped_weeks = stored.where("clicks > 0").select("week").distinct()
    labels = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("clicks").alias("times")),
                               F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("clicks")).alias("times"))))
    train = (assembled.where(~newest).join(F.broadcast(tapped_weeks), "week", "left_semi")
             .select("features", labels.alias("l")).where("l.times > 0")
             .select("features", "l.label", F.col("l.times").cast("double").alias("times")))
    model = LogisticRegression(maxIter=20, regParam=0.001, weightCol="times").fit(train)
    scored = model.transform(assembled.where(newest))
    return (scored.select(*CLICK_KEYS, vector_to_array("probability")[1].alias("score"),
                          F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
            .drop("copy"))
