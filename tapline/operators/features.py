"""Weekly behavioural features of the newest impressions.

Each impression (prints row) of the newest print week gets, per exact
``(user_id, value_prop)``:

* cantidad_vistas  prints rows in the prints history weeks
* cantidad_taps    taps rows in the taps history weeks
* hizo_click       cantidad_taps > 0 (history, not this impression)
* cantidad_pagos   pays rows in the pays history weeks, null totals included
* total_pagos      exact decimal sum of the non-null totals (each rounded to
                   six decimals), truncated toward zero

Null keys never match, so they get zeros; keys are compared exactly (case,
white space and Unicode count).  See ``operators.weeks`` for the history rule.

Plan shape: the three history slices are read with literal date ranges
(pushed into the scans), unioned, and counted in ONE aggregation keyed by
(anchor, user_id, value_prop), partially aggregated before the shuffle.  The
impressions are left-joined to it once.  Impressions with a null key skip the
join entirely (they would all hash to one partition).  Impressions of heavy
keys, such as a load-test account's, are joined without a shuffle to their few
history rows (see ``operators.skew``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.weeks import week_start
from tapline.operators.skew import join_facts
from tapline.operators.weeks import WeekWindow, in_weeks, week_windows
from tapline.sources.tables import DATE_COLUMN, flat_events

FEATURE_COLUMNS = ["cantidad_vistas", "cantidad_taps", "hizo_click",
                   "cantidad_pagos", "total_pagos"]
OUTPUT_COLUMNS = ["day", "position", "value_prop", "user_id", *FEATURE_COLUMNS]
KEYS = ["user_id", "value_prop"]
AMOUNT_TYPE = "decimal(28,6)"


def exact_amount(total: Column) -> Column:
    """A payment amount as an exact decimal rounded to six places.  NaN and
    infinite amounts have no decimal value and count as null."""
    return total.try_cast(AMOUNT_TYPE)


def truncate_amount(amount: Column) -> Column:
    """Sum of amounts truncated toward zero; no amount gives 0."""
    return F.coalesce(amount, F.lit(0)).cast("bigint")


def _event_keys(df: DataFrame, table: str) -> DataFrame:
    """(date, user_id, value_prop, amount) of one typed table."""
    if table == "pays":
        return df.select(F.col("pay_date").alias("d"), "user_id", "value_prop",
                         exact_amount(F.col("total")).alias("amount"))
    return df.select(F.col("day").alias("d"), "user_id",
                     F.col("event_data.value_prop").alias("value_prop"),
                     F.lit(None).cast(AMOUNT_TYPE).alias("amount"))


def _cut(df: DataFrame, table: str, cutoff: dt.date | None) -> DataFrame:
    if cutoff is None:
        return df
    d = F.col(DATE_COLUMN[table])
    return df.where(d.isNull() | (d <= F.lit(cutoff)))


def _history_counts(tables: dict[str, DataFrame],
                    mapping: dict[str, dict[dt.date, list[dt.date]]]) -> DataFrame:
    """(anchor, user_id, value_prop, five raw sums) over every table's history.

    ``mapping[table][week]`` lists the anchors whose history holds that week.
    With a single anchor the anchor is a literal; with several, a small
    (week -> anchor) table is broadcast (at most three rows per anchor week).
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for table in ("prints", "taps", "pays"):
        weeks = mapping[table]
        if not weeks:
            continue
        rows = _event_keys(tables[table], table).where(in_weeks(F.col("d"), weeks.keys()))
        rows = rows.where(F.col("user_id").isNotNull() & F.col("value_prop").isNotNull())
        anchors = {a for lst in weeks.values() for a in lst}
        if len(anchors) == 1:
            rows = rows.withColumn("anchor", F.lit(next(iter(anchors))))
        else:
            pairs = [(w, a) for w, lst in weeks.items() for a in lst]
            week_map = spark.createDataFrame(pairs, "w date, anchor date")
            rows = (rows.withColumn("w", week_start(F.col("d")))
                    .join(F.broadcast(week_map), "w").drop("w"))
        parts.append(rows.select(
            "anchor", "user_id", "value_prop",
            F.lit(1 if table == "prints" else 0).alias("v"),
            F.lit(1 if table == "taps" else 0).alias("t"),
            F.lit(1 if table == "pays" else 0).alias("p"),
            "amount"))
    if not parts:
        return spark.createDataFrame(
            [], f"anchor date, user_id bigint, value_prop string, v bigint, t bigint, "
                f"p bigint, amount decimal(38,6)")
    all_anchors = {a for m in mapping.values() for lst in m.values() for a in lst}
    # With one anchor the aggregate is keyed by (user_id, value_prop) only, so
    # its hash partitioning is reused by the join that follows (no reshuffle).
    keys = KEYS if len(all_anchors) == 1 else ["anchor", *KEYS]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy(*keys)
            .agg(F.sum("v").alias("v"), F.sum("t").alias("t"), F.sum("p").alias("p"),
                 F.sum("amount").alias("amount")))


def _attach(latest: DataFrame, hist: DataFrame, extra: list[str]) -> DataFrame:
    """Left-join impressions (with ``anchor``) to their history counts."""
    def finish(df: DataFrame, have_counts: bool) -> DataFrame:
        v = F.coalesce("v", F.lit(0)) if have_counts else F.lit(0)
        t = F.coalesce("t", F.lit(0)) if have_counts else F.lit(0)
        p = F.coalesce("p", F.lit(0)) if have_counts else F.lit(0)
        amount = truncate_amount(F.col("amount")) if have_counts else F.lit(0)
        return df.select(*extra, "day", "position", "value_prop", "user_id",
                         v.cast("bigint").alias("cantidad_vistas"),
                         t.cast("bigint").alias("cantidad_taps"),
                         (t > 0).alias("hizo_click"),
                         p.cast("bigint").alias("cantidad_pagos"),
                         amount.cast("bigint").alias("total_pagos"))

    has_key = F.col("user_id").isNotNull() & F.col("value_prop").isNotNull()
    keyed = join_facts(latest.where(has_key), hist, KEYS, ["anchor"] if "anchor" in hist.columns else [])
    unkeyed = latest.where(~has_key)
    return finish(keyed, True).unionByName(finish(unkeyed, False))


def _empty(spark, with_anchor: bool = False) -> DataFrame:
    schema = ("day date, position bigint, value_prop string, user_id bigint, "
              "cantidad_vistas bigint, cantidad_taps bigint, hizo_click boolean, "
              "cantidad_pagos bigint, total_pagos bigint")
    if with_anchor:
        schema = "anchor_week date, " + schema
    return spark.createDataFrame([], schema)


def table_windows(tables: dict[str, DataFrame]) -> dict[str, WeekWindow]:
    return week_windows({n: (tables[n], DATE_COLUMN[n]) for n in ("prints", "taps", "pays")})


def weekly_features(tables: dict[str, DataFrame], cutoff: dt.date | None = None) -> DataFrame:
    """Feature rows of the newest print week (as of ``cutoff`` when given:
    rows dated after it are ignored, undated rows stay)."""
    tables = {n: _cut(tables[n], n, cutoff) for n in ("prints", "taps", "pays")}
    windows = table_windows(tables)
    anchor = windows["prints"].latest
    if anchor is None:
        return _empty(tables["prints"].sparkSession)
    mapping = {n: {w: [anchor] for w in windows[n].history} for n in windows}
    latest = (flat_events(tables["prints"])
              .where(in_weeks(F.col("day"), [anchor]))
              .withColumn("anchor", F.lit(anchor)))
    return _attach(latest, _history_counts(tables, mapping), [])


def feature_backfill(tables: dict[str, DataFrame]) -> DataFrame:
    """Feature rows of every print week W, as computed at W's Sunday.

    One plan for all anchors: each history row is tagged with the anchors whose
    history holds its week (a broadcast of at most three rows per anchor), so
    every table is scanned once and aggregated once.
    """
    windows = table_windows(tables)
    anchors = list(windows["prints"].observed)
    if not anchors:
        return _empty(tables["prints"].sparkSession, with_anchor=True)
    mapping: dict[str, dict[dt.date, list[dt.date]]] = {n: {} for n in windows}
    for a in anchors:
        for n, win in windows.items():
            for w in win.cut(a).history:
                mapping[n].setdefault(w, []).append(a)
    latest = (flat_events(tables["prints"]).where(F.col("day").isNotNull())
              .withColumn("anchor", week_start(F.col("day"))))
    out = _attach(latest, _history_counts(tables, mapping), ["anchor"])
    return out.withColumnRenamed("anchor", "anchor_week")


def print_click_flag(tables: dict[str, DataFrame]) -> DataFrame:
    """Newest-week impressions with ``clicked``: a tap on the same day, slot,
    user and offer (all non-null, exact)."""
    prints, taps = tables["prints"], tables["taps"]
    latest_week = week_windows({"prints": (prints, "day")})["prints"].latest
    spark = prints.sparkSession
    if latest_week is None:
        return spark.createDataFrame([], "day date, position bigint, value_prop string, "
                                         "user_id bigint, clicked boolean")
    keys = ["day", "position", "value_prop", "user_id"]
    in_latest = in_weeks(F.col("day"), [latest_week])
    latest = flat_events(prints).where(in_latest)
    tapped = (flat_events(taps).where(in_latest)
              .dropna(subset=keys).select(*keys).distinct()
              .withColumn("clicked", F.lit(True)))
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    keyed = (latest.where(has_key).join(tapped, keys, "left")
             .select(*keys, F.coalesce("clicked", F.lit(False)).alias("clicked")))
    unkeyed = latest.where(~has_key).select(*keys, F.lit(False).alias("clicked"))
    return keyed.unionByName(unkeyed)


def rolling_three_week_features(tables: dict[str, DataFrame], days: int = 21) -> DataFrame:
    """Newest-week impressions with views, taps, payments and spend of the
    ``days`` calendar days before each impression's day (that day excluded).

    Each table is first reduced to one row per (user_id, value_prop, day); a
    window over a key then spans at most ``days`` + 7 rows, so no key, however
    heavy, gathers more than that in one task.
    """
    prints = tables["prints"]
    spark = prints.sparkSession
    latest_week = week_windows({"prints": (prints, "day")})["prints"].latest
    if latest_week is None:
        return spark.createDataFrame(
            [], "day date, position bigint, value_prop string, user_id bigint, "
                "views_21d bigint, taps_21d bigint, payments_21d bigint, total_21d bigint")
    lo = latest_week - dt.timedelta(days=days)
    hi = latest_week + dt.timedelta(days=6)
    latest = flat_events(prints).where(in_weeks(F.col("day"), [latest_week]))
    parts = []
    for table in ("prints", "taps", "pays"):
        rows = (_event_keys(tables[table], table)
                .where(F.col("d").between(F.lit(lo), F.lit(hi - dt.timedelta(days=1))))
                .where(F.col("user_id").isNotNull() & F.col("value_prop").isNotNull()))
        parts.append(rows.select(
            F.col("d").alias("day"), "user_id", "value_prop",
            F.lit(1 if table == "prints" else 0).alias("v"),
            F.lit(1 if table == "taps" else 0).alias("t"),
            F.lit(1 if table == "pays" else 0).alias("p"), "amount"))
    wanted = (latest.where(F.col("user_id").isNotNull() & F.col("value_prop").isNotNull())
              .select("day", "user_id", "value_prop").distinct()
              .select("day", "user_id", "value_prop", F.lit(0).alias("v"), F.lit(0).alias("t"),
                      F.lit(0).alias("p"), F.lit(None).cast(AMOUNT_TYPE).alias("amount")))
    daily = (reduce(DataFrame.unionByName, parts + [wanted])
             .groupBy("user_id", "value_prop", "day")
             .agg(F.sum("v").alias("v"), F.sum("t").alias("t"), F.sum("p").alias("p"),
                  F.sum("amount").alias("amount")))
    w = (Window.partitionBy("user_id", "value_prop")
         .orderBy(F.unix_date(F.col("day"))).rangeBetween(-days, -1))
    rolled = daily.select(
        "user_id", "value_prop", "day",
        F.sum("v").over(w).alias("views_21d"), F.sum("t").over(w).alias("taps_21d"),
        F.sum("p").over(w).alias("payments_21d"), F.sum("amount").over(w).alias("amt"))
    has_key = F.col("user_id").isNotNull() & F.col("value_prop").isNotNull()
    keyed = join_facts(latest.where(has_key), rolled, KEYS, ["day"])
    cols = ["day", "position", "value_prop", "user_id"]
    out_keyed = keyed.select(
        *cols,
        F.coalesce("views_21d", F.lit(0)).cast("bigint").alias("views_21d"),
        F.coalesce("taps_21d", F.lit(0)).cast("bigint").alias("taps_21d"),
        F.coalesce("payments_21d", F.lit(0)).cast("bigint").alias("payments_21d"),
        truncate_amount(F.col("amt")).alias("total_21d"))
    out_unkeyed = latest.where(~has_key).select(
        *cols, *[F.lit(0).cast("bigint").alias(c)
                 for c in ("views_21d", "taps_21d", "payments_21d", "total_21d")])
    return out_keyed.unionByName(out_unkeyed)


def user_offer_weekly_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (user_id, value_prop, week): prints, taps, pays and exact spend."""
    parts = []
    for table in ("prints", "taps", "pays"):
        parts.append(_event_keys(tables[table], table).select(
            "user_id", "value_prop", week_start(F.col("d")).alias("week_start"),
            F.lit(1 if table == "prints" else 0).alias("v"),
            F.lit(1 if table == "taps" else 0).alias("t"),
            F.lit(1 if table == "pays" else 0).alias("p"), "amount"))
    rows = reduce(DataFrame.unionByName, parts).dropna(
        subset=["user_id", "value_prop", "week_start"])
    return (rows.groupBy("user_id", "value_prop", "week_start")
            .agg(F.sum("v").cast("bigint").alias("prints"),
                 F.sum("t").cast("bigint").alias("taps"),
                 F.sum("p").cast("bigint").alias("pays"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,6)").alias("amount")))
