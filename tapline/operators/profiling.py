"""Monitoring views of the typed tables: volumes, completeness, duplicates,
offer texts, heavy users, tap rates and value ranges.

Every view is one or two aggregations over a union of the tables, so each
table is scanned once and only the columns a view needs are read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.text import offer_normal_form
from tapline.functions.weeks import week_start
from tapline.operators.weeks import week_windows
from tapline.sources.tables import DATE_COLUMN, TYPED_TABLES, activity, flat_events


def _rate(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def offer_week_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per exact offer text and week: prints, taps, pays, reached users
    (distinct prints users), spend (two decimals) and tap rate."""
    rows = activity(tables).where(F.col("day").isNotNull())
    is_p = F.col("table_name") == "prints"
    return (rows.groupBy("value_prop", week_start(F.col("day")).alias("week_start"))
            .agg(F.count_if(is_p).alias("prints"),
                 F.count_if(F.col("table_name") == "taps").alias("taps"),
                 F.count_if(F.col("table_name") == "pays").alias("pays"),
                 F.count_distinct(F.when(is_p, F.col("user_id"))).alias("users"),
                 F.sum(F.col("total").try_cast("decimal(20,2)")).alias("amount"))
            .select("value_prop", "week_start", "prints", "taps", "pays",
                    F.col("users").cast("bigint").alias("users"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"),
                    _rate(F.col("taps"), F.col("prints")).alias("tap_rate")))


def position_ctr(tables: dict[str, DataFrame]) -> DataFrame:
    """Per slot position and week: prints, taps and tap rate."""
    rows = reduce(DataFrame.unionByName, [
        flat_events(tables[n]).select(F.lit(n).alias("t"), "day", "position")
        for n in ("prints", "taps")]).where(F.col("day").isNotNull())
    return (rows.groupBy("position", week_start(F.col("day")).alias("week_start"))
            .agg(F.count_if(F.col("t") == "prints").alias("prints"),
                 F.count_if(F.col("t") == "taps").alias("taps"))
            .withColumn("tap_rate", _rate(F.col("taps"), F.col("prints"))))


def weekly_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and week (null week for undated rows): rows, distinct users,
    distinct days."""
    rows = activity(tables).select("table_name", "day", "user_id")
    return (rows.groupBy("table_name", week_start(F.col("day")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("day").alias("days"))
            .select("table_name", "week_start", "rows",
                    F.col("users").cast("bigint"), F.col("days").cast("bigint")))


def week_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Unobserved Mondays strictly between a table's first and last week."""
    windows = week_windows({n: (tables[n], DATE_COLUMN[n]) for n in TYPED_TABLES})
    gaps = []
    for name, win in windows.items():
        seen = set(win.observed)
        if not seen:
            continue
        w = min(seen) + dt.timedelta(days=7)
        while w < max(seen):
            if w not in seen:
                gaps.append((name, w))
            w += dt.timedelta(days=7)
    spark = tables["prints"].sparkSession
    return spark.createDataFrame(gaps, "table_name string, week_start date")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column (nested fields included): rows, nulls, empty texts."""
    columns = {
        "prints": [("day", "day", False), ("event_data", "event_data", False),
                   ("event_data.position", "event_data.position", False),
                   ("event_data.value_prop", "event_data.value_prop", True),
                   ("user_id", "user_id", False)],
        "pays": [("pay_date", "pay_date", False), ("total", "total", False),
                 ("user_id", "user_id", False), ("value_prop", "value_prop", True)],
    }
    columns["taps"] = columns["prints"]
    parts = []
    for table in TYPED_TABLES:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, (_, path, is_text) in enumerate(columns[table]):
            c = F.col(path)
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            aggs.append((F.count_if(c == "") if is_text else F.lit(0).cast("bigint")).alias(f"e{i}"))
        one = tables[table].agg(*aggs)
        stack = ", ".join(f"'{name}', n{i}, e{i}" for i, (name, _, _) in enumerate(columns[table]))
        parts.append(one.selectExpr(
            f"'{table}' as table_name", "rows",
            f"stack({len(columns[table])}, {stack}) as (column_name, nulls, empty_text)"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "rows", "nulls", "empty_text")


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeats and the largest copy count.
    Rows are equal when every column, nested fields included, is equal (null
    equal to null); grouping on all columns is partially aggregated, so a row
    with a huge number of copies never gathers in one task."""
    parts = []
    for table in TYPED_TABLES:
        df = tables[table]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(copies.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                                F.max("n").alias("max_copies"))
                     .select(F.lit(table).alias("table_name"),
                             F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                             F.col("distinct_rows").cast("bigint"),
                             (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows"))
                             .cast("bigint").alias("repeats"),
                             F.coalesce("max_copies", F.lit(0)).cast("bigint").alias("max_copies")))
    return reduce(DataFrame.unionByName, parts)


def value_prop_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Offer texts that share a trimmed, lower-cased form with another text."""
    texts = (activity(tables).where(F.col("value_prop").isNotNull())
             .groupBy("value_prop").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("normal_form", offer_normal_form(F.col("value_prop"))))
    # One window partition per normal form holds only its distinct texts.
    w = Window.partitionBy("normal_form")
    return (texts.withColumn("variants", F.count(F.lit(1)).over(w))
            .where(F.col("variants") >= 2)
            .select("normal_form", "value_prop", "rows"))


def orphan_taps(tables: dict[str, DataFrame]) -> DataFrame:
    """Per taps week: taps and taps matching no impression on the same day,
    slot, user and offer."""
    keys = ["day", "position", "value_prop", "user_id"]
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    shown = (flat_events(tables["prints"]).where(has_key).select(*keys).distinct()
             .withColumn("shown", F.lit(True)))
    taps = flat_events(tables["taps"])
    matched = (taps.where(has_key).join(shown, keys, "left")
               .select("day", F.col("shown").isNull().alias("orphan")))
    unmatched = taps.where(~has_key).select("day", F.lit(True).alias("orphan"))
    return (matched.unionByName(unmatched)
            .groupBy(week_start(F.col("day")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("taps"), F.count_if("orphan").alias("orphans")))


def top_users(tables: dict[str, DataFrame], k: int = 20) -> DataFrame:
    """The ``k`` users with most rows per table (ties: smaller user_id), with
    their share of all the table's rows."""
    spark = tables["prints"].sparkSession
    parts, totals = [], []
    for table in TYPED_TABLES:
        df = tables[table].select("user_id")
        per_user = (df.where(F.col("user_id").isNotNull())
                    .groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")))
        # orderBy + limit plans as a distributed top-k (TakeOrderedAndProject).
        parts.append(per_user.orderBy(F.desc("rows"), F.asc("user_id")).limit(k)
                     .withColumn("table_name", F.lit(table)))
        totals.append(df.agg(F.count(F.lit(1)).alias("all_rows"))
                      .withColumn("table_name", F.lit(table)))
    top = reduce(DataFrame.unionByName, parts)
    total = reduce(DataFrame.unionByName, totals)
    rank = F.row_number().over(Window.partitionBy("table_name")
                               .orderBy(F.desc("rows"), F.asc("user_id")))
    return (top.join(F.broadcast(total), "table_name")
            .select("table_name", rank.cast("int").alias("rank"), "user_id", "rows",
                    (F.col("rows") / F.col("all_rows")).cast("double").alias("share")))


def offer_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Every exact offer text with first and last day and per-table volumes."""
    rows = activity(tables).where(F.col("value_prop").isNotNull())
    return (rows.groupBy("value_prop")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count_if(F.col("table_name") == "prints").alias("prints"),
                 F.count_if(F.col("table_name") == "taps").alias("taps"),
                 F.count_if(F.col("table_name") == "pays").alias("pays"))
            .withColumn("length", F.char_length("value_prop").cast("int")))


DEFAULT_RANGES = {
    "position": (0, 50),
    "total": (-50000.0, 50000.0),
    "date": (dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
}


def range_audit(tables: dict[str, DataFrame], ranges: dict | None = None) -> DataFrame:
    """Per table and checked column: rows, nulls and values outside the
    configured inclusive range (NaN amounts count as outside)."""
    r = {**DEFAULT_RANGES, **(ranges or {})}
    checks = {
        "prints": [("day", F.col("day"), "date"),
                   ("position", F.col("event_data.position"), "position")],
        "pays": [("pay_date", F.col("pay_date"), "date"), ("total", F.col("total"), "total")],
    }
    checks["taps"] = checks["prints"]
    parts = []
    for table in TYPED_TABLES:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, (_, c, kind) in enumerate(checks[table]):
            lo, hi = r[kind]
            outside = (c < F.lit(lo)) | (c > F.lit(hi))
            if kind == "total":
                outside = outside | F.isnan(c)
            aggs += [F.count_if(c.isNull()).alias(f"n{i}"),
                     F.count_if(c.isNotNull() & outside).alias(f"o{i}")]
        one = tables[table].agg(*aggs)
        stack = ", ".join(f"'{name}', n{i}, o{i}" for i, (name, _, _) in enumerate(checks[table]))
        parts.append(one.selectExpr(f"'{table}' as table_name", "rows",
                                    f"stack({len(checks[table])}, {stack}) as (column_name, nulls, out_of_range)"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "rows", "nulls", "out_of_range")


def user_preview(tables: dict[str, DataFrame], user_id: int, n: int = 10) -> DataFrame:
    """First ``n`` flattened impressions of one user by day, position, offer
    (binary text order), nulls last."""
    order = [F.asc_nulls_last("day"), F.asc_nulls_last("position"),
             F.asc_nulls_last("value_prop")]
    first = (flat_events(tables["prints"]).where(F.col("user_id") == F.lit(user_id))
             .orderBy(*order).limit(n))
    rank = F.row_number().over(Window.orderBy(*order))  # over at most n rows
    return first.select(rank.cast("int").alias("rank"), "day", "position", "value_prop", "user_id")


def user_activity(tables: dict[str, DataFrame], user_id: int) -> DataFrame:
    """Every impression, tap and payment of one user, flattened together."""
    return (activity(tables).where(F.col("user_id") == F.lit(user_id))
            .select(F.col("table_name").alias("dataset"), "day", "position", "value_prop",
                    "user_id", "total"))
