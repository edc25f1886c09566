"""Observed weeks, the newest week and the history weeks of each table.

Each table picks its own weeks.  Its observed weeks are the distinct Mondays
of its non-null dates; the newest one anchors the feature rows.  History is
the three oldest of the four newest observed weeks, or all of them when there
are three or fewer.  A null date counts as one extra, oldest week in that
choice (it can push a real week out) but its rows never qualify.

The distinct weeks of a table are bounded by its calendar span (52 a year), so
they are brought to the driver and turned into literal date ranges.  Those
ranges reach the Parquet scans as pushed filters, so only the needed row
groups are read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.weeks import week_start

HISTORY_SPAN = 4   # look at the four newest observed weeks ...
HISTORY_WEEKS = 3  # ... and keep the three oldest of them


@dataclass(frozen=True)
class WeekWindow:
    """Observed weeks of one table and the choice made from them."""
    observed: tuple[dt.date, ...]
    has_null: bool

    @property
    def latest(self) -> dt.date | None:
        return self.observed[-1] if self.observed else None

    @property
    def history(self) -> tuple[dt.date, ...]:
        return choose_history(self.observed, self.has_null)

    def cut(self, cutoff: dt.date) -> "WeekWindow":
        """The window as it was when nothing after ``cutoff`` existed."""
        return WeekWindow(tuple(w for w in self.observed if w <= cutoff), self.has_null)


def choose_history(observed, has_null: bool,
                   span: int = HISTORY_SPAN, keep: int = HISTORY_WEEKS) -> tuple[dt.date, ...]:
    """Three oldest of the four newest weeks; a null date is the oldest week."""
    seq = ([None] if has_null else []) + sorted(observed)
    chosen = seq[-span:][:keep]
    return tuple(w for w in chosen if w is not None)


def week_windows(dated: dict[str, tuple[DataFrame, str]]) -> dict[str, WeekWindow]:
    """WeekWindow per table, from one job over the union of the date columns.

    ``dated`` maps a table name to (frame, date column).  Only the date column
    is read; the distinct weeks are combined map-side before the shuffle.
    """
    parts = [df.select(F.lit(name).alias("t"), week_start(F.col(col)).alias("w"))
             for name, (df, col) in dated.items()]
    weeks = reduce(DataFrame.unionByName, parts).distinct().collect()
    out = {}
    for name in dated:
        ws = sorted(r.w for r in weeks if r.t == name and r.w is not None)
        out[name] = WeekWindow(tuple(ws), any(r.t == name and r.w is None for r in weeks))
    return out


def in_weeks(date_col: Column, weeks) -> Column:
    """Literal predicate: the date falls in one of the given Monday weeks."""
    weeks = sorted(set(weeks))
    if not weeks:
        return F.lit(False)
    # Merge consecutive weeks into one range so the pushed filter stays short.
    ranges = []
    for w in weeks:
        if ranges and ranges[-1][1] + dt.timedelta(days=1) == w:
            ranges[-1][1] = w + dt.timedelta(days=6)
        else:
            ranges.append([w, w + dt.timedelta(days=6)])
    preds = [date_col.between(F.lit(lo), F.lit(hi)) for lo, hi in ranges]
    return reduce(lambda a, b: a | b, preds)


def history_windows(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, week_start, role ('latest' | 'history'), rows."""
    from tapline.sources.tables import DATE_COLUMN
    dated = {n: (tables[n], DATE_COLUMN[n]) for n in ("prints", "taps", "pays")}
    windows = week_windows(dated)
    spark = next(iter(tables.values())).sparkSession
    chosen = []
    for name, win in windows.items():
        if win.latest is not None:
            chosen.append((name, win.latest, "latest"))
        chosen.extend((name, w, "history") for w in win.history)
    roles = spark.createDataFrame(chosen, "table_name string, week_start date, role string")
    wanted = {name: {w for n, w, _ in chosen if n == name} for name in dated}
    counts = reduce(DataFrame.unionByName, [
        df.where(in_weeks(F.col(col), wanted[name]))
          .select(F.lit(name).alias("table_name"), week_start(F.col(col)).alias("week_start"))
        for name, (df, col) in dated.items()
    ]).groupBy("table_name", "week_start").agg(F.count(F.lit(1)).alias("rows"))
    # ``roles`` holds at most four rows per table: safe to broadcast.
    return (F.broadcast(roles).join(counts, ["table_name", "week_start"], "left")
            .select("table_name", "week_start", "role",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
