"""Monday-to-Sunday weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day`` (a date; null stays null)."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "week")


def week_end(monday: Column | str) -> Column:
    """The Sunday closing the week that starts on ``monday``."""
    return F.date_add(F.col(monday) if isinstance(monday, str) else monday, 6)
