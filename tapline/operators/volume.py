"""Landing days with far fewer or far more rows than the weekday usually brings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.text import is_blank
from tapline.sources.landing import landing_day

WEEKS_BACK = 4
LEAST_WEEKS = 2


def volume_alarms(landing_csv: DataFrame, landing_json: DataFrame, csv_dataset: str = "pays", factor: float = 2.0) -> DataFrame:
    """dataset, landing_day, rows, baseline, alarm: every calendar day between a
    dataset's first and last landing day.

    ``baseline`` is the median of the same weekday in the four weeks before, null
    with fewer than two such days; ``alarm`` is low or high beyond ``factor``
    times the baseline.  A day without files has no rows.  Files whose path names
    no landing day are left out.
    """
    day = landing_day(F.col("file")).alias("landing_day")
    lines = (landing_json.select("dataset", day, (~is_blank(F.col("line"))).alias("is_row"))
             .unionByName(landing_csv.select(F.lit(csv_dataset).alias("dataset"), day, (F.col("line_no") > 1).alias("is_row"))))
    landed = lines.where(F.col("landing_day").isNotNull()).groupBy("dataset", "landing_day").agg(F.count_if("is_row").alias("rows"))
    calendar = (landed.groupBy("dataset").agg(F.min("landing_day").alias("first"), F.max("landing_day").alias("last"))
                .select("dataset", F.explode(F.sequence("first", "last")).alias("landing_day")))
    daily = calendar.join(landed, ["dataset", "landing_day"], "left").fillna(0, ["rows"])
    # The window holds one row for each calendar day of a dataset.
    by_day = Window.partitionBy("dataset").orderBy("landing_day")
    earlier = F.array_sort(F.array_compact(F.array(*[F.lag("rows", 7 * w).over(by_day) for w in range(1, WEEKS_BACK + 1)])))
    n = F.size("earlier")
    median = (F.get("earlier", F.floor((n - 1) / 2).cast("int")) + F.get("earlier", F.floor(n / 2).cast("int"))) / 2
    return (daily.withColumn("earlier", earlier)
            .withColumn("baseline", F.when(n >= LEAST_WEEKS, median))
            .select("dataset", "landing_day", "rows", "baseline",
                    F.when(F.col("rows") < F.col("baseline") / factor, "low").when(F.col("rows") > F.col("baseline") * factor, "high").alias("alarm")))
