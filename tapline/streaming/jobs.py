"""Streaming jobs over the event tables and the landed lines.

Two patterns are used:

* Aggregates (weekly counts, offer summary) add up each micro-batch at the
  finest grain the figures need and append it to a store partitioned by batch
  id.  The final figures are an aggregation over the store, so late rows always
  update old weeks, and no task holds the groups of all batches in memory.
* Jobs whose result depends on the whole input (features, file reports,
  header-bound CSV lines) append each micro-batch to a store partitioned by
  batch id (rewriting a batch replaces it, so a retried batch is idempotent)
  and then refresh only what the batch touched.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.weeks import week_start
from tapline.sources.tables import DATE_COLUMN, TYPED_TABLES, activity
from tapline.session import checkpoint_dir


def _root(spark: SparkSession, name: str, folder: str) -> str:
    """State and outputs of one streaming job over one input folder: a job
    resumes only from its own progress on the same input."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/tapline-streams/{name}/{key}"


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of the folder read as a file stream (new files are new rows)."""
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name}*.parquet")


def stream_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The three event tables as one stream in the ``activity`` shape."""
    return activity({n: stream_table(spark, folder, n) for n in TYPED_TABLES})


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def _stored_grain(rows: DataFrame, add_up, root: str) -> DataFrame:
    """``add_up`` of each micro-batch, from all batches so far.  A group has a row
    for each batch that brought some of it; a batch that is run again replaces its own."""
    store = f"{root}/grain_batches"
    _run(rows.writeStream.foreachBatch(lambda batch, batch_id: _store_batch(add_up(batch), store, batch_id)),
         f"{root}/batches_checkpoint")
    return rows.sparkSession.read.schema(add_up(rows).schema).parquet(store)  # also if no rows came


def streaming_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct users and distinct days per table and week, kept
    current as rows stream in (late rows update their week)."""
    root = _root(spark, "weekly_counts", folder)
    rows = stream_activity(spark, folder)
    g = _stored_grain(rows, lambda batch: (
        batch.groupBy("table_name", week_start(F.col("day")).alias("week_start"), "user_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))), root)
    return (g.groupBy("table_name", "week_start")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count_distinct("user_id").cast("bigint").alias("users"),
                 F.count_distinct("day").cast("bigint").alias("days")))


def streaming_offer_week_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer text and week: volumes, reached users, spend and tap rate,
    kept current as rows stream in."""
    root = _root(spark, "offer_week_summary", folder)
    rows = stream_activity(spark, folder).where(F.col("day").isNotNull())
    g = _stored_grain(rows, lambda batch: (
        batch.groupBy("value_prop", week_start(F.col("day")).alias("week_start"), "table_name", "user_id")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum(F.col("total").try_cast("decimal(20,2)")).alias("amount"))), root)
    is_p = F.col("table_name") == "prints"
    out = (g.groupBy("value_prop", "week_start")
           .agg(F.sum(F.when(is_p, F.col("n")).otherwise(0)).cast("bigint").alias("prints"),
                F.sum(F.when(F.col("table_name") == "taps", F.col("n")).otherwise(0)).cast("bigint").alias("taps"),
                F.sum(F.when(F.col("table_name") == "pays", F.col("n")).otherwise(0)).cast("bigint").alias("pays"),
                F.count_distinct(F.when(is_p, F.col("user_id"))).cast("bigint").alias("users"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))
    return out.withColumn("tap_rate", F.when(F.col("prints") > 0,
                                             F.col("taps").cast("double") / F.col("prints")))


# ----------------------------------------------------- store-and-refresh jobs

def _store_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _as_tables(stored: DataFrame) -> dict[str, DataFrame]:
    def ev(name: str) -> DataFrame:
        return stored.where(F.col("table_name") == name).select(
            "day", F.struct("position", "value_prop").alias("event_data"), "user_id")
    pays = stored.where(F.col("table_name") == "pays").select(
        F.col("day").alias("pay_date"), "total", "user_id", "value_prop")
    return {"prints": ev("prints"), "taps": ev("taps"), "pays": pays}


def streaming_weekly_features(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly feature table, replaced whenever a micro-batch brings rows."""
    from tapline.operators.features import weekly_features
    from tapline.sources import sinks
    root = _root(spark, "weekly_features", folder)
    store, published = f"{root}/rows", f"{root}/features"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, store, batch_id)
        stored = spark.read.parquet(store)
        sinks.write_parquet(weekly_features(_as_tables(stored)), published)

    _run(stream_activity(spark, folder).writeStream.foreachBatch(refresh), f"{root}/checkpoint")
    return spark.read.parquet(published)


def _stream_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stream_table(spark, folder, name)


REPORT_BUCKETS = 64


def streaming_raw_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file raw reports kept current as landed lines arrive: a batch
    refreshes the reports of the files it touched (by hash bucket of file)."""
    from tapline.contracts import load_contracts
    from tapline.operators import quality
    from tapline.sources.tables import read_table
    contracts = load_contracts(read_table(spark, folder, "schema_catalog"))
    root = _root(spark, "raw_validation", folder)
    reports = f"{root}/reports"
    bucket = F.pmod(F.hash("file"), F.lit(REPORT_BUCKETS))

    def lines_of(kind: str, schema_cols: list[str]):
        path = f"{root}/{kind}_lines"

        def refresh(batch: DataFrame, batch_id: int) -> None:
            _store_batch(batch, path, batch_id)
            touched = [r.b for r in batch.select(bucket.alias("b")).distinct().collect()]
            if not touched:
                return
            stored = spark.read.parquet(path).where(bucket.isin(touched)).select(*schema_cols)
            if kind == "csv":
                rep = quality.raw_report_csv(stored, next(c for c in contracts.values()
                                                          if c.format == "csv"))
            else:
                rep = quality.raw_report_ndjson(stored, contracts)
            (rep.select(*quality.REPORT_COLUMNS).withColumn("bucket", bucket)
             .withColumn("kind", F.lit(kind))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("kind", "bucket").parquet(reports))
        return refresh

    _run(_stream_landing(spark, folder, "landing_csv").writeStream.foreachBatch(
        lines_of("csv", ["line_id", "file", "line_no", "line"])), f"{root}/checkpoint_csv")
    _run(_stream_landing(spark, folder, "landing_json").writeStream.foreachBatch(
        lines_of("json", ["line_id", "dataset", "file", "line_no", "line"])), f"{root}/checkpoint_json")
    return spark.read.parquet(reports).select(*quality.REPORT_COLUMNS)


def _earlier_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines that earlier batches wrote to ``path``; none while the folder is absent or empty."""
    schema = "line_id bigint, kind string, batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def streaming_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flat rows of every loadable landed line, exactly once.

    NDJSON lines are sorted on arrival.  A CSV data line needs its file's
    header, which may come in a later batch, so each batch sorts the stored
    CSV lines that have a header and no output yet.
    """
    from tapline.contracts import load_contracts
    from tapline.operators.landing_views import csv_quarantine, ndjson_quarantine
    from tapline.plans.ingest import loaded_csv_rows, loaded_ndjson_rows
    from tapline.sources.tables import read_table
    contracts = load_contracts(read_table(spark, folder, "schema_catalog"))
    csv_contract = next(c for c in contracts.values() if c.format == "csv")
    root = _root(spark, "ingest", folder)
    out, quarantine, csv_store = f"{root}/loaded", f"{root}/quarantine", f"{root}/csv_lines"

    def write_out(rows: DataFrame, bad: DataFrame, kind: str, batch_id: int) -> None:
        for df, path in ((rows, out), (bad, quarantine)):
            (df.withColumn("kind", F.lit(kind)).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("kind", "batch_id").parquet(path))

    json_store = f"{root}/json_lines"

    def json_batch(batch: DataFrame, batch_id: int) -> None:
        # Decisions and parsed entries are stored first; typing reads them.
        _store_batch(ndjson_quarantine(batch, contracts), json_store, batch_id)
        sorted_lines = (spark.read.parquet(json_store)
                        .where(F.col("batch_id") == batch_id).drop("batch_id"))
        write_out(loaded_ndjson_rows(sorted_lines),
                  sorted_lines.where(F.col("status") == "quarantined")
                  .select("line_id", "reason", "line"), "json", batch_id)

    def csv_batch(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, csv_store, batch_id)
        stored = spark.read.parquet(csv_store).drop("batch_id")
        done = (_earlier_lines(spark, out).union(_earlier_lines(spark, quarantine))
                .where((F.col("kind") == "csv") & (F.col("batch_id") < batch_id)).select("line_id"))
        pending = stored.join(done, "line_id", "left_anti")
        # Header lines never get an output row, so they stay pending and are
        # always at hand for the data lines of their file.
        has_header = pending.where(F.col("line_no") == 1).select("file").distinct()
        ready = pending.join(has_header, "file", "left_semi")
        ready_path = f"{root}/csv_ready"
        _store_batch(csv_quarantine(ready.select("line_id", "file", "line_no", "line"),
                                    csv_contract), ready_path, batch_id)
        sorted_lines = (spark.read.parquet(ready_path)
                        .where(F.col("batch_id") == batch_id).drop("batch_id"))
        write_out(loaded_csv_rows(sorted_lines, csv_contract),
                  sorted_lines.where(F.col("status") == "quarantined")
                  .select("line_id", "reason", "line"), "csv", batch_id)

    _run(_stream_landing(spark, folder, "landing_json").writeStream.foreachBatch(json_batch),
         f"{root}/checkpoint_json")
    _run(_stream_landing(spark, folder, "landing_csv").writeStream.foreachBatch(csv_batch),
         f"{root}/checkpoint_csv")
    return spark.read.parquet(out).select("line_id", "dataset", "day", "position", "value_prop",
                                          "user_id", "total")
