"""Named jobs over a folder of tables.

Each job takes ``(spark, folder)``, reads the Parquet tables it needs from the
folder and returns a DataFrame; parameters have the defaults documented on the
underlying operator.  Jobs that write (exports, reports) write below
``output_root(spark)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tapline.operators import attribution, drift, features, profiling, ranking, reach, weeks
from tapline.session import checkpoint_dir
from tapline.sources import sinks
from tapline.sources.tables import read_table, read_typed

LOAD_TEST_USER = 77000001
DEFAULT_CUTOFF = dt.date(2025, 5, 4)


def output_root(spark: SparkSession) -> str:
    """Folder for exports and reports: ``tapline.output.dir`` when set, else a
    folder inside the shared checkpoint folder."""
    root = spark.conf.get("tapline.output.dir", None)
    return (root or f"{checkpoint_dir(spark)}/tapline-output").rstrip("/")


def weekly_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.weekly_features(read_typed(spark, folder))


def cutoff_features(spark: SparkSession, folder: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return features.weekly_features(read_typed(spark, folder), cutoff=cutoff)


def feature_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every past anchor week, stored with one partition for each week."""
    return sinks.replace(features.feature_backfill(read_typed(spark, folder)),
                         f"{output_root(spark)}/feature_backfill", ["anchor_week"])


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each feature's distribution from week to week, over the stored backfill."""
    return drift.feature_drift(feature_backfill(spark, folder), f"{output_root(spark)}/feature_values")


def payment_attribution(spark: SparkSession, folder: str, days: int = 21) -> DataFrame:
    return attribution.payment_attribution(read_typed(spark, folder), days)


def span_reach(spark: SparkSession, folder: str, last_week: dt.date | None = None) -> DataFrame:
    """Users reached by each offer over spans of weeks, from stored weekly sketches."""
    sketches = sinks.replace(reach.weekly_sketches(read_table(spark, folder, "prints")),
                             f"{output_root(spark)}/weekly_reach")
    return reach.span_reach(sketches, last_week)


def offer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.offer_ranking(read_typed(spark, folder))


def print_click_flag(spark: SparkSession, folder: str) -> DataFrame:
    return features.print_click_flag(read_typed(spark, folder))


def rolling_three_week_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.rolling_three_week_features(read_typed(spark, folder))


def user_offer_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_offer_weekly_counts(read_typed(spark, folder))


def history_windows(spark: SparkSession, folder: str) -> DataFrame:
    return weeks.history_windows(read_typed(spark, folder))


def offer_week_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.offer_week_summary(read_typed(spark, folder))


def position_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.position_ctr(read_typed(spark, folder))


def weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.weekly_counts(read_typed(spark, folder))


def week_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.week_gaps(read_typed(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(read_typed(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_rows(read_typed(spark, folder))


def value_prop_variants(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.value_prop_variants(read_typed(spark, folder))


def orphan_taps(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.orphan_taps(read_typed(spark, folder))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_users(read_typed(spark, folder))


def offer_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.offer_catalog(read_typed(spark, folder))


def range_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.range_audit(read_typed(spark, folder))


def user_preview(spark: SparkSession, folder: str, user_id: int = LOAD_TEST_USER) -> DataFrame:
    return profiling.user_preview(read_typed(spark, folder), user_id)


def user_activity(spark: SparkSession, folder: str, user_id: int = LOAD_TEST_USER) -> DataFrame:
    return profiling.user_activity(read_typed(spark, folder), user_id)


# ------------------------------------------------------------ landed files

def _landing(spark: SparkSession, folder: str):
    from tapline.contracts import load_contracts
    contracts = load_contracts(read_table(spark, folder, "schema_catalog"))
    return (read_table(spark, folder, "landing_csv"), read_table(spark, folder, "landing_json"),
            contracts)


def _csv_contract(contracts):
    return next(c for c in contracts.values() if c.format == "csv")


def raw_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import quality
    landing_csv, _, contracts = _landing(spark, folder)
    return quality.raw_report_csv(landing_csv, _csv_contract(contracts)).select(
        "file", "rows", "source_columns", "missing_columns", "new_columns", "wrong_types", "ok")


def raw_report_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import quality
    _, landing_json, contracts = _landing(spark, folder)
    return quality.raw_report_ndjson(landing_json, contracts).select(
        "dataset", "file", "rows", "source_columns", "missing_columns", "new_columns",
        "wrong_types", "ok")


def csv_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import quality
    landing_csv, _, contracts = _landing(spark, folder)
    return quality.csv_type_audit(landing_csv, _csv_contract(contracts))


def ndjson_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import quality
    _, landing_json, contracts = _landing(spark, folder)
    return quality.ndjson_type_audit(landing_json, contracts)


def ndjson_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import quality
    return quality.ndjson_line_audit(read_table(spark, folder, "landing_json"))


def raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw report of every landed file, without writing."""
    from tapline.operators import quality
    landing_csv, landing_json, contracts = _landing(spark, folder)
    return quality.raw_validation_run(landing_csv, landing_json, contracts)


def validation_policy(spark: SparkSession, folder: str, strict: bool = True,
                      allow_new_columns: bool | None = None) -> DataFrame:
    from tapline.operators import quality
    _, _, contracts = _landing(spark, folder)
    return quality.apply_policy(raw_reports(spark, folder), contracts, strict, allow_new_columns)


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import quality
    return quality.validation_summary(raw_reports(spark, folder))


def quality_history(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Each landing day against the one before; the figures compared are kept
    under the run's date (today by default), beside those of other dates."""
    from tapline.operators import quality
    summary = sinks.replace(quality.validation_summary(raw_reports(spark, folder)),
                            f"{output_root(spark)}/quality_history/run_date={run_date or dt.date.today()}")
    return quality.quality_history(summary)


def dataset_raw_report(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import quality
    _, _, contracts = _landing(spark, folder)
    return sinks.replace(quality.dataset_raw_report(raw_reports(spark, folder), contracts),
                         f"{output_root(spark)}/dataset_reports", ["dataset"])


def raw_validation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write one raw report per landed file (replacing that file's earlier
    report) and return the reports read back."""
    from tapline.plans import pipeline
    landing = pipeline.Landing(*_landing(spark, folder))
    root = output_root(spark)
    parts = [pipeline.dataset_reports(landing, c) for c in landing.contracts.values()]
    reports = parts[0]
    for p in parts[1:]:
        reports = reports.unionByName(p)
    path = pipeline.write_raw_reports(reports, root)
    from pyspark.sql import functions as F
    files = landing.csv.select("file").unionByName(landing.json.select("file")).distinct()
    stored = spark.read.schema(
        "file string, rows bigint, source_columns array<string>, missing_columns array<string>, "
        "new_columns array<string>, wrong_types array<string>, ok boolean, "
        "expected_schema map<string,string>, dataset string, landing_day date").json(path)
    return (stored.join(files, "file", "left_semi")
            .select("dataset", "file", "landing_day", "rows", "source_columns",
                    "missing_columns", "new_columns", "wrong_types", "ok")
            .withColumn("landing_day", F.col("landing_day").cast("date")))


def column_history(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import landing_views
    return landing_views.column_history(read_table(spark, folder, "landing_csv"),
                                        read_table(spark, folder, "landing_json"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import landing_views
    return landing_views.late_arrivals(read_table(spark, folder, "landing_csv"),
                                       read_table(spark, folder, "landing_json"))


def csv_tokens(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import landing_views
    return landing_views.csv_tokens(read_table(spark, folder, "landing_csv"))


def csv_token_type_matrix(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import landing_views
    return landing_views.csv_token_type_matrix(read_table(spark, folder, "landing_csv"))


def ndjson_token_type_matrix(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import landing_views
    return landing_views.ndjson_token_type_matrix(read_table(spark, folder, "landing_json"))


def contract_check(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import landing_views
    return landing_views.contract_check(read_table(spark, folder, "schema_catalog"))


def _ok_files(reports: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F
    return reports.where(F.col("ok")).select("file")


def csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import quality
    from tapline.sources.typed_landing import csv_typed
    landing_csv, _, contracts = _landing(spark, folder)
    c = _csv_contract(contracts)
    return csv_typed(landing_csv, c, _ok_files(quality.raw_report_csv(landing_csv, c)))


def ndjson_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import quality
    from tapline.sources.typed_landing import ndjson_typed
    _, landing_json, contracts = _landing(spark, folder)
    ok = _ok_files(quality.raw_report_ndjson(landing_json, contracts))
    parts = [ndjson_typed(landing_json, c, ok) for c in contracts.values() if c.is_events]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ndjson_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sort non-blank NDJSON lines into loaded and quarantined; write the
    quarantined lines with reason and text, and the loaded ones typed."""
    from tapline.plans import ingest
    _, landing_json, contracts = _landing(spark, folder)
    return ingest.quarantine_ndjson(landing_json, contracts, output_root(spark))


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sort CSV data lines into loaded and quarantined, writing both."""
    from tapline.plans import ingest
    landing_csv, _, contracts = _landing(spark, folder)
    return ingest.quarantine_csv(landing_csv, _csv_contract(contracts), output_root(spark))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed file's lines; counts for each file and day are stored first."""
    from tapline.plans import reconciliation
    landing_csv, landing_json, contracts = _landing(spark, folder)
    counts = reconciliation.daily_line_counts(landing_csv, landing_json, contracts)
    return reconciliation.reconcile(sinks.replace(counts, f"{output_root(spark)}/daily_line_counts"))


def flat_report(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.plans import checks
    return checks.flat_report(spark, *_landing(spark, folder), output_root(spark))


def flat_report_generic(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.plans import checks
    return checks.flat_report_generic(spark, *_landing(spark, folder))


def read_error_report(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.plans import checks
    return checks.read_error_report(spark, *_landing(spark, folder), output_root(spark))


def gated_load(spark: SparkSession, folder: str, first: dt.date | None = None,
               last: dt.date | None = None) -> DataFrame:
    """Prepared rows of all datasets, or no rows when a dataset fails its gate
    (the failure is in the written reports and in the run's status)."""
    from tapline.plans import pipeline
    landing = pipeline.Landing(*_landing(spark, folder))
    return _gated(spark, lambda: pipeline.gated_load(spark, landing, output_root(spark), first, last), pipeline.PREPARED_SCHEMA)


def end_to_end_run(spark: SparkSession, folder: str, first: dt.date | None = None,
                   last: dt.date | None = None) -> DataFrame:
    """Exported feature rows of the landed files, or no rows (and no export)
    when a stage fails; the run's status tells which."""
    from tapline.plans import pipeline
    landing = pipeline.Landing(*_landing(spark, folder))
    return _gated(spark, lambda: pipeline.end_to_end(spark, landing, output_root(spark), first, last), pipeline.FEATURE_SCHEMA)


def _gated(spark: SparkSession, job, schema: str) -> DataFrame:
    """Result of ``job``, or no rows after a failed gate.

    Callers of a job that returns a DataFrame find the outcome in ``run_status``
    beside the reports: one row, replaced by every run, whose ``ok`` is true or
    whose other columns name the dataset, the stage and the report that failed.
    """
    from tapline.plans import pipeline
    status = (True, None, None, None, None)
    try:
        out = job()
    except pipeline.GateFailure as failure:
        status = (False, failure.dataset, failure.stage, failure.report, str(failure))
        out = spark.createDataFrame([], schema)
    (spark.createDataFrame([status], "ok boolean, dataset string, stage string, report string, message string")
     .write.mode("overwrite").json(f"{output_root(spark)}/run_status"))
    return out


def feature_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write weekly features as CSV and Parquet; return the row count."""
    from pyspark.sql import functions as F

    from tapline.plans import pipeline
    stored = pipeline.export_features(features.weekly_features(read_typed(spark, folder)),
                                      f"{output_root(spark)}/feature_export")
    return stored.agg(F.count(F.lit(1)).alias("rows"))


def dated_export(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Store weekly features under a run date (today by default)."""
    from tapline.plans import pipeline
    return pipeline.dated_export(features.weekly_features(read_typed(spark, folder)),
                                 f"{output_root(spark)}/dated_export",
                                 run_date or dt.date.today())


def scheduled_rerun(spark: SparkSession, folder: str, retries: int = 1) -> DataFrame:
    """One scheduled run: prepare the current rows that features need, report
    them, compute the features from the prepared tables and export both formats
    (replacing any partial output); retry once after a failure."""
    from tapline.plans import pipeline
    root = f"{output_root(spark)}/scheduled"

    def job():
        prepared = pipeline.prepare_tables(read_typed(spark, folder), root)
        return pipeline.export_features(features.weekly_features(prepared), root)
    return pipeline.with_retry(job, retries)


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import approx
    return approx.approx_distinct_users(read_typed(spark, folder))


def approx_top_users(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import approx
    counters = sinks.replace(approx.heavy_user_counters(read_typed(spark, folder)),
                             f"{output_root(spark)}/heavy_user_counters")
    return approx.heavy_users(counters)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import approx
    return approx.approx_amount_quantiles(read_table(spark, folder, "pays"))


def click_propensity(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.operators import propensity
    return propensity.click_propensity(read_typed(spark, folder), f"{output_root(spark)}/click_propensity")


def streaming_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.streaming import jobs
    return jobs.streaming_weekly_counts(spark, folder)


def streaming_offer_week_summary(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.streaming import jobs
    return jobs.streaming_offer_week_summary(spark, folder)


def streaming_weekly_features(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.streaming import jobs
    return jobs.streaming_weekly_features(spark, folder)


def streaming_raw_validation(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.streaming import jobs
    return jobs.streaming_raw_validation(spark, folder)


def streaming_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from tapline.streaming import jobs
    return jobs.streaming_ingest(spark, folder)


def csv_date_inference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Date tokens of each CSV file that its own prevailing form doesn't read."""
    from tapline.operators.date_audit import date_form_audit
    landing_csv, _, contracts = _landing(spark, folder)
    return date_form_audit(landing_csv, _csv_contract(contracts))


def renamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed replacement of every declared column that a landed file lacks; the
    files' reports are stored first."""
    from tapline.operators.renames import renamed_columns as propose
    landing_csv, landing_json, contracts = _landing(spark, folder)
    reports = sinks.replace(raw_reports(spark, folder), f"{output_root(spark)}/rename_reports")
    return propose(landing_csv, landing_json, contracts, reports)


def volume_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Landing days with unusually few or many rows for their weekday."""
    from tapline.operators import volume
    return volume.volume_alarms(read_table(spark, folder, "landing_csv"), read_table(spark, folder, "landing_json"))


def partner_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payment lines of all partners, or why a line can't be loaded; both kinds are stored."""
    from tapline.contracts import load_contracts
    from tapline.plans import partners
    contract = _csv_contract(load_contracts(read_table(spark, folder, "schema_catalog")))
    return partners.load_partner_files(read_table(spark, folder, "landing_partner"), contract, f"{output_root(spark)}/partners")


def contract_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed contracts of all landed sources, declared or not."""
    from pyspark.sql import functions as F

    from tapline.operators.proposals import propose_contracts
    columns = ["dataset", "file", "line_no", "line_id", "line"]
    declared = read_table(spark, folder, "landing_csv").withColumn("dataset", F.lit("pays")).select(*columns)
    partners = read_table(spark, folder, "landing_partner").withColumn("dataset", F.col("partner")).select(*columns)
    return propose_contracts(declared.unionByName(partners), read_table(spark, folder, "landing_json"))
