"""Which new column of a landed file stands for a declared one that is missing.

Only files with a missing column are read again.  Their new columns' values are
counted first, so that a value that fills a third of the rows is compared once.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.contracts import Contract
from tapline.functions.assignment import pair_names
from tapline.functions.tokens import csv_token_valid, json_value_valid, type_family
from tapline.sources.landing import csv_data_lines, json_lines

PAIRS = "array<struct<column_name:string,proposed:string>>"


def _values(landed: DataFrame, contract: Contract, files: DataFrame) -> DataFrame:
    """file, name, kind, text of every value in the files, declared or not; CSV values are strings."""
    lines = landed.join(files.select("file"), "file", "left_semi")
    if contract.format == "csv":
        named = csv_data_lines(lines).select("file", "header", "fields", F.posexplode("header").alias("at", "name"))
        token = F.get("fields", F.col("at"))
        return named.where(F.array_position("header", F.col("name")) == F.col("at") + 1).select(
            "file", "name", F.when(token.isNotNull(), "string").otherwise("null").alias("kind"), token.alias("text"))
    return (json_lines(lines.where(F.col("dataset") == contract.dataset))
            .select("file", F.explode("entries").alias("e")).select("file", F.col("e.key").alias("name"), "e.kind", "e.text"))


def _valid(contract: Contract, declared: str) -> Column:
    family = type_family(declared)
    if family == "struct":
        return F.col("kind").isin("null", "object")
    if contract.format == "csv":
        return csv_token_valid(F.col("text"), family)
    return json_value_valid(F.col("kind"), F.col("text"), family)


def _pairs(missing: pd.Series, candidates: pd.Series) -> pd.Series:
    found = [pair_names(list(m), {c["name"]: set(c["fits"]) for c in new}) for m, new in zip(missing, candidates)]
    return pd.Series([[{"column_name": m, "proposed": n} for m, n in pairs.items()] for pairs in found])


def _dataset_renames(landed: DataFrame, contract: Contract, reports: DataFrame) -> DataFrame:
    reports = reports.where(F.col("dataset") == contract.dataset)
    gaps = reports.where(F.size("missing_columns") > 0)
    texts = [n for n, t in contract.raw_columns if type_family(t) == "other"]
    counted = (_values(landed, contract, gaps).where(~F.col("name").isin(contract.raw_names))
               .groupBy("file", "name", "kind", "text").agg(F.count("*").alias("n")))
    # Texts that the column holds in files without faults, one flag for each text column.
    usual = _values(landed, contract, reports.where("ok")).where(F.col("name").isin(texts) & (F.col("kind") == "string"))
    known = usual.groupBy("text").agg(F.collect_set("name").alias("held_by"))
    counted = counted.join(known, "text", "left")

    checks = []
    for name, declared in contract.raw_columns:
        wrong = F.coalesce(F.sum(F.when(~_valid(contract, declared), F.col("n"))), F.lit(0)) == 0
        if name in texts:
            there = F.coalesce(F.sum(F.when(F.array_contains("held_by", name), F.col("n"))), F.lit(0))
            wrong = wrong & (2 * there >= F.coalesce(F.sum(F.when(F.col("kind") != "null", F.col("n"))), F.lit(0)))
        checks.append(F.when(wrong, F.lit(name)))
    fits = counted.groupBy("file", "name").agg(F.array_compact(F.array(*checks)).alias("fits"))
    # A new column without any value fits everywhere.
    new = (gaps.select("file", F.explode("new_columns").alias("name")).join(fits, ["file", "name"], "left")
           .select("file", F.struct("name", F.coalesce("fits", F.array(*map(F.lit, contract.raw_names))).alias("fits")).alias("c"))
           .groupBy("file").agg(F.collect_list("c").alias("candidates")))
    none = F.array().cast("array<struct<name:string,fits:array<string>>>")
    paired = gaps.join(new, "file", "left").withColumn("pairs", F.pandas_udf(_pairs, PAIRS)("missing_columns", F.coalesce("candidates", none)))
    n_paired = F.size(F.filter("pairs", lambda p: p["proposed"].isNotNull()))
    mended = ((n_paired == F.size("missing_columns")) & (F.size("wrong_types") == 0)
              & (F.lit(contract.allow_new_columns) | (F.size("new_columns") == n_paired)))
    return paired.select("dataset", "file", F.explode("pairs").alias("p"), mended.alias("ok_after")).select("dataset", "file", "p.*", "ok_after")


def renamed_columns(landing_csv: DataFrame, landing_json: DataFrame, contracts: dict[str, Contract], reports: DataFrame) -> DataFrame:
    """dataset, file, column_name, proposed, ok_after: one row for each file and declared column it lacks.

    ``reports`` are the files' raw reports.  A new column can stand for a missing
    one if all its values are valid for the declared type and, for texts, at
    least half of them occur in that column in files without faults.
    ``proposed`` is null where no new column is left; ``ok_after`` tells whether
    the file passes its checks once the proposed columns are renamed.
    """
    parts = [_dataset_renames(landing_csv if c.format == "csv" else landing_json, c, reports) for c in contracts.values()]
    return reduce(DataFrame.unionByName, parts)
