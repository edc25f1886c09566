"""Data contracts proposed from landed files alone.

Every value is checked against all candidate types in one pass, and only counts
for each file, column and type go on.  What most files hold, and most values
allow, becomes the contract; a few broken files or values don't change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.csv_fields import split_csv_line
from tapline.functions.tokens import csv_token_valid, json_value_valid, type_family
from tapline.sources.landing import csv_data_lines, json_lines

CANDIDATES = ("boolean", "bigint", "double", "date", "timestamp")  # the first that fits is taken
FILES, VALUES = 90, 95  # percentages that decide
COLUMN = ["dataset", "key", "field"]


def _csv_values(landing: DataFrame) -> DataFrame:
    """dataset, file, key, field (null), kind, text of every token, and one row without kind for each header column."""
    heads = (landing.where(F.col("line_no") == 1).select("dataset", "file", F.explode(split_csv_line(F.col("line"))).alias("key"))
             .where(F.col("key").isNotNull()).withColumns({"kind": F.lit(None).cast("string"), "text": F.lit(None).cast("string")}))
    datasets = landing.where(F.col("line_no") == 1).select("dataset", "file")
    cells = (csv_data_lines(landing).join(datasets, "file").select("dataset", "file", "fields", F.posexplode("header").alias("at", "key"))
             .select("dataset", "file", "key", F.get("fields", F.col("at")).alias("text")).where("key is not null and text is not null"))
    return heads.unionByName(cells.withColumn("kind", F.lit("string"))).withColumn("field", F.lit(None).cast("string"))


def _json_values(landing: DataFrame) -> DataFrame:
    """The same of every top-level key, with ``field`` null, and of every key of the objects below."""
    top = json_lines(landing).select("dataset", "file", F.explode("entries").alias("e"))
    own = F.struct(F.lit(None).cast("string").alias("key"), F.col("e.kind").alias("kind"), F.col("e.text").alias("text"))
    every = F.concat(F.array(own), F.coalesce("e.fields", F.array().cast("array<struct<key:string,kind:string,text:string>>")))
    return top.select("dataset", "file", F.col("e.key").alias("key"), F.explode(every).alias("v")).select(
        "dataset", "file", "key", F.col("v.key").alias("field"), "v.kind", "v.text")


def _types(landing: DataFrame, values: DataFrame, valid, candidates: tuple[str, ...]) -> DataFrame:
    """dataset, key, field, declared_type (string, or object where most values are objects) of columns that most files have."""
    there = F.coalesce(F.col("kind") != "null", F.lit(False))
    fits = {f"fits_{t}": there & valid(t) for t in candidates} | {"fits_object": there & (F.col("kind") == "object")}
    files = landing.groupBy("dataset").agg(F.count_distinct("file").alias("files"))
    per_file = values.groupBy(*COLUMN, "file").agg(F.count_if(there).alias("n"), *[F.count_if(c).alias(name) for name, c in fits.items()])
    total = per_file.groupBy(*COLUMN).agg(F.count("*").alias("in_files"), F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in fits])
    kind = F.lit("string")
    for name in reversed(list(fits)):
        kind = F.when((F.col("n") > 0) & (100 * F.col(name) >= VALUES * F.col("n")), name.removeprefix("fits_")).otherwise(kind)
    return total.join(files, "dataset").where(100 * F.col("in_files") >= FILES * F.col("files")).select(*COLUMN, kind.alias("declared_type"))


def _number(order: list[str], *groups: str) -> Column:
    return F.row_number().over(Window.partitionBy(*groups).orderBy(*order))


def propose_contracts(csv_landing: DataFrame, landing_json: DataFrame) -> DataFrame:
    """Catalog rows for every dataset: dataset, run_order, format, stage, ordinal,
    column_name, declared_type, allow_new_columns.

    ``csv_landing`` has dataset, file, line_no, line_id and line, as
    ``landing_json`` has.  A column is proposed if nine of ten files have it, with
    the first type that 19 of 20 values allow, else as string.  A JSON key whose
    values are objects becomes a struct of their keys, chosen alike; objects below
    those, or without such keys, are strings.  The flat stage of a JSON dataset has
    a struct's fields in its place.
    """
    csv = _types(csv_landing, _csv_values(csv_landing), lambda t: csv_token_valid(F.col("text"), type_family(t)), CANDIDATES).withColumn("format", F.lit("csv"))
    json = _types(landing_json, _json_values(landing_json), lambda t: json_value_valid(F.col("kind"), F.col("text"), type_family(t)),
                  CANDIDATES[:4]).withColumn("format", F.lit("ndjson"))
    found = csv.unionByName(json)
    simple = F.when(F.col("declared_type") == "object", "string").otherwise(F.col("declared_type"))
    fields = (found.where("field is not null").groupBy("dataset", "key")
              .agg(F.array_sort(F.collect_list(F.struct("field", simple.alias("type")))).alias("fields")))
    columns = found.where("field is null").drop("field").join(fields, ["dataset", "key"], "left").withColumn(
        "fields", F.when(F.col("declared_type") == "object", F.col("fields")))
    struct = F.concat(F.lit("struct<"), F.array_join(F.transform("fields", lambda f: F.concat(f["field"], F.lit(":"), f["type"])), ","), F.lit(">"))
    raw = columns.select("dataset", "format", F.lit("raw").alias("stage"), F.col("key").alias("column_name"), F.coalesce(struct, simple).alias("declared_type"),
                         _number(["key"], "dataset").alias("ordinal"))
    whole = F.array(F.struct(F.col("key").alias("field"), simple.alias("type")))
    flat = (columns.where("format = 'ndjson'").select("dataset", "format", "key", F.posexplode(F.coalesce("fields", whole)).alias("at", "f"))
            .select("dataset", "format", F.lit("flat").alias("stage"), F.col("f.field").alias("column_name"), F.col("f.type").alias("declared_type"),
                    _number(["key", "at"], "dataset").alias("ordinal")))
    # The window over all datasets holds one row for each.
    orders = found.select("dataset").distinct().select("dataset", F.row_number().over(Window.orderBy("dataset")).alias("run_order"))
    return raw.unionByName(flat).join(orders, "dataset").select(
        "dataset", "run_order", "format", "stage", "ordinal", "column_name", "declared_type", F.lit(True).alias("allow_new_columns"))
