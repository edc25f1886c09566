"""Landed files read from storage by path.

A folder of files becomes the same lines that landed tables hold: ``file``
(path below the folder), ``line_no`` and ``line``, so that every check and typed
read applies to files as well.  NDJSON records are lines.  A CSV record ends at a
line break outside double quotes; the breaks inside stay as they are.

Files are read in blocks, and a large file by many tasks.  Whether a block starts
inside a quoted field follows from the number of quotes in the blocks before it,
so only a few numbers for each block pass between them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.text import is_blank

LINES = "file string, block bigint, place bigint, line string"
NO_PATH = "PATH_NOT_FOUND"


def stored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files below ``folder``: file, block and place (which give
    their order) and line, without its line feed.  No such folder gives no lines."""
    try:
        text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    except AnalysisException as error:
        if NO_PATH not in str(error):
            raise
        return spark.createDataFrame([], LINES)
    root = folder.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    path = F.col("_metadata.file_path")
    below = F.substring(path, F.instr(path, root) + len(root), F.length(path))
    return text.select(below.alias("file"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def _without_return(line: Column) -> Column:
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def ndjson_records(lines: DataFrame, dataset: str) -> DataFrame:
    """dataset, file, line_no (not known: null), line_id and line of every line that isn't blank."""
    return lines.where(~is_blank(F.col("line"))).select(
        F.lit(dataset).alias("dataset"), "file", F.lit(None).cast("int").alias("line_no"), F.col("place").alias("line_id"), "line")


def csv_records(lines: DataFrame) -> DataFrame:
    """file, line_no, line_id and line of every record that isn't empty.

    ``line_no`` is the number of the record's first line, or 1 for the first
    record of a file, its header.  A quote that is never closed makes the rest
    of its file one record.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counted = lines.withColumn("quotes", quotes)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counted.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.count("*").alias("lines"))
              .select("file", "block", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("quotes_before"),
                      F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before")))
    so_far = Window.partitionBy("file", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = (counted.withColumns({"quotes_so_far": F.sum("quotes").over(so_far), "lines_so_far": F.count("*").over(so_far)})
              .join(blocks, ["file", "block"])
              .select("file", "place", "line", (F.col("lines_before") + F.col("lines_so_far")).cast("int").alias("line_no"),
                      ((F.col("quotes_before") + F.col("quotes_so_far")) % 2 == 1).alias("open_after"),
                      (F.col("quotes") % 2 == 1).alias("turns")))
    open_before = F.col("open_after") != F.col("turns")
    whole = placed.where(~open_before & ~F.col("open_after")).select("file", "line_no", F.col("place").alias("line_id"), "line")
    # The few records with line breaks: count their first lines, then join the lines of each.
    parts = placed.where(open_before | F.col("open_after")).withColumn(
        "record", F.count_if(~open_before).over(Window.partitionBy("file").orderBy("line_no")))
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = (parts.groupBy("file", "record").agg(F.min("line_no").alias("line_no"), F.min("place").alias("line_id"),
                                                  F.array_join(F.transform(ordered, lambda p: p["line"]), "\n").alias("line"))
              .drop("record"))
    records = whole.unionByName(joined).withColumn("line", _without_return(F.col("line"))).where(F.col("line") != "")
    first = records.groupBy("file").agg(F.min("line_no").alias("first"))
    number = F.when(F.col("line_no") == F.col("first"), 1).otherwise(F.col("line_no"))
    return records.join(first, "file").select("file", number.alias("line_no"), "line_id", "line")
