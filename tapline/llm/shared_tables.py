"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapline.session import checkpoint_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_IN_BATCH = 2000


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Long texts make Arrow batches of the usual 10,000 rows too large for Python workers."""
    usual = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(int(usual), TEXTS_IN_BATCH)))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, usual)


def summary(df: DataFrame) -> pa.Table:
    """The few rows that ``df`` makes of a large table, in the driver."""
    with _small_batches(df.sparkSession):
        return df.toArrow()


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    Later steps then read files instead of repeating the work above, also after
    an executor is lost.  Like other checkpoint data the files stay until the
    owner of that folder clears it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
