"""Merge-on-read change logs for the versioned feeds.

Arriving rows are appended to a change log, one partition folder per applied unit (a
streaming epoch).  Nothing in the log is overwritten or deleted.  The table is the latest
version per key over the log; an epoch replayed after a restart only adds identical copies
of versions already present, which the per-key pick collapses, so it changes nothing.

Within a unit, rows lie in one folder for each range of invoice numbers, so that a reader who
needs certain invoices opens only the files of their ranges.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators.load import latest_versions
from tallybook.plans import storage

UNIT_COLUMN = "applied_unit"
RANGE_COLUMN = "invoice_range"
RANGE_SIZE = 1_000_000  # invoice numbers in one range


def invoice_range() -> Column:
    """The range in which an invoice number lies."""
    return F.floor(F.col("inv_number") / RANGE_SIZE).cast("bigint")


def with_range(df: DataFrame) -> DataFrame:
    return df.withColumn(RANGE_COLUMN, invoice_range())


def append_unit(df: DataFrame, log_path: str, unit: int) -> None:
    """Append one unit of arrivals to the log."""
    with_range(df).write.mode("append").partitionBy(RANGE_COLUMN).parquet(os.path.join(log_path, f"{UNIT_COLUMN}={unit}"))


def read_log(spark: SparkSession, log_path: str, schema) -> DataFrame:
    """All rows of the log with their unit and range; no rows before the first unit."""
    places = [UNIT_COLUMN, RANGE_COLUMN]
    if not storage.exists(spark, log_path):
        return spark.createDataFrame([], schema).withColumns({c: F.lit(0).cast("long") for c in places})
    return spark.read.parquet(log_path).withColumns({c: F.col(c).cast("long") for c in places})


def latest(log: DataFrame, key: list[str]) -> DataFrame:
    """The latest version per key of the log's rows."""
    return latest_versions(log.drop(UNIT_COLUMN, RANGE_COLUMN), key)
