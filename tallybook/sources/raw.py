"""Read the raw exports: one Parquet dataset per table, or one delimited text file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.storage import folder_exists
from tallybook.schema import RAW, TABLE_NAMES, Tables
from tallybook.sources.delimited import read_delimited_table


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw export read with its declared schema (no footer inference), in declared order.

    ``<name>.parquet`` is read, or ``<name>.csv`` where only that is there.
    """
    path, text = (os.path.join(folder, f"{name}.{kind}") for kind in ("parquet", "csv"))
    if folder_exists(spark, text) and not folder_exists(spark, path):
        return read_delimited_table(spark, text, name)
    return spark.read.schema(RAW[name].struct()).parquet(path)


def read_raw_exports(spark: SparkSession, folder: str) -> Tables:
    """All five raw exports as a lazy ``Tables`` bundle."""
    return Tables(**{n: read_raw_table(spark, folder, n) for n in TABLE_NAMES})
