"""Batch merge of arriving invoice lines into the published line table.

Batches are the groups of rows sharing a ``batch_ts`` and count in that order: the newest
version of a line wins, so applying several batches in one write equals applying them one by
one.  A write goes to a folder of its own, and only when it is complete are its batches listed
as applied.  So a stopped job resumes at the first batch that isn't, a half-written one is
ignored, and applying a batch again changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators.load import latest_versions, load_invoice_lines
from tallybook.plans import storage
from tallybook.plans.publish import publish_load
from tallybook.schema import RAW

LINE_KEY = ["inv_number", "line_number"]


def _applied(spark: SparkSession, base: str) -> DataFrame:
    """Applied batches and the folder that holds each: ``batch_ts, path``."""
    path = os.path.join(base, "applied")
    return spark.read.parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], "batch_ts timestamp, path string")


def apply_batches(spark: SparkSession, raw_lines: DataFrame, base: str, stop_after: int | None = None) -> None:
    """Store the lines of every batch not applied yet, or of the ``stop_after`` oldest of them."""
    batches = raw_lines.select("batch_ts").distinct().alias("b")
    applied = _applied(spark, base).alias("a")
    pending = batches.join(applied, F.col("b.batch_ts").eqNullSafe(F.col("a.batch_ts")), "left_anti")
    if stop_after is not None:
        pending = pending.orderBy("batch_ts").limit(stop_after)
    pending = storage.materialize(pending, "pending-batches").withColumnRenamed("batch_ts", "pending_ts")
    if pending.isEmpty():
        return
    path = os.path.join(base, f"lines-{storage.new_run_id()}")
    raw_lines.join(pending, F.col("batch_ts").eqNullSafe(F.col("pending_ts")), "left_semi").write.mode("errorifexists").parquet(path)
    pending.select(F.col("pending_ts").alias("batch_ts"), F.lit(path).alias("path")).write.mode("append").parquet(os.path.join(base, "applied"))


def merge_line_batches(
    spark: SparkSession, raw_lines: DataFrame, invoices: DataFrame, products: DataFrame, root: str, namespace: str, stop_after: int | None = None
) -> DataFrame:
    """Apply the unapplied batches, then publish the merged table and its quarantine; the table.

    Lines are judged by the rules of the line load against the given parents.
    """
    base = os.path.join(root, namespace, "line_batches")
    apply_batches(spark, raw_lines, base, stop_after)
    # One path per earlier run of this job.
    paths = [r.path for r in _applied(spark, base).select("path").distinct().collect()]
    lines = spark.read.parquet(*paths) if paths else spark.createDataFrame([], RAW["inv_line"].struct())
    return publish_load(spark, load_invoice_lines(latest_versions(lines, LINE_KEY), invoices, products), root, namespace)
