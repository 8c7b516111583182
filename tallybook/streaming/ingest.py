"""Structured Streaming ingestion of the invoice and line feeds.

Each feed is read as a stream of Parquet files and appended to a change log, without state:
rows of any lateness are accepted, and the newest version of a key is picked when the table
is made.  The checkpoint folder holds the progress, so a stopped stream resumes where it
stopped; an epoch that was written but not recorded is written again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.load import Loaded, load_invoice_lines, load_invoices
from tallybook.schema import RAW
from tallybook.streaming import changelog

INVOICE_KEY = ["inv_number"]
LINE_KEY = ["inv_number", "line_number"]


def append_feed(spark: SparkSession, feed: str, table: str, log_path: str, checkpoint: str, files_per_trigger: int) -> None:
    """Append everything that the feed of ``invoice`` or ``inv_line`` holds and the log doesn't."""
    rows = spark.readStream.schema(RAW[table].struct()).option("maxFilesPerTrigger", files_per_trigger).parquet(feed)
    query = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda arrived, epoch: changelog.append_unit(arrived, log_path, epoch))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_invoices(spark: SparkSession, log_path: str, buyers: DataFrame) -> Loaded:
    """The invoice table of a change log, judged against the buyers."""
    log = changelog.read_log(spark, log_path, RAW["invoice"].struct())
    return load_invoices(changelog.latest(log, INVOICE_KEY), buyers)


def streamed_lines(spark: SparkSession, log_path: str, invoices: DataFrame, products: DataFrame) -> Loaded:
    """The line table of a change log, judged against the final parents."""
    log = changelog.read_log(spark, log_path, RAW["inv_line"].struct())
    return load_invoice_lines(changelog.latest(log, LINE_KEY), invoices, products)
