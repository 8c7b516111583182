"""Streaming jobs over the invoice and line feeds.

Every job keeps its change logs, checkpoints and output tables under one folder; running a
job again with the same folder resumes from its checkpoints and, once all input is consumed,
yields the same tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.publish import publish_load
from tallybook.streaming import ingest, upserts


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its logs, checkpoints and tables."""

    base: str

    def log(self, table: str) -> str:
        return os.path.join(self.base, f"{table}_changes")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.base, "checkpoints", name)

    @property
    def sales(self) -> str:
        return os.path.join(self.base, "sales")


def _append(spark: SparkSession, feed: str, table: str, folders: StreamFolders, files_per_trigger: int) -> None:
    ingest.append_feed(spark, feed, table, folders.log(table), folders.checkpoint(table), files_per_trigger)


def stream_invoices(spark: SparkSession, invoice_feed: str, buyers: DataFrame, folders: StreamFolders, files_per_trigger: int = 1) -> DataFrame:
    """Ingest invoice headers as a stream, then publish the invoice table and its quarantine."""
    _append(spark, invoice_feed, "invoice", folders, files_per_trigger)
    return publish_load(spark, ingest.streamed_invoices(spark, folders.log("invoice"), buyers), folders.base, "invoice")


def stream_invoice_lines(
    spark: SparkSession, line_feed: str, invoices: DataFrame, products: DataFrame, folders: StreamFolders, files_per_trigger: int = 1
) -> DataFrame:
    """Ingest invoice lines as a stream, then publish the line table, judged against the final parents."""
    _append(spark, line_feed, "inv_line", folders, files_per_trigger)
    return publish_load(spark, ingest.streamed_lines(spark, folders.log("inv_line"), invoices, products), folders.base, "inv_line")


def update_sales(
    spark: SparkSession, invoice_feed: str, line_feed: str, buyers: DataFrame, products: DataFrame, folders: StreamFolders, files_per_trigger: int = 1
) -> None:
    """Ingest what arrived in both feeds and bring invoice totals and daily sales up to date."""
    _append(spark, invoice_feed, "invoice", folders, files_per_trigger)
    _append(spark, line_feed, "inv_line", folders, files_per_trigger)
    upserts.update_sales(spark, folders.log("invoice"), folders.log("inv_line"), buyers, products, folders.sales)
