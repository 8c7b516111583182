"""Diagnostics of the batched invoice and line feeds: versions, re-deliveries and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions import utc_date


def invoice_correction_history(raw_invoice: DataFrame) -> DataFrame:
    """Invoices that arrived in two or more versions, and whether buyer or date changed.

    The earliest and latest versions are compared null-safely; dates as their raw text.
    Copies within one arrival are identical, so any row of an arrival stands for it.
    """
    per_invoice = raw_invoice.groupBy("inv_number").agg(
        F.count_distinct("batch_ts").alias("versions"),
        F.min("batch_ts").alias("first_batch_ts"),
        F.max("batch_ts").alias("last_batch_ts"),
        F.min_by(F.struct("cus_id", "inv_date"), "batch_ts").alias("first"),
        F.max_by(F.struct("cus_id", "inv_date"), "batch_ts").alias("last"),
    )
    return per_invoice.filter(F.col("versions") >= 2).select(
        "inv_number",
        "versions",
        "first_batch_ts",
        "last_batch_ts",
        (~F.col("first.cus_id").eqNullSafe(F.col("last.cus_id"))).alias("cus_id_changed"),
        (~F.col("first.inv_date").eqNullSafe(F.col("last.inv_date"))).alias("inv_date_changed"),
    )


def _repeats_per_day(df: DataFrame, table_name: str) -> DataFrame:
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = distinct.groupBy(utc_date("batch_ts").alias("arrival_day")).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_day.select(
        F.lit(table_name).alias("table_name"),
        "arrival_day",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
    ).filter(F.col("repeated") > 0)


def duplicate_deliveries(raw_invoice: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Per feed and UTC arrival day with exact repeats: rows, distinct rows and repeats."""
    return _repeats_per_day(raw_invoice, "invoice").unionByName(_repeats_per_day(raw_lines, "inv_line"))


def late_arrivals(raw_invoice: DataFrame, accepted_invoices: DataFrame) -> DataFrame:
    """Histogram of days from sale date to first arrival, over accepted invoices."""
    first = raw_invoice.groupBy("inv_number").agg(F.min("batch_ts").alias("first_arrival"))
    lateness = accepted_invoices.select("inv_number", "inv_date").join(first, "inv_number").select(
        F.datediff(utc_date("first_arrival"), F.col("inv_date")).alias("lateness_days")
    )
    return lateness.groupBy("lateness_days").agg(F.count(F.lit(1)).alias("invoices"))
