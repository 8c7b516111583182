"""Whole load-and-report jobs: publish, staged snapshot, nightly run, cascading delete.

``publish_tables`` loads the five exports in dependency order.  Each loaded table is
written and then read back as the parent of the next load, which cuts the lineage at
every level (a lost executor recomputes from the last written table, not from the raw
exports) and lets each child judge its references against exactly what was published.
The accepted rows and the quarantine of one table come from one written labelling, so
the load runs once per table.  The run becomes visible through its commit row only
after all six datasets are written.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators import load as L
from tallybook.plans import reports, storage
from tallybook.plans.catalog import switch_tables
from tallybook.schema import TABLE_NAMES, Tables
from tallybook.sources.delimited import COMPRESSED, read_delimited_exports, read_delimited_report, write_delimited_export

QUARANTINE = "quarantine"


def _write(df: DataFrame, path: str) -> None:
    # Every path written here is new; an existing one is an error, never overwritten.
    df.write.mode("errorifexists").parquet(path, compression="zstd")


def write_load(spark: SparkSession, loaded: L.Loaded, folder: str) -> DataFrame:
    """Write the accepted table and the quarantine of one load; the table read back."""
    loaded = loaded.stored()
    _write(loaded.accepted, os.path.join(folder, loaded.table))
    _write(loaded.rejected.drop("table_name"), os.path.join(folder, QUARANTINE, f"table_name={loaded.table}"))
    return spark.read.parquet(os.path.join(folder, loaded.table))


def publish_load(spark: SparkSession, loaded: L.Loaded, root: str, namespace: str, run: str | None = None) -> DataFrame:
    """Publish one load as a run of its own: its table and its quarantine; the table read back."""
    run = run or storage.new_run_id()
    if not storage.is_committed(spark, root, namespace, run):
        folder = storage.new_attempt(root, namespace, run)
        write_load(spark, loaded, folder)
        storage.commit(spark, root, namespace, run, folder, [loaded.table, QUARANTINE])
    return storage.read_table(spark, root, namespace, run, loaded.table)


def write_run(spark: SparkSession, tables: dict[str, DataFrame], root: str, namespace: str) -> str:
    """Write tables as a new committed run; its name."""
    run = storage.new_run_id()
    folder = storage.new_attempt(root, namespace, run)
    for name, df in tables.items():
        _write(df, os.path.join(folder, name))
    storage.commit(spark, root, namespace, run, folder, list(tables))
    return run


def publish_tables(spark: SparkSession, raw: Tables, root: str, namespace: str, run: str | None = None) -> DataFrame:
    """Load, check and publish the five exports; one row of read-back counts per table.

    ``accepted`` rows were written, ``rejected`` rows or current versions were
    quarantined, and ``superseded`` earlier versions and copies were dropped, so that
    the three add up to the raw row count.  Re-running a committed ``run`` reuses it.
    """
    run = run or storage.new_run_id()
    if not storage.is_committed(spark, root, namespace, run):
        folder = storage.new_attempt(root, namespace, run)

        def step(loaded: L.Loaded) -> DataFrame:
            return write_load(spark, loaded, folder)

        buyers = step(L.load_buyers(raw.buyer))
        vendors = step(L.load_vendors(raw.vendor))
        products = step(L.load_products(raw.product, vendors))
        invoices = step(L.load_invoices(raw.invoice, buyers))
        step(L.load_invoice_lines(raw.inv_line, invoices, products))
        storage.commit(spark, root, namespace, run, folder, list(TABLE_NAMES) + [QUARANTINE])
    return publish_counts(spark, raw, root, namespace, run)


def read_quarantine(spark: SparkSession, root: str, namespace: str, run: str) -> DataFrame:
    q = storage.read_table(spark, root, namespace, run, QUARANTINE)
    return q.select("table_name", "key_text", "reason", "batch_ts")


def read_published(spark: SparkSession, root: str, namespace: str, run: str | None = None) -> Tables:
    """The tables of the given committed run, or of the newest one."""
    run = run or storage.latest_run(spark, root, namespace)
    if run is None:
        raise FileNotFoundError(f"nothing published in {namespace}")
    return Tables(**{n: storage.read_table(spark, root, namespace, run, n) for n in TABLE_NAMES})


def publish_counts(spark: SparkSession, raw: Tables, root: str, namespace: str, run: str) -> DataFrame:
    """Accepted, rejected and superseded counts of a run, read back from what was written."""
    published = read_published(spark, root, namespace, run)
    rejected = read_quarantine(spark, root, namespace, run).groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected"))
    per_table = reduce(
        lambda a, b: a.unionByName(b),
        [
            published.get(n).agg(F.count(F.lit(1)).alias("accepted")).select(F.lit(n).alias("table_name"), "accepted")
            .join(raw.get(n).agg(F.count(F.lit(1)).alias("raw_rows")).select(F.lit(n).alias("table_name"), "raw_rows"), "table_name")
            for n in TABLE_NAMES
        ],
    )
    joined = per_table.join(rejected, "table_name", "left").withColumn("rejected", F.coalesce("rejected", F.lit(0)).cast("bigint"))
    return joined.select(
        "table_name",
        "accepted",
        "rejected",
        (F.col("raw_rows") - F.col("accepted") - F.col("rejected")).alias("superseded"),
    )


def register_tables(spark: SparkSession, root: str, namespace: str, run: str | None = None) -> None:
    """Expose a committed run in the session catalog as ``<namespace>.<table>``; all tables change at once."""
    run = run or storage.latest_run(spark, root, namespace)
    switch_tables(spark, namespace, storage.committed_path(spark, root, namespace, run), [*TABLE_NAMES, QUARANTINE])


def csv_ingest(spark: SparkSession, folder: str, root: str, namespace: str, run: str | None = None) -> DataFrame:
    """Read the five delimited exports by position and publish them as ``publish_tables`` does."""
    return publish_tables(spark, read_delimited_exports(spark, folder), root, namespace, run)


def stage_purchases(t: Tables) -> DataFrame:
    """One row per sold line with its invoice and product columns (not yet stored)."""
    inv = t.invoice.select("inv_number", "cus_id", "inv_date")
    lines = t.inv_line.select("inv_number", "prod_code").join(inv, "inv_number")
    return lines.join(t.product, "prod_code").select(
        "inv_number", "cus_id", "inv_date", "prod_code", "descript", "stocking_date",
        "onhand_units", "min_units", "price", "discount_rate", "vend_id",
    )


def store_purchase_snapshot(spark: SparkSession, t: Tables, root: str, namespace: str, view: str = "purchases") -> DataFrame:
    """Store the staged purchases as a snapshot and point the temp view ``view`` at it.

    The snapshot is written to a new folder, so later changes to the source tables do
    not change it, and the view replaces any older snapshot's view.
    """
    path = os.path.join(root, namespace, "snapshots", view, storage.new_run_id())
    _write(stage_purchases(t), path)
    snapshot = spark.read.parquet(path)
    snapshot.createOrReplaceTempView(view)
    return snapshot


def nightly_report_run(spark: SparkSession, raw: Tables, root: str, namespace: str, run: str) -> DataFrame:
    """Publish, then write every report to its own folder; one row count per report.

    The run name keys the output: a rerun of the same run reuses its committed publish
    and skips every report whose folder is there.  A report is written under a hidden name
    and gets its own only when it is complete, so no partial report is ever visible.
    """
    publish_tables(spark, raw, root, namespace, run)
    tables = read_published(spark, root, namespace, run)
    return _write_reports(spark, tables, os.path.join(root, namespace, "reports", run), reports.NIGHTLY_REPORTS)


def period_report_run(spark: SparkSession, raw: Tables, root: str, namespace: str, run: str, first: dt.date, last: dt.date, asked: tuple) -> DataFrame:
    """Publish, then write the reports ``asked`` for, over the invoices from ``first`` to ``last``; row counts.

    ``asked`` comes from ``reports.with_parameters``.  All customers, vendors and products stay.  A run of the same name
    goes on where it stopped, so one name stands for one period and one set of parameters.
    """
    publish_tables(spark, raw, root, namespace, run)
    tables = reports.in_period(read_published(spark, root, namespace, run), first, last)
    tables = tables.with_table("inv_line", storage.materialize(tables.inv_line, "period-lines", compression="zstd"))
    return _write_reports(spark, tables, os.path.join(root, namespace, "period-reports", run), asked)


def _write_reports(spark: SparkSession, tables: Tables, folder: str, asked: tuple) -> DataFrame:
    """Write each report to its own folder, as compressed text, unless it is there already; one row count per report."""
    counts = []
    with reports.shared_steps(tables) as tables:
        for name, job, params in asked:
            report, path = job(tables, **params), os.path.join(folder, name)
            if not storage.folder_exists(spark, path):
                unfinished = os.path.join(folder, f"_writing-{storage.new_run_id()}{COMPRESSED}")
                write_delimited_export(report, unfinished)
                storage.move_into_place(spark, unfinished, path)
            written = read_delimited_report(spark, path, report.columns)
            counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report_name"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), counts)
