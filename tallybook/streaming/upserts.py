"""Invoice totals and daily sales, brought up to date from the change logs of the feeds.

An update takes the invoices that arrived rows touch, in either feed, and computes their sums anew
from the newest versions.  What these invoices add now, less what they added before, changes the
days on which they stood or stand.  Both are upserted: appended to output tables whose readers take
the newest row per key.  Logs and totals lie in ranges of invoice numbers, and an update opens only
the ranges that it touches, so its work grows with what arrived and not with all that ever did.

One commit row, written last, names the rows of an update and the feed epochs that it covers, so a
stopped update leaves nothing visible and is done again.  After a number of updates the next one
writes all newest rows together, and readers need no older folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators.load import latest_versions, load_invoice_lines, load_invoices
from tallybook.plans import storage
from tallybook.schema import RAW
from tallybook.streaming import changelog
from tallybook.streaming.ingest import INVOICE_KEY, LINE_KEY

_ADDED = ("lines", "units", "amount")
_SUMS = "lines bigint, units bigint, amount decimal(31,2), version bigint"
INVOICES = f"inv_number bigint, inv_date date, {_SUMS}"
DAYS = f"inv_date date, invoices bigint, {_SUMS}"


MERGE_AFTER = 20  # updates whose rows are read together before they are merged


@dataclass(frozen=True)
class Committed:
    """The newest committed update, the last epochs it covers, and the names of the updates that hold all newest rows."""

    version: int = 0
    invoice_epoch: int = -1
    line_epoch: int = -1
    updates: tuple[str, ...] = ()


def committed(spark: SparkSession, base: str) -> Committed:
    """What the commit rows of ``base`` say; there is one small row per update."""
    path = os.path.join(base, "commits")
    if not storage.exists(spark, path):
        return Committed()
    commits = spark.read.parquet(path)
    merged = commits.agg(F.coalesce(F.max(F.when(F.col("merged"), F.col("version"))), F.lit(0))).first()[0]
    rows = commits.filter(F.col("version") >= merged).orderBy("version").collect()
    return Committed(rows[-1].version, rows[-1].invoice_epoch, rows[-1].line_epoch, tuple(r.name for r in rows))


def _place(table: str, update: str) -> str:
    return os.path.join(table, f"update={update}")


def _newest(spark: SparkSession, done: Committed, table: str, schema: str, key: str, ranges: list[int] | None = None) -> DataFrame:
    """Newest row per key, of all invoice numbers or those in ``ranges``."""
    if not done.updates:
        return spark.createDataFrame([], schema)
    files = spark.read.schema(f"{schema}, {changelog.RANGE_COLUMN} bigint").option("basePath", table)
    rows = files.parquet(*[_place(table, update) for update in done.updates])
    if ranges is not None:
        rows = rows.filter(F.col(changelog.RANGE_COLUMN).isin(ranges))
    return latest_versions(_typed(rows, schema), [key], order="version")


def _typed(rows: DataFrame, schema: str) -> DataFrame:
    return rows.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")])


def _changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """By how much each day changes when invoices go from one state to another."""
    signed = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1))).filter("lines > 0")
    sums = [F.sum(F.col(c) * F.col("sign")).alias(f"more_{c}") for c in _ADDED]
    return signed.groupBy("inv_date").agg(F.sum("sign").alias("more_invoices"), *sums)


def update_sales(
    spark: SparkSession, invoice_log: str, line_log: str, buyers: DataFrame, products: DataFrame, base: str, merge_after: int = MERGE_AFTER
) -> None:
    """Apply every epoch of the two logs that no committed update covers yet."""
    done = committed(spark, base)
    totals, by_day = (os.path.join(base, name) for name in ("invoices", "days"))
    unit = F.col(changelog.UNIT_COLUMN)
    headers = changelog.read_log(spark, invoice_log, RAW["invoice"].struct())
    lines = changelog.read_log(spark, line_log, RAW["inv_line"].struct())
    arrived = [headers.filter(unit > done.invoice_epoch), lines.filter(unit > done.line_epoch)]
    upto = [log.agg(F.max(unit)).first()[0] for log in arrived]
    if upto == [None, None]:
        return
    new = arrived[0].select("inv_number").union(arrived[1].select("inv_number"))
    touched = storage.materialize(new.filter("inv_number is not null").distinct(), "touched-invoices")
    # One number for a million invoices.
    ranges = [r[0] for r in touched.select(changelog.invoice_range()).distinct().collect()]
    of_touched = lambda log: log.filter(F.col(changelog.RANGE_COLUMN).isin(ranges)).join(touched, "inv_number", "left_semi")

    known = load_invoices(changelog.latest(of_touched(headers), INVOICE_KEY), buyers).accepted
    sold = load_invoice_lines(changelog.latest(of_touched(lines), LINE_KEY), known, products).accepted
    amount = F.sum(F.col("num_units") * F.col("unit_price")).cast("decimal(31,2)")
    sums = sold.groupBy("inv_number").agg(F.count(F.lit(1)).alias("lines"), F.sum("num_units").alias("units"), amount.alias("amount"))
    dated = sums.join(known.select("inv_number", "inv_date"), "inv_number")
    version = F.lit(done.version + 1).alias("version")
    # An invoice without accepted lines gets a row of zeros, which takes the place of its older one.
    zeros = dict.fromkeys(_ADDED, 0)
    after = _typed(touched.join(dated, "inv_number", "left").withColumn("version", version).fillna(zeros), INVOICES)
    after = storage.materialize(after, "invoice-totals")
    before = _newest(spark, done, totals, INVOICES, "inv_number", ranges).join(touched, "inv_number", "left_semi")

    changed = storage.materialize(_changed_days(before, after), "changed-days")
    old_days = _newest(spark, done, by_day, DAYS, "inv_date")
    summed = [(F.coalesce(F.col(c), F.lit(0)) + F.col(f"more_{c}")).alias(c) for c in ("invoices", *_ADDED)]
    days = _typed(changed.join(old_days.drop("version"), "inv_date", "left").select("inv_date", *summed, version), DAYS)

    merged = len(done.updates) >= merge_after
    if merged:
        after = after.union(_newest(spark, done, totals, INVOICES, "inv_number").join(touched, "inv_number", "left_anti")).filter("lines > 0")
        days = days.union(old_days.join(changed, "inv_date", "left_anti")).filter("lines > 0")
    name = storage.new_run_id()
    changelog.with_range(after).write.mode("errorifexists").partitionBy(changelog.RANGE_COLUMN).parquet(_place(totals, name))
    days.write.mode("errorifexists").parquet(_place(by_day, name))

    epochs = [old if last is None else last for last, old in zip(upto, (done.invoice_epoch, done.line_epoch), strict=True)]
    commit = spark.range(1).select(version, F.lit(epochs[0]).alias("invoice_epoch"), F.lit(epochs[1]).alias("line_epoch"), F.lit(name).alias("name"), F.lit(merged).alias("merged"))
    commit.write.mode("append").parquet(os.path.join(base, "commits"))


def invoice_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total of every accepted invoice with accepted lines."""
    rows = _newest(spark, committed(spark, base), os.path.join(base, "invoices"), INVOICES, "inv_number")
    return rows.filter("lines > 0").select("inv_number", F.col("amount").alias("invoice_total"))


def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Per invoice date with lines: invoices, lines, units and amount."""
    rows = _newest(spark, committed(spark, base), os.path.join(base, "days"), DAYS, "inv_date")
    return rows.filter("lines > 0").select("inv_date", "invoices", "lines", "units", "amount")
