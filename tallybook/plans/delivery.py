"""Complete deliveries of the five tables as text files without times of arrival."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybook.operators import load as L
from tallybook.plans import storage
from tallybook.plans.catalog import switch_tables
from tallybook.plans.publish import QUARANTINE
from tallybook.schema import RAW, TABLE_NAMES
from tallybook.sources.delimited import ARRIVAL, read_delimited_table

CONFLICT = "conflict"


def _divided(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct rows of a file with their numbers of copies; those with a key of their own; and the rest with a reason."""
    spec = RAW[name]
    columns = [c for c in spec.column_names if c != ARRIVAL]
    # Divided by the first column of the key once, copies and rows of one key are found without another shuffle.
    rows = read_delimited_table(spark, path, name).repartition(spec.key[0]).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    no_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.key])
    of_key = F.count(F.lit(1)).over(Window.partitionBy(*spec.key))
    rows = rows.withColumn("reason", F.when(no_key, F.lit("missing")).when(of_key > 1, F.lit(CONFLICT)))
    rows = storage.materialize(rows, f"delivered-{name}", compression="zstd")
    key_text = F.concat_ws("|", *[F.col(c).cast("string") for c in spec.key])
    refused = rows.filter("reason is not null").select(key_text.alias("key_text"), "reason")
    return rows, rows.filter("reason is null").drop("reason"), refused


def load_delivery(spark: SparkSession, files: dict[str, str], root: str, namespace: str) -> DataFrame:
    """Load one file for each table into catalog tables; counts of accepted, rejected and repeated rows.

    The load's rules hold, except that nothing tells which of several different rows with one key is current:
    all of them are rejected.  Rows that are equal in every field count once.  Parents are the accepted rows of the
    same delivery.  The tables ``<namespace>.<table>`` and the quarantine change in one step, after everything is written.
    """
    folder = storage.new_attempt(root, namespace, storage.new_run_id())
    accepted: dict[str, DataFrame] = {}
    counts = []

    def step(name: str, load, *parents: str) -> None:
        rows, alone, refused = _divided(spark, files[name], name)
        given = alone.withColumn(ARRIVAL, F.lit(None).cast("timestamp")) if ARRIVAL in RAW[name].column_names else alone
        loaded = load(given, *[accepted[p] for p in parents]).stored()
        loaded.accepted.drop(ARRIVAL).write.parquet(os.path.join(folder, name), compression="zstd")
        rejected = refused.union(loaded.rejected.select("key_text", "reason")).select(F.lit(name).alias("table_name"), "*")
        rejected.write.mode("append").parquet(os.path.join(folder, QUARANTINE))
        accepted[name] = spark.read.parquet(os.path.join(folder, name))
        repeated = rows.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"))
        counts.append(repeated.select(F.lit(name).alias("table_name"), "repeated"))

    step("buyer", L.load_buyers)
    step("vendor", L.load_vendors)
    step("product", L.load_products, "vendor")
    step("invoice", L.load_invoices, "buyer")
    step("inv_line", L.load_invoice_lines, "invoice", "product")
    switch_tables(spark, namespace, folder, [*TABLE_NAMES, QUARANTINE])

    def count(table: DataFrame, name: str, label: str) -> DataFrame:
        return table.agg(F.count(F.lit(1)).alias(label)).select(F.lit(name).alias("table_name"), label)

    union = lambda parts: reduce(DataFrame.union, parts)
    kept = union([count(spark.table(f"`{namespace}`.`{name}`"), name, "accepted") for name in TABLE_NAMES])
    quarantine = spark.table(f"`{namespace}`.`{QUARANTINE}`").groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected"))
    joined = kept.join(quarantine, "table_name", "left").join(union(counts), "table_name")
    return joined.select("table_name", "accepted", F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"), "repeated")
