"""Exact ranks without a global single-partition window.

``top_by_value`` keeps the rows whose competition rank (1 + rows with a strictly
higher value) is at most k.  Spark's ``orderBy().limit(k)`` is a distributed top-k
(per-task top k, then a merge of k rows per task), so only k values ever reach one
place.  Every value strictly above the k-th value is among them, and so is the k-th
value itself, so joining on the value gives each kept row its exact rank.

``strictly_better_counts`` gives, for every distinct value of a column, how many rows
have a strictly better value.  Distinct values are range-partitioned and sorted; a
running count within each partition plus the totals of all earlier partitions (one row
per partition, so bounded by the partition count) gives the exact count everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.plans.storage import materialize

def top_by_value(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows with ``1 + count(value strictly higher) <= k``, ties at the cut included."""
    top_values = df.filter(F.col(value).isNotNull()).select(value).orderBy(F.col(value).desc()).limit(k)
    # At most k rows: ranking them in one window, and broadcasting them, is bounded.
    ranks = (
        top_values.withColumn(rank_name, F.rank().over(Window.orderBy(F.col(value).desc())).cast("int"))
        .groupBy(value)
        .agg(F.min(rank_name).alias(rank_name))
    )
    return df.join(F.broadcast(ranks), value)


def strictly_better_counts(df: DataFrame, value: str, larger_is_better: bool, partitions: int | None = None) -> DataFrame:
    """For each distinct non-null ``value``: ``better``, the number of rows strictly better."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    # Sort from best to worst so that the rows before a value are exactly the better ones.
    order = F.col(value).desc() if larger_is_better else F.col(value).asc()
    n_parts = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # Written once, because a second range partitioning might draw other borders.
    ranged = materialize(counts.repartitionByRange(int(n_parts), order).withColumn("_part", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    part_totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_total"))
    offsets = part_totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return local.join(F.broadcast(offsets), "_part").select(
        value, (F.col("_before") + F.col("_offset")).alias("better")
    )
