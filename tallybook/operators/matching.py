"""Texts that are the same when case and accents are ignored.

Grouping uses the case- and accent-insensitive collation directly as the group key, so
the grouping is an ordinary hash aggregate with partial aggregation; members are found
by joining back to the (one row per group) aggregate rather than by a window, so a very
common name never has to fit in one sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions import folded


def description_variants(raw_product: DataFrame) -> DataFrame:
    """Descriptions written in two or more raw forms that differ only in case or accents."""
    texts = raw_product.filter(F.col("descript").isNotNull()).select(
        folded("descript").alias("_same"), F.col("descript")
    )
    groups = texts.groupBy("_same").agg(
        F.min("descript").alias("sample"),
        F.count_distinct("descript").alias("forms"),
        F.count(F.lit(1)).alias("products"),
    )
    return groups.filter(F.col("forms") >= 2).select("sample", "forms", "products")


def customer_name_collisions(buyers: DataFrame) -> DataFrame:
    """Buyers sharing a trimmed full name ignoring case and accents, with the group's smallest id."""
    named = buyers.select(
        "cus_id",
        folded(F.trim(F.col("first_name"))).alias("_first"),
        folded(F.trim(F.col("last_name"))).alias("_last"),
    )
    groups = (
        named.groupBy("_first", "_last")
        .agg(F.min("cus_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") >= 2)
    )
    return named.join(groups, ["_first", "_last"]).select("cus_id", "group_id", "group_size")
