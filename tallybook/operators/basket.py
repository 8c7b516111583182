"""Market-basket analysis: frequent product sets, pairs and co-purchase clusters.

A basket is the set of distinct products on one published invoice with lines.
Products below the support threshold are dropped before baskets are formed, so a
basket array is bounded by the number of frequent products, not by invoice size.
Frequent sets come from Spark ML's parallel FP-growth, which grows conditional trees
per item group on the executors.  Pairs and clusters need no larger sets and count the
pairs of each invoice directly.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.components import connected_components
from tallybook.plans.storage import materialize
from tallybook.schema import Tables


# Rows of (invoice, product) whose pairs one task forms and counts.
ROWS_AT_ONCE = 250_000


def frequent_baskets(pairs: DataFrame, min_count: int) -> DataFrame:
    """Baskets reduced to their frequent products (in at least ``min_count`` baskets).

    A product in fewer baskets cannot be in any frequent set, so it is dropped before
    baskets are formed.  ``pairs`` holds distinct (invoice, product) rows,
    and ``collect_set`` combines map-side, so a basket's array holds at most the
    frequent products, however many lines its invoice has.
    """
    frequent = pairs.groupBy("prod_code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
    kept = pairs.join(frequent.select("prod_code"), "prod_code", "left_semi")
    return kept.groupBy("inv_number").agg(F.collect_set("prod_code").alias("items"))


def _fp_growth(pairs: DataFrame, min_count: int) -> DataFrame:
    """All product sets in at least ``min_count`` baskets, with their basket counts."""
    b = materialize(frequent_baskets(pairs, min_count), "frequent-baskets")
    rows = b.count()
    if rows == 0:
        return b.select(F.col("items"), F.lit(0).cast("bigint").alias("freq")).limit(0)
    # FP-growth keeps sets with count >= ceil(minSupport * rows); a support of
    # (min_count - 1/2) / rows reproduces the absolute threshold exactly.
    support = (min_count - 0.5) / rows
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(b)
    return model.freqItemsets.filter(F.col("freq") >= min_count)


def _min_count(share: float, total: int) -> int:
    return max(1, math.ceil(share * total - 1e-9))


def frequent_itemsets(t: Tables, min_share: float = 0.002) -> DataFrame:
    """Every product set contained in at least ``min_share`` of the baskets."""
    pairs = materialize(t.inv_line.select("inv_number", "prod_code").distinct(), "baskets")
    sets = _fp_growth(pairs, _min_count(min_share, pairs.select("inv_number").distinct().count()))
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
    )


def _in_small_parts(pairs: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` pairs at most, divided by invoice into parts of about ``ROWS_AT_ONCE``."""
    return pairs.repartition(max(1, math.ceil(rows / ROWS_AT_ONCE)), "inv_number")


def product_pairs(pairs: DataFrame, min_count: int) -> DataFrame:
    """Products a < b together on at least ``min_count`` invoices: ``prod_a, prod_b, baskets``.

    ``pairs`` holds distinct (invoice, product) rows.  Only pairs are formed, never larger sets,
    and the counts combine before they are shuffled.  An invoice makes many pairs of few rows, so the rows should
    come in small parts.
    """
    a = pairs.select("inv_number", F.col("prod_code").alias("prod_a"))
    b = pairs.select("inv_number", F.col("prod_code").alias("prod_b"))
    together = a.join(b, "inv_number").filter("prod_a < prod_b")
    return together.groupBy("prod_a", "prod_b").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= min_count)


def frequent_product_pairs(t: Tables, min_share: float = 0.001) -> DataFrame:
    """Pairs a < b in at least ``min_share`` of baskets, with support and both confidences."""
    pairs = materialize(t.inv_line.select("inv_number", "prod_code").distinct(), "baskets")
    total = pairs.select("inv_number").distinct().count()
    least = _min_count(min_share, total)
    singles = pairs.groupBy("prod_code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    found = product_pairs(_in_small_parts(pairs.join(singles, "prod_code", "left_semi"), pairs.count()), least)
    a = singles.select(F.col("prod_code").alias("prod_a"), F.col("n").alias("n_a"))
    c = singles.select(F.col("prod_code").alias("prod_b"), F.col("n").alias("n_b"))
    return found.join(a, "prod_a").join(c, "prod_b").select(
        "prod_a",
        "prod_b",
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        (F.col("baskets") / F.col("n_a")).alias("conf_ab"),
        (F.col("baskets") / F.col("n_b")).alias("conf_ba"),
    )


def co_purchase_components(t: Tables, min_invoices: int = 3) -> DataFrame:
    """Every sold product with the smallest product code of its co-purchase cluster.

    Two products are linked if they are together on at least ``min_invoices`` invoices, and
    share a cluster exactly if a path of links joins them.
    """
    pairs = materialize(t.inv_line.select("inv_number", "prod_code").distinct(), "baskets")
    # A product on fewer invoices can't have a link.
    common = pairs.groupBy("prod_code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_invoices)
    linked = _in_small_parts(pairs.join(common, "prod_code", "left_semi"), pairs.count())
    labels = connected_components(product_pairs(linked, min_invoices).select("prod_a", "prod_b"))
    sold = pairs.select("prod_code").distinct().join(labels, F.col("prod_code") == F.col("node"), "left")
    return sold.select("prod_code", F.coalesce("component", "prod_code").alias("component"))
