"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.plans.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds two columns of one orderable type; direction, order, repeats and links
    of a node to itself do not matter, and links with a null end are ignored.  Returns
    ``node, component`` for each node that has a link to another node.

    Each round hangs every node's larger neighbours below its smallest neighbour, and then
    its smaller ones (the alternating star method), so the number of rounds grows with the
    logarithm of the longest chain.  A round is two aggregates with map-side combine and two
    joins.  The smallest neighbours are written before they are joined: both sides of a join then come straight
    from a shuffle, which lets adaptive execution split hot nodes.  Each round is written to the shared checkpoint
    folder, so a lost executor costs a re-read.  The loop ends when a round changes nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    start = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("proper"))
    edges = materialize(start.filter("proper").select("u", "v").distinct(), "links")
    mark = _fingerprint(edges)
    while mark[0]:
        edges = materialize(_small_star(_large_star(edges)), "links")
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = materialize(both.groupBy("u").agg(F.min("v").alias("low")), "lowest")
    hung = both.join(lowest, "u").filter("v > u")
    return hung.select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = materialize(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")
    moved = edges.join(lowest, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest.select("u", F.col("low").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free hash of the links, to tell whether a round changed them."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]
