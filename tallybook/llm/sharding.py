"""Shards of nearly equal size by best-fit-decreasing packing.

Equal texts stay together.  Groups that are large next to a shard are packed one by one; the
many small ones are first gathered into parcels by hash, so that the packing handles a few
thousand units whatever the input.  Units enter, largest first, the shard with the least room
that still holds them; a search finds the smallest capacity at which the shards suffice.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.plans.storage import materialize

# Groups above a 256th of a shard are packed on their own: at most 256 for each shard.
UNITS_PER_SHARD = 256
# A group larger than this part of a shard is divided into pieces of about this size.
LARGEST_PART = 0.25
ROWS_PER_SLOT_BUCKET = 200_000
# Columns that tell where a document lies.
PLACES = ("doc_id", "size", "text_crc32", "shard", "slot")


class RoomTree:
    """Shards by the room left in them, in a balanced binary tree over the amounts of room."""

    def __init__(self, most: int) -> None:
        self.depth = max(1, most.bit_length())
        self.count: dict[tuple[int, int], int] = defaultdict(int)  # (level, leading bits): shards below
        self.shards: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, shard: int) -> None:
        self.shards[room].append(shard)
        for level in range(self.depth + 1):
            self.count[level, room >> level] += 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, shard) with the least room of at least ``size``."""
        level, node = 0, size
        while not self.count.get((level, node)):
            # Climb until a subtree to the right holds a shard.
            while level < self.depth and (node & 1 or not self.count.get((level, node + 1))):
                level, node = level + 1, node >> 1
            if level >= self.depth:
                return None
            node += 1
        while level:
            level, node = level - 1, node << 1
            if not self.count.get((level, node)):
                node += 1
        for level in range(self.depth + 1):
            self.count[level, node >> level] -= 1
        return node, self.shards[node].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Shard number of each size; a new shard is opened only where none has room.

    Raises ValueError if a size is over ``capacity``.
    """
    if sizes and max(sizes) > capacity:
        raise ValueError("a unit is larger than a shard")
    out, rooms, opened = [0] * len(sizes), RoomTree(capacity), 0
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        found = rooms.take_tightest(sizes[k])
        if found is None:
            found, opened = (capacity, opened), opened + 1
        rooms.add(found[0] - sizes[k], found[1])
        out[k] = found[1]
    return out


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Best-fit-decreasing at the smallest capacity found for which ``shards`` suffice."""
    low = max([math.ceil(sum(sizes) / shards), *sizes, 1])
    high, best = low, best_fit_decreasing(sizes, low)
    while max(best, default=0) >= shards:
        low, high = high + 1, high + max(1, high // 64)
        best = best_fit_decreasing(sizes, high)
    while high - low > high // 10_000:
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(tried, default=0) < shards:
            high, best = middle, tried
        else:
            low = middle + 1
    return best


def assign_shards(docs: DataFrame, shards: int = 24, whole: bool = False) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document counts the
    UTF-8 bytes of its text (null: none) plus 8 for its id.  Documents with equal texts share a
    shard, but a group too large for that is divided into pieces of up to a quarter of a shard.
    Repeated rows and null ids are rows like any other.

    Returns one row per row of ``docs``: ``doc_id, size, text_crc32, shard, slot``, where the
    slots of a shard run from 0 without a gap, so that both together name a row even where ids repeat.  With ``whole``, all
    other columns of ``docs`` follow, except those named like one of these.  An empty table gives no rows.
    """
    others = [c for c in docs.columns if c not in PLACES] if whole else []
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same"),
        F.monotonically_increasing_id().alias("row"),
        F.struct(*others, F.lit(0).alias(PLACES[0])).alias("document"),
    )
    rows = materialize(rows, "sizes")
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()

    shard_bytes = max(1, total / shards)
    parts = F.when(F.col("bytes") > shard_bytes, F.ceil(F.col("bytes") / (shard_bytes * LARGEST_PART))).otherwise(1)
    large = rows.groupBy("same").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > shard_bytes / UNITS_PER_SHARD)
    large = F.broadcast(materialize(large.select("same", parts.cast("long").alias("parts")), "large-groups"))
    parcel = F.pmod(F.xxhash64("same"), F.lit(shards * UNITS_PER_SHARD))
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("row"), "parts"))
    placed = rows.join(large, "same", "left").withColumns({"unit": F.when(F.col("parts").isNull(), parcel).otherwise(F.col("same")), "part": F.coalesce(part, F.lit(-1))})

    # At most 256 parcels, 256 large groups and 4 or 5 pieces for each shard.
    units = placed.groupBy("unit", "part").agg(F.sum("size").alias("size")).orderBy("unit", "part").collect()
    chosen = pack_evenly([u["size"] for u in units], shards)
    found = [(u["unit"], u["part"], shard) for u, shard in zip(units, chosen, strict=True)]
    found = F.broadcast(docs.sparkSession.createDataFrame(found, "unit long, part long, shard int"))

    # Slots: a count for each bucket of a shard, then places inside the buckets.
    buckets = n // (shards * ROWS_PER_SLOT_BUCKET) + 1
    placed = placed.join(found, ["unit", "part"]).withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    starts = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n")).select("shard", "bucket", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("row"))
    numbered = placed.withColumn("place", place).join(starts, ["shard", "bucket"])
    slot = (F.col("before") + F.col("place") - 1).alias("slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot, *[F.col("document")[c].alias(c) for c in others])


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write all columns and rows of ``docs`` into one folder per shard under ``path``, which must not exist yet."""
    assign_shards(docs, shards, whole=True).write.partitionBy("shard").parquet(path)
