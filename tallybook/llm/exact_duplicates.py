"""Exact-duplicate documents, with frequent texts settled apart from the shuffle.

Texts are equal when they are identical without white space.  A Misra-Gries summary of each
partition's digests finds every text that could hold a large share of all rows.  Their groups
are counted exactly, and the few winners are broadcast, so copies of a frequent text are
decided where they lie.  All other digests are rare, and an ordinary shuffle groups them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.plans.storage import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _summaries(counters: int):
    """Misra-Gries summary of the digests of a partition, batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for x in pc.value_counts(batch.column(0)).to_pylist():
                counts[x["values"]] += x["counts"]
            if len(counts) > counters:
                surplus = counts.most_common(counters + 1)[-1][1]
                counts = Counter({k: n - surplus for k, n in counts.items() if n > surplus})
        columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["digest", "n"])

    return run


def frequent_digests(rows: DataFrame, counters: int) -> DataFrame:
    """Digests that may hold over 1 / ``counters`` of all rows; fewer than ``counters`` in number.

    A partition's summary misses at most its rows / (counters + 1) of any digest, and all
    summaries together count no more than all rows.  So each digest with over twice that share
    is found, and the result is small whatever the input.
    """
    least = rows.count() / (counters + 1)
    found = rows.select("digest").mapInArrow(_summaries(counters), "digest string, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") > least).select("digest")


def exact_duplicates(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """Group documents with equal texts and choose the one that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts as
    empty.  Of a group, the row with the most code points stays, then the smallest ``doc_id``
    (null last); of rows alike in both, exactly one.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id"),
        F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("digest"),
        F.struct((-F.length(text)).alias("n"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row")).alias("place"),
    )
    rows = materialize(rows, "digests")

    frequent = F.broadcast(frequent_digests(rows, counters))
    winners = rows.join(frequent, "digest", "left_semi").groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("group_size"))
    winners = F.broadcast(materialize(winners, "frequent-texts"))
    settled = rows.join(winners, "digest")

    group = Window.partitionBy("digest")
    rare = rows.join(winners, "digest", "left_anti").withColumns({"first": F.min("place").over(group), "group_size": F.count(F.lit(1)).over(group)})
    return settled.unionByName(rare).select(
        "doc_id", F.col("first.id").alias("keep_id"), "group_size", (F.col("place.row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256")
    )
