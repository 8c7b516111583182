"""Benchmark passages in training documents, found by a prefix-filtered set join.

A passage is a window of consecutive item words, or a whole item if it is shorter.  A document
that contains a window contains all its words, so it is enough to look where the document has
the window's rarest word: the words are ordered by how often they occur in all documents, and
only the first of that order is joined.  Bounds on the place and length of the possible match
come next, and the words of the document at that place decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.plans.storage import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Item windows are broadcast in blocks of about this many bytes, however many there are.
BLOCK_BYTES = 16 << 20


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def _text(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _lower(text: Column) -> Column:
    """Full lower case with one form of sigma, which otherwise depends on the letters around it."""
    return F.translate(F.lower(text), "ς", "σ")


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Every window of every item: ``item_id, start, length, words``; words in lower-case A-Z."""
    words = _words(F.translate(_text(), UPPER, LOWER))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - size, F.lit(0)))
    windows = items.select("item_id", "all", F.explode(starts).alias("start"))
    part = F.slice("all", F.col("start") + 1, size)
    return windows.select("item_id", part.alias("words"), F.size(part).alias("length")).distinct()


def _by_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``rarest`` and its ``offset`` in each window, by counts over all documents.

    Words are compared in full lower case here: what is equal in lower-case A-Z is equal in
    full lower case too, so nothing is missed.
    """
    vocabulary = materialize(windows.select(F.explode("words").alias("word")).select(_lower(F.col("word")).alias("word")).distinct(), "item-words")
    size = vocabulary.agg(F.coalesce(F.sum(F.octet_length("word") + 50), F.lit(0))).first()[0]
    every = docs.select(F.explode(_words(_lower(_text()))).alias("word"))
    if size <= BLOCK_BYTES:
        every = every.join(F.broadcast(vocabulary), "word", "left_semi")
    counts = every.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(vocabulary.join(counts, "word", "left").select("word", F.coalesce("n", F.lit(0)).alias("n")), "word-counts")

    placed = windows.select("*", F.posexplode("words").alias("place", "one")).withColumn("word", _lower(F.col("one")))
    placed = placed.join(counts, "word")
    first = F.min(F.struct("n", "word", F.col("place").alias("offset"))).alias("first")
    return placed.groupBy("item_id", "words", "length").agg(first).select("item_id", "words", "length", F.col("first.word").alias("rarest"), F.col("first.offset").alias("offset"))


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Places of the windows in the documents: ``doc_id, mark, item_id, start, end``."""
    split = docs.select("doc_id", F.xxhash64("text").alias("mark"), _words(_text()).alias("own"), _words(_lower(_text())).alias("low"))
    tokens = split.select("doc_id", "mark", "own", F.posexplode("low").alias("at", "rarest"))
    met = tokens.join(F.broadcast(windows), "rarest")
    start = F.col("at") - F.col("offset")
    inside = met.filter((start >= 0) & (start + F.col("length") <= F.size("own")))
    there = F.translate(F.array_join(F.slice("own", start + 1, F.col("length")), " "), UPPER, LOWER)
    found = inside.filter(there == F.col("passage"))
    return found.select("doc_id", "mark", "item_id", start.alias("start"), (start + F.col("length")).alias("end"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored.  Words are runs of letters, digits and non-ASCII characters, compared
    without regard to the case of A-Z.  A passage is ``window_words`` consecutive words of an
    item, or all words of a shorter one; an item or document without words matches nothing.  A
    passage of an item with a null id counts for the words, but the item isn't listed.

    Returns one row per row of ``docs``: ``doc_id, text_hash, n_words, n_hit, item_ids`` (in string
    order); ``text_hash`` is the ``xxhash64`` of the text.
    """
    docs = docs.select("doc_id", "text")
    windows = materialize(_by_rarest_word(item_windows(benchmark, window_words), docs), "item-windows")
    windows = windows.select("item_id", "rarest", "offset", "length", F.array_join("words", " ").alias("passage"))
    total = windows.agg(F.coalesce(F.sum(F.octet_length("passage") + 100), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("passage"), F.lit(blocks))
    found = reduce(DataFrame.union, [_occurrences(docs, windows.filter(block == k) if blocks > 1 else windows) for k in range(blocks)])
    found = materialize(found, "occurrences")

    # Words covered by overlapping windows count once.
    reached = F.max("end").over(Window.partitionBy("doc_id", "mark").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    places = found.select("doc_id", "mark", "start", "end").distinct()
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(reached, F.lit(0))), F.lit(0))
    hits = places.withColumn("fresh", fresh).groupBy("doc_id", "mark").agg(F.sum("fresh").alias("n_hit"))
    items = found.groupBy("doc_id", "mark").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.mark") == F.col("b.mark"))
    hits = materialize(hits.alias("a").join(items.alias("b"), same).select("a.*", "b.item_ids"), "hits")

    n_words = F.regexp_count(_text(), F.lit(WORDS)).cast("long")
    counted = docs.select("doc_id", F.xxhash64("text").alias("mark"), n_words.alias("n_words"))
    joined = counted.alias("a").join(hits.alias("b"), same, "left")
    return joined.select("a.doc_id", F.col("a.mark").alias("text_hash"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
