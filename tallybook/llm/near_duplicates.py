"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold; linked documents form a component, named by its smallest id.

1. Each document gets ``BANDS * ROWS`` minima of hashed shingles.  Documents that agree on all
   minima of a band share a bucket.  At a similarity of 0.8 a pair misses every bucket once in
   300,000.  Only the low two bits of each minimum are kept, packed into three numbers.
2. Documents with the same set are represented by one of them.
3. In each bucket all members are compared with the smallest one by the packed bits, whose
   agreement estimates the similarity after correction for chance.  Members that look unlike the
   smallest one meet all others of the bucket in the same way, in blocks.  Each document is then
   compared exactly with the one of these with which it shares most buckets.
4. Documents that looked at least half as similar to the smallest one as the threshold asks, or
   near to another, form a family, so both ends of every near pair are in one.  Those that
   step 3 left outside the largest part of their family meet all of it, in blocks of full sets.
   Each such task returns only the links that join parts, so no link is lost where it matters,
   and a group of many copies is never expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallybook.llm.words import groups, mix, numbers, split_words
from tallybook.operators.components import connected_components
from tallybook.plans.storage import materialize

BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
# The packed bits of a pair at the threshold agree less than this many standard errors below
# the expected number in about one of 3 million cases.
ERRORS = 5.0
BLOCK = 1000  # documents on each side of a block comparison
_EVEN_BITS = 0x5555555555555555

_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, s0 long, s1 long, s2 long"


def _shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; of a shorter text, one for all its words."""
    words = split_words(texts, lower=True)
    runs = words.runs(size)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for h in words.hash[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            yield np.array([whole])
        else:
            yield np.zeros(0, dtype=np.uint64)


def _signatures(size: int):
    factors = numbers(HASHES, 7) | np.uint64(1)
    shifts = numbers(HASHES, 8)

    def minima(shingles: np.ndarray) -> np.ndarray:
        low = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
        for at in range(0, len(shingles), 4096):
            part = shingles[at : at + 4096, None] * factors + shifts
            np.minimum(low, part.min(axis=0), out=low)
        return mix(low)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(32, dtype=np.uint64) * np.uint64(2)
        for batch in batches:
            for part in groups(batch, "text"):
                n, sets, low = [], [], []
                for s in _shingles(part.column("text"), size):
                    n.append(len(s))
                    sets.append((np.bitwise_xor.reduce(mix(s)), np.add.reduce(mix(s ^ np.uint64(77)))) if len(s) else (0, 0))
                    low.append(minima(s))
                low = np.array(low)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(low), 1))
                for row in range(ROWS):
                    bands = mix(bands * np.uint64(31) + low[:, row::ROWS])
                bits = ((low & np.uint64(3)).reshape(-1, 3, 32) << places).sum(axis=2, dtype=np.uint64)
                sets = np.array(sets, dtype=np.uint64)
                signed = lambda x: pa.array(np.ascontiguousarray(x).view(np.int64))
                lists = pa.ListArray.from_arrays(np.arange(0, len(low) * BANDS + 1, BANDS, dtype=np.int32), signed(bands.ravel()))
                columns = [part.column("doc_id"), pa.array(n, pa.int64()), signed(sets[:, 0]), signed(sets[:, 1]), lists]
                columns += [signed(bits[:, k]) for k in range(3)]
                names = ["doc_id", "n_shingles", "set_a", "set_b", "bands", "s0", "s1", "s2"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, "text"):
                sets = list(_shingles(part.column("text"), size))
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])

    return run


def _agreement(percent: int, errors: float) -> float:
    """Packed minima that agree at this similarity, less ``errors`` standard errors.

    Of two sets with similarity t, low bits agree with probability t + (1 - t) / 4.
    """
    t = percent / 100
    chance = t + (1 - t) / 4
    return HASHES * chance - errors * (HASHES * chance * (1 - chance)) ** 0.5


def _similar(percent: int, errors: float):
    """Condition on ``id`` and its bucket's ``y``: set sizes allow this similarity, and the packed
    bits agree at most ``errors`` standard errors less than it implies."""
    differing = F.lit(0)
    for s in ("s0", "s1", "s2"):
        d = F.col(s).bitwiseXOR(F.col(f"y.{s}"))
        both = d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(_EVEN_BITS))
        differing = differing + F.bit_count(both)
    fewer, more = F.least("n_shingles", "y.n_shingles"), F.greatest("n_shingles", "y.n_shingles")
    return (F.col("id") != F.col("y.id")) & (fewer * 100 >= more * percent) & (F.lit(HASHES) - differing >= _agreement(percent, errors))


def _in_blocks(rows: DataFrame, group: str, node: str, apart: Column, columns: list[str]) -> GroupedData:
    """Every block of a group's rows that are ``apart`` with every block of all its rows.

    ``rows`` has the numbers of blocks on both sides in ``lefts`` and ``rights``.
    """
    block = lambda n: F.pmod(F.xxhash64(node), F.col(n))
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = rows.filter(apart).select(group, *columns, F.lit(True).alias("apart"), block("lefts").alias("l"), upto("rights").alias("r"))
    right = rows.select(group, *columns, F.lit(False).alias("apart"), upto("lefts").alias("l"), block("rights").alias("r"))
    return left.union(right).groupBy(group, "l", "r")


def _near_members(percent: int):
    """Pairs of a bucket whose packed bits look near, as many as it takes to join its parts."""
    needed = _agreement(percent, ERRORS)

    def run(table: pa.Table) -> pa.Table:
        ids, parts, apart, n = (table.column(c).to_numpy().copy() for c in ("id", "part", "apart", "n_shingles"))
        bits = [table.column(c).to_numpy().view(np.uint64) for c in ("s0", "s1", "s2")]
        right = np.flatnonzero(~apart)
        found: list[tuple[int, int]] = []
        for k in np.flatnonzero(apart):
            differing = np.zeros(len(right), dtype=np.int64)
            for s in bits:
                d = s[right] ^ s[k]
                differing += np.bitwise_count((d | d >> np.uint64(1)) & np.uint64(_EVEN_BITS))
            sizes = np.minimum(n[right], n[k]) * 100 >= np.maximum(n[right], n[k]) * percent
            near = right[sizes & (HASHES - differing >= needed) & (parts[right] != parts[k])]
            if len(near):
                joined, first = np.unique(parts[near], return_index=True)
                found += [(min(ids[k], x), max(ids[k], x)) for x in ids[near[first]]]
                parts[np.isin(parts, joined)] = parts[k]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _rest_of_buckets(members: DataFrame, percent: int) -> DataFrame:
    """Near pairs ``a, b`` of members that look unlike the smallest one of their bucket.

    Such a member can be a near copy of any other, also of one that does look like the smallest.
    """
    unlike = ~_similar(percent // 2, 0)
    rows = members.filter("id <> y.id").withColumn("unlike", unlike).withColumn("part", F.when(F.col("unlike"), F.col("id")).otherwise(F.col("y.id")))
    sizes = rows.filter("unlike and n > 2").groupBy("bucket").agg(F.count(F.lit(1)).alias("apart"), F.max("n").alias("n"))
    blocks = sizes.select("bucket", F.ceil(F.col("apart") / BLOCK).alias("lefts"), F.ceil(F.col("n") / BLOCK).alias("rights"))
    # Written first, so that its size is known and few buckets don't make all members move.
    blocks = materialize(blocks, "unlike-buckets")
    columns = ["id", "part", "n_shingles", "s0", "s1", "s2"]
    return _in_blocks(rows.join(blocks, "bucket"), "bucket", "id", F.col("unlike"), columns).applyInArrow(_near_members(percent), "a long, b long")


def _sets_of(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Shingle sets of the documents in ``ids``: ``doc_id, shingles``."""
    # Written first, so that its size is known and few ids don't make all texts move.
    texts = docs.join(materialize(ids, "compared-ids"), "doc_id", "left_semi")
    return materialize(texts.mapInArrow(_shingle_sets(size), "doc_id long, shingles array<long>"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the threshold."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    joined = pairs.join(first, "a").join(second, "b")
    measured = joined.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    links = measured.filter(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent)
    return materialize(links.select("a", "b"), "near-links")


def _joining_links(percent: int):
    """Links between parts of a family, as many as it takes to join them."""

    def run(table: pa.Table) -> pa.Table:
        ids, parts, apart = (table.column(c).to_numpy() for c in ("doc_id", "part", "apart"))
        flat = pc.list_flatten(table.column("shingles")).to_numpy()
        ends = np.cumsum(np.concatenate([[0], pc.list_value_length(table.column("shingles")).to_numpy()]))
        sets = [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        left, right = np.flatnonzero(apart), np.flatnonzero(~apart)
        found: list[tuple[int, int]] = []
        if len(left) and len(right):
            group = {int(x): int(x) for x in parts}

            def root(x: int) -> int:
                while group[x] != x:
                    group[x] = x = group[group[x]]
                return x

            sizes = np.array([len(sets[k]) for k in left])
            owner = np.repeat(np.arange(len(left)), sizes)
            values = np.concatenate([sets[k] for k in left])
            order = np.argsort(values, kind="stable")
            owner = owner[order]
            known, first, count = np.unique(values[order], return_index=True, return_counts=True)
            for k in right:
                at = np.minimum(np.searchsorted(known, sets[k]), len(known) - 1)
                at = at[known[at] == sets[k]]
                spread = np.arange(count[at].sum()) + np.repeat(first[at] - np.cumsum(count[at]) + count[at], count[at])
                common = np.bincount(owner[spread], minlength=len(left))
                for x in np.flatnonzero(common * 100 >= (sizes + len(sets[k]) - common) * percent):
                    a, b = root(int(parts[left[x]])), root(int(parts[k]))
                    if a != b:
                        group[a] = b
                        found.append((int(ids[left[x]]), int(ids[k])))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _rest_of_families(similar: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join what the first comparison left apart within groups of similar documents.

    In each family, documents outside its largest part meet all its documents, in blocks: a task
    compares two blocks of sets and returns only links that join parts, never all pairs.
    """
    families = connected_components(similar).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    parts = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    placed = materialize(families.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id")), "families")
    sizes = placed.groupBy("family", "part").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.groupBy("family").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n"))
    # The only pair of a family of two was compared already.
    sizes = sizes.filter("n > 2 and n > main.n")
    blocks = sizes.select("family", F.col("main.part").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("lefts"), F.ceil(F.col("n") / BLOCK).alias("rights"))
    mixed = placed.join(blocks, "family").join(sets, "doc_id")
    outside = F.col("part") != F.col("main")
    return _in_blocks(mixed, "family", "doc_id", outside, ["doc_id", "part", "shingles"]).applyInArrow(_joining_links(percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under shingle similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Words are runs
    without white space, compared without regard to the case of A-Z.  A text with fewer than
    ``shingle_words`` words has one shingle, all its words; a null text or one without words
    has none and is linked with nothing.  Rows that repeat a ``doc_id`` are versions of one
    document and share its component.  A row with a null id stays alone with a null component.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``; ``kept``
    marks the document that names its component, or a row with a null id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = materialize(texts.mapInArrow(_signatures(shingle_words), _SIGNATURE), "signatures")
    usable = signatures.filter("doc_id is not null and n_shingles > 0")

    # One representative for each distinct set.
    same = usable.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("rep"), F.min_by(F.struct("bands", "s0", "s1", "s2"), "doc_id").alias("sig")
    )
    same = materialize(same.select("set_a", "set_b", "n_shingles", "rep", "sig.*"), "distinct-sets")
    keys = ["set_a", "set_b", "n_shingles"]
    copies = usable.select("doc_id", *keys).join(same.select(*keys, "rep"), keys).select("doc_id", "rep")

    placed = same.select(F.explode("bands").alias("bucket"), F.col("rep").alias("id"), "n_shingles", "s0", "s1", "s2")
    lowest = F.min(F.struct("id", "n_shingles", "s0", "s1", "s2"))
    buckets = placed.groupBy("bucket").agg(lowest.alias("y"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = materialize(placed.join(buckets, "bucket"), "buckets")

    pair = [F.col("y.id").alias("a"), F.col("id").alias("b")]
    similar = members.filter(_similar(percent // 2, 0)).select(*pair, _similar(percent, ERRORS).alias("near"))
    similar = similar.union(_rest_of_buckets(members, percent).withColumn("near", F.lit(True)))
    similar = materialize(similar.groupBy("a", "b", "near").agg(F.count(F.lit(1)).alias("n")), "similar")
    sets = _sets_of(similar.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), texts, shingle_words)
    # Of a document's candidates, the one with which it shares most buckets comes first.
    nearest = similar.filter("near").groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a"))
    links = _confirmed(nearest.select("a", "b"), sets, percent)
    more = _rest_of_families(similar.select("a", "b"), links, sets, percent)

    every = links.union(more).union(copies.select(F.col("rep").alias("a"), F.col("doc_id").alias("b")))
    parts = connected_components(every)
    named = signatures.select("doc_id", "n_shingles").join(parts, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    kept = F.col("doc_id").isNull() | (F.col("doc_id") == component)
    return named.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))
