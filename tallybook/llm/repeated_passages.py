"""Passages that a document repeats from one with a smaller id, found through fixed blocks.

Every text is an earlier one to some and a later one to others.  As earlier one it is indexed by
non-overlapping blocks of ``(w + 1) // 2`` words; as later one it is probed with every window
of that length.  A shared passage of ``w`` words holds a whole block of the earlier text,
wherever it starts, so no repeat is missed.  Around the hits, both texts are extended to all
windows of ``w`` words, and a window counts if the same words start in a document with a smaller
id; runs of such windows are the maximal repeats.

Index and probes are sent as packed numbers, a few bytes each: a row holds those of several
documents for one range of hashes.  A task compares one range, whose size doesn't grow with the
input, as there are more ranges for more text.

A passage that very many documents share would still fill the ranges of its hashes.  So what a few
megabytes of documents tell about each other is settled where they are read: of a hash that many of
them have, only the ids that can matter to other documents are sent to its range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.words import groups, mix, split_words
from tallybook.plans.storage import materialize

RANGE_BYTES = 32 << 20  # text for each range of hashes
NO_ID = np.iinfo(np.int64).max  # a null id comes after all others

_POSTS = "range int, ids binary, counts binary, posts binary"
_POST_NAMES = ["range", "ids", "counts", "posts"]


def _ends(first: np.ndarray, n: int) -> np.ndarray:
    """Where each run of ``n`` values ends, by where it starts; none of no values."""
    return np.append(first, n)[1:]


def _later_ones(ids: np.ndarray, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows to ask about, and those that a smaller id of the same group has; ids ascend within equal hashes."""
    order, first, sizes = _sorted_groups(flat)
    start = np.repeat(first, sizes)
    asked, settled = np.zeros(len(flat), bool), np.zeros(len(flat), bool)
    asked[order[first]] = True
    settled[order] = ids[order] > ids[order][start]
    return asked, settled


def _frequent_ones(ids: np.ndarray, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block hashes to ask about, and those that more than two entries of the group hold.

    The latter count as shared at once; whole windows are compared later.  For other documents,
    the smallest id with a block and the largest id of all stand for the group.
    """
    order, first, sizes = _sorted_groups(flat >> np.uint64(1))
    many = np.repeat(sizes > 2, sizes)
    at = np.arange(len(flat))
    blocks = np.minimum.reduceat(np.where(flat[order] & np.uint64(1), at, len(flat)), first) if len(flat) else at
    needed = ~many
    needed[blocks[blocks < len(flat)]] = True
    needed[first + sizes - 1] = True
    asked, settled = np.zeros(len(flat), bool), np.zeros(len(flat), bool)
    asked[order], settled[order] = needed, many
    return asked, settled


def _packed(ids: np.ndarray, values: list[np.ndarray], ranges: int, settle: Callable) -> pa.RecordBatch:
    """One row for each range of hashes, with the numbers of all documents in it.

    What ``settle`` finds decided within the group goes to one of as many further ranges, from
    which it returns to its documents without a comparison.
    """
    by_id = np.argsort(ids, kind="stable")
    ids, values = ids[by_id], [values[k] for k in by_id]
    flat = np.concatenate([*values, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(ids)), [len(v) for v in values])
    asked, settled = settle(ids[owner], flat)
    place = ((flat[asked] >> np.uint64(32)) % np.uint64(ranges)).astype(np.int32)
    spread = ranges + int(mix(np.array([flat.sum(dtype=np.uint64)]))[0] % np.uint64(ranges))
    place = np.concatenate([place, np.full(settled.sum(), spread, np.int32)])
    flat, owner = np.concatenate([flat[asked], flat[settled]]), np.concatenate([owner[asked], owner[settled]])
    order = np.argsort(place.astype(np.uint16) if ranges < 1 << 15 else place, kind="stable")
    flat, owner, place = flat[order], owner[order], place[order]
    used, first = np.unique(place, return_index=True)
    rows = []
    for r, a, b in zip(used, first, _ends(first, len(flat)), strict=True):
        own, counts = np.unique(owner[a:b], return_counts=True)
        rows.append((int(r), ids[own].tobytes(), counts.astype(np.int32).tobytes(), flat[a:b].tobytes()))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _POST_NAMES)


def _narrow(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the lower half of the numbers: within a range that tells nearly all of them apart."""
    posts = [np.frombuffer(x.as_buffer(), np.uint64).astype(np.uint32).tobytes() for x in batch.column("posts")]
    return batch.set_column(3, "posts", pa.array(posts, pa.binary()))


def _block_posts(block: int, ranges: int) -> Callable:
    """Hash of each window of ``block`` words, its last bit set where a block of the index is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, "text"):
                words = split_words(part.column("text"), lower=False)
                runs = words.runs(block) & ~np.uint64(1)
                values = []
                for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                    own = runs[a : max(a, b - block + 1)].copy()
                    own[::block] |= np.uint64(1)
                    values.append(np.unique(own))
                yield _narrow(_packed(part.column("key").to_numpy(), values, ranges, _frequent_ones))

    return run


def _by_document(ids: np.ndarray, values: np.ndarray) -> pa.Table:
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    own, first = np.unique(ids, return_index=True)
    found = [values[a:b].tobytes() for a, b in zip(first, _ends(first, len(values)), strict=True)]
    return pa.table({"key": pa.array(own, pa.int64()), "found": pa.array(found, pa.binary())})


def _unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    joined = lambda name, of: np.concatenate([np.frombuffer(x.as_buffer(), of) for x in table.column(name)])
    return np.repeat(joined("ids", np.int64), joined("counts", np.int32)), joined("posts", kind)


def _sorted_groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts the values, the first place of each value in it, and how many it has."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(values)])
    return order, first, _ends(first, len(values)) - first


def _compared(ranges: int, compare: Callable, kind: type) -> Callable:
    """``compare`` on the ranges of hashes; what was settled before goes back as it is."""

    def run(table: pa.Table) -> pa.Table:
        ids, posts = _unpacked(table, kind)
        return _by_document(*(compare(ids, posts) if table.column("range")[0].as_py() < ranges else (ids, posts)))

    return run


def _shared_blocks(ids: np.ndarray, posts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that are a block of an earlier document, and blocks that a later one contains."""
    order, first, sizes = _sorted_groups(posts >> np.uint32(1))
    ids, posts = ids[order], posts[order]
    is_block = (posts & np.uint32(1)) == 1
    earliest = np.repeat(np.minimum.reduceat(np.where(is_block, ids, NO_ID), first), sizes)
    latest = np.repeat(np.maximum.reduceat(ids, first), sizes)
    shared = (earliest < ids) | is_block & (latest > ids)
    return ids[shared], posts[shared]


def _earlier_windows(ids: np.ndarray, posts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also start in a document with a smaller id."""
    order, first, sizes = _sorted_groups(posts)
    ids, posts = ids[order], posts[order]
    repeated = np.repeat(np.minimum.reduceat(ids, first), sizes) < ids
    return ids[repeated], posts[repeated]


def _found(row: pa.Scalar, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in row.values]) if row.is_valid and len(row.values) else np.zeros(0, kind)


def _window_posts(window: int, block: int, ranges: int) -> Callable:
    """Hashes of the windows of ``window`` words that contain a shared block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, "text"):
                words = split_words(part.column("text"), lower=False)
                blocks = words.runs(block).astype(np.uint32) & ~np.uint32(1)
                windows = words.runs(window)
                values = []
                for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    n = max(0, b - a - window + 1)
                    hit = np.isin(blocks[a : a + n + window - block], _found(part.column("found")[k], np.uint32) & ~np.uint32(1)) if n else np.zeros(0, bool)
                    upto = np.concatenate([[0], np.cumsum(hit)])
                    near = upto[window - block + 1 :][:n] > upto[:n]
                    values.append(np.unique(windows[a : a + n][near]))
                yield _packed(part.column("key").to_numpy(), values, ranges, _later_ones)

    return run


def _cut(window: int) -> Callable:
    """Spans of repeated words, and the digest of the words that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, "text"):
                words = split_words(part.column("text"), lower=False)
                windows, rows = words.runs(window), []
                for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    n = max(0, b - a - window + 1)
                    starts = np.flatnonzero(np.isin(windows[a : a + n], _found(part.column("found")[k], np.uint64)))
                    change = np.zeros(b - a + 1, dtype=np.int64)
                    change[starts] += 1
                    change[starts + window] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                    text = words.data.tobytes() if k == 0 else text
                    kept = b" ".join([text[words.start[w] : words.end[w]] for w in a + np.flatnonzero(~gone)])
                    rows.append((int(gone.sum()), [{"start": int(x), "end": int(y)} for x, y in edges], hashlib.sha256(kept).hexdigest()))
                counts, spans, digests = zip(*rows, strict=True)
                kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string()]
                columns = [pa.array(c, t) for c, t in zip((counts, spans, digests), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("mark"), *columns], ["key", "mark", "n_removed", "spans", "digest"])

    return run


def _single_spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Words of each document that lie in a passage repeated from an earlier one.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Words are runs
    without white space, taken unchanged.  A word is repeated if it lies in ``window_words``
    consecutive words that also start in a document with a smaller id; all windows are judged on
    the texts as they came.  A null text has no words, a null id comes after all others, and rows
    that share an id don't repeat each other.

    Returns one row per row of ``docs``: ``doc_id, n_words, n_removed, spans, kept_sha256``.
    ``spans`` are the maximal repeats as word numbers ``start`` to ``end`` (exclusive), and
    ``kept_sha256`` is the digest of the other words joined by single spaces.
    """
    block = (window_words + 1) // 2
    text = F.col("text").cast("string")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("key"), F.xxhash64(text).alias("mark"), text.alias("text"))
    ranges = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES) + 8

    posts = rows.select("key", "text").mapInArrow(_block_posts(block, ranges), _POSTS)
    hits = posts.groupBy("range").applyInArrow(_compared(ranges, _shared_blocks, np.uint32), "key long, found binary")
    hits = hits.groupBy("key").agg(F.collect_list("found").alias("found"))
    shared = materialize(rows.join(hits, "key"), "shared-texts")

    posts = shared.select("key", "text", "found").mapInArrow(_window_posts(window_words, block, ranges), _POSTS)
    hits = posts.groupBy("range").applyInArrow(_compared(ranges, _earlier_windows, np.uint64), "key long, found binary")
    hits = hits.groupBy("key").agg(F.collect_list("found").alias("found"))
    spans = "array<struct<start: bigint, end: bigint>>"
    cut = shared.drop("found").join(hits, "key").mapInArrow(_cut(window_words), f"key long, mark long, n_removed long, spans {spans}, digest string")
    cut = materialize(cut, "repeats").dropDuplicates(["key", "mark"])

    whole = _single_spaced(F.col("text"))
    n_words = F.when(whole == "", 0).otherwise(F.length(whole) - F.length(F.replace(whole, F.lit(" "), F.lit(""))) + 1)
    plain = rows.select("key", "mark", n_words.cast("long").alias("n_words"), F.sha2(whole, 256).alias("whole"))
    return plain.join(cut, ["key", "mark"], "left").select(
        F.when(F.col("key") != int(NO_ID), F.col("key")).alias("doc_id"),
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.array().cast(spans)).alias("spans"),
        F.coalesce("digest", "whole").alias("kept_sha256"),
    )
