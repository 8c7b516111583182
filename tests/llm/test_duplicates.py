"""Exact copies, near copies, repeated passages and benchmark passages against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tallybook.llm.decontaminate import find_contamination
from tallybook.llm.exact_duplicates import exact_duplicates, frequent_digests
from tallybook.llm.near_duplicates import near_duplicates
from tallybook.llm.repeated_passages import _frequent_ones, _later_ones, _packed, repeated_passages

SPACE = "\x20\x09-\x0d"


def _words(text):
    return re.findall(f"[^{SPACE}]+", text or "")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with more or fewer edits, shared passages, and odd rows."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdefgé") for _ in range(pick.randint(2, 6)))
    base = [word() for _ in range(120)]
    passage = " ".join(word() for _ in range(30))
    texts = []
    for k in range(60):
        copy = list(base)
        for _ in range(k % 12):
            copy[pick.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(60)) + "\n" + passage + "  " + word() for _ in range(10)]
    texts += [texts[0]] * 5 + [texts[1].upper(), None, "", " \t\n", "Hi", "hi", "the " * 400, "the " * 390, "x" * 300_000]
    out = [(1000 - 7 * k, text) for k, text in enumerate(texts)]
    return [*out, out[3], (None, "no id " * 20), (out[70][0], passage)]  # a repeated row, no id, a repeated id


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns have names that the operators use themselves.
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kept string, start int")
    return table.repartition(5)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(f"[{SPACE}]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    kept = defaultdict(int)
    for r in got:
        same = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        assert (r.group_size, r.keep_id or 0) == (len(same), min(same)[2])
        kept[r.text_sha256] += r.kept
    assert set(kept.values()) == {1} and len(kept) == len(groups)


def test_frequent_digests_find_every_large_group(spark):
    rows = spark.range(3000).selectExpr("case when id % 3 = 0 then 'hot' when id % 10 = 1 then 'warm' else cast(id as string) end digest")
    found = {r.digest for r in frequent_digests(rows, 40).collect()}
    assert {"hot", "warm"} <= found and len(found) <= 40


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(docs, rows, size):
    sets = {}
    for doc_id, text in rows:
        w = _words(_lower(text))
        grams = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        sets.setdefault(doc_id, []).append(grams)
    part = {i: i for i in sets if i is not None}
    for a in part:
        for b in part:
            if any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    got = near_duplicates(docs, shingle_words=size).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.component_id == part.get(r.doc_id) and r.n_shingles in {len(s) for s in sets[r.doc_id]}
        assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)


def test_near_duplicates_among_documents_of_shared_passages(spark):
    # Made-up texts: small ones of some passages fill the buckets of large near copies of all.
    pick = random.Random(8)
    passages = [" ".join(f"w{pick.randrange(10**6)}" for _ in range(40)) for _ in range(36)]
    texts = [(k, " ".join(p for i, p in enumerate(passages) if i in chosen)) for k in range(2500) for chosen in [set(pick.sample(range(36), 13))]]
    whole = " ".join(passages)
    texts += [(5000, whole), (5001, whole + " and some more words at the end of it")]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[5001] == got[5000] == 5000


def test_repeated_passages(docs, rows):
    order = lambda i: float("inf") if i is None else i
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: order(r[0])):
        w = _words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), order(doc_id))
    expected = []
    for doc_id, text in rows:
        w = _words(text)
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < order(doc_id):
                gone |= set(range(k, k + 13))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.append((order(doc_id), len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = repeated_passages(docs).collect()
    assert sorted((order(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == sorted(expected)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)


def test_texts_without_repeats_stay_whole(spark):
    short = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    # Made-up texts: different ones, and two that share a block but no whole window.
    texts = [" ".join(f"w{k}x{n}" for n in range(30)) for k in range(3)]
    clean = spark.createDataFrame([*enumerate(texts), (9, " ".join(texts[0].split()[:8]) + " " + "z " * 6)], "doc_id long, text string")
    for docs in (short, clean):
        assert {r.n_removed for r in repeated_passages(docs).collect()} == {0}


def test_frequent_windows_are_settled_where_they_are_read():
    ids = np.arange(1000, dtype=np.int64)[::-1]
    shared, own = np.uint64(7 << 33), (np.arange(1000, dtype=np.uint64) + np.uint64(100)) << np.uint64(33)
    for settle, block, most in ((_later_ones, None, 1), (_frequent_ones, 400, 2)):
        values = [np.array([shared | np.uint64(k == block), x]) for k, x in enumerate(own)]
        rows = _packed(ids, values, 8, settle).to_pylist()
        sent = np.concatenate([np.frombuffer(r["posts"], np.uint64) for r in rows if r["range"] < 8])
        assert sum(sent >> np.uint64(1) == shared >> np.uint64(1)) == most
        assert len(sent) == 1000 + most
        back = [np.frombuffer(r["posts"], np.uint64) for r in rows if r["range"] >= 8]
        assert len(np.concatenate(back)) >= 999


def test_benchmark_passages(spark, docs, rows):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    passage = rows[60][1].split("\n")[1]
    # Made-up items: a passage in other case and punctuation, a short one, a repeated id, and empty ones.
    items = [("a", passage.upper().replace("É", "é").replace(" ", ", ")), ("b", "hi!"), ("b", "the the the"), ("c", None), ("d", "?!"), (None, "x" * 300_000)]
    windows = defaultdict(set)
    for item, text in items:
        w = re.findall(pattern, _lower(text))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(item)
    expected = []
    for doc_id, text in rows:
        w, hit, found = re.findall(pattern, _lower(text)), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names - {None}
        expected.append((str(doc_id), len(w), len(hit), sorted(found)))
    got = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in got) == sorted(expected)


def test_benchmark_passages_in_greek_capitals(spark):
    texts = spark.createDataFrame([(1, "ΤΗΣ.ΑΛΛΑ ΚΑΙ")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "ΤΗΣ ΑΛΛΑ")], "item_id string, text string")
    assert find_contamination(texts, items).first().n_hit == 2


def test_empty_tables(docs, spark):
    empty = docs.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (exact_duplicates(empty), near_duplicates(empty), repeated_passages(empty), find_contamination(empty, items)):
        assert result.count() == 0
    assert {r.n_hit for r in find_contamination(docs, items).collect()} == {0}
