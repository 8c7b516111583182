"""Group spelling variants: words that differ by one letter, each led to its most frequent neighbour.

Words are arranged in a trie whose levels are counts of letter groups, so that words of the same
letters share a leaf.  One letter more, fewer or other changes these counts by at most one
surplus and one deficit, and a depth-first search spends a budget of one each on its way down; the
words in its leaves are then compared letter by letter.

The top levels of the trie are cut off as branches and dealt to tasks.  A word is sent to its own
branch and, as a question, to each branch that its budget can reach.  The cut is made as deep as the
largest branch needs to stay below a fixed size, so tasks don't grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.plans.storage import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A letter's group is its code modulo 32, which tells a to z apart; the most telling groups come first.
GROUPS = 32
_FIRST = [ord(c) % GROUPS for c in "eationrslhdcumpfgybwvkxjqz"]
ORDER = np.array(_FIRST + sorted(set(range(GROUPS)) - set(_FIRST)))
# Levels above the cut, the first that fits, and the words that a branch below it may hold.
CUTS = (5, 8, 12, 16, 24, GROUPS)
BRANCH_WORDS = 50_000
# Words that a node holds before it is divided further.
LEAF_WORDS = 8


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """How often each run of at least ``min_letters`` letters occurs in all texts: ``word, n``.

    Only A to Z are lower-cased.  Rarer words than ``min_count`` are left out; null texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{min_letters},}})"), 1)
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` holds distinct words with their numbers of occurrences ``n``; rows with a null are left out.  Two words are near if one
    letter put in, taken out or replaced turns one into the other.  A word's form is its near
    word with the largest ``n`` (of equal ones, the first in code-point order), if that is at least ``times`` as
    frequent, and its root is the last form in the chain, or the word itself.  ``n_near`` counts near words.
    """
    known = materialize(words.filter("word is not null and n is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))))
    alone = known.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    met = alone.union(near_words(known)).groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    formed = met.select(
        "word", "n", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    formed = materialize(formed, "forms")
    roots = _roots(formed.filter("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every step doubles the length of the way covered."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        links = links.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved"))
        links = materialize(links, "roots")
        if links.filter("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: ``word, n, near, near_n``."""
    counted = materialize(words.select("word", "n").mapInArrow(_count_letters, "word string, n long, letters binary"), "letter-counts")
    for levels in CUTS:
        branches = counted.groupBy(F.substring("letters", 1, levels).alias("branch")).count()
        if (branches.agg(F.max("count")).first()[0] or 0) <= BRANCH_WORDS:
            break

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        while some := [question for row in islice(rows, 2_000) for question in _questions(*row, levels)]:
            yield _batch(some, _QUESTIONS)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _answers(batches, levels)

    dealt = counted.mapInArrow(ask, _QUESTIONS).repartition("branch").sortWithinPartitions("branch", "budget")
    return dealt.mapInArrow(answer, _NEAR)


_QUESTIONS = "branch binary, budget int, word string, n long, letters binary"
_NEAR = "word string, n long, near string, near_n long"
_ARROW = {"binary": pa.binary(), "int": pa.int32(), "string": pa.string(), "long": pa.int64()}

# What a word may still spend below the cut.  Those that own the branch have spent nothing and come first.
BOTH, DEFICIT, NOTHING = range(3)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2_000):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 2_000).columns))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [letter_counts(word) for word in batch.column("word").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.binary())], ["word", "n", "letters"])


def letter_counts(word: str) -> bytes:
    """One byte for each letter group: how many letters of it the word has, 255 at most."""
    groups = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32) % GROUPS
    return np.minimum(np.bincount(groups, minlength=GROUPS)[ORDER], 255).astype(np.uint8).tobytes()


def _questions(word: str, n: int, letters: bytes, levels: int) -> Iterator[tuple]:
    """The word for its own branch, and as a question to every other branch within its budget.

    Of two near words, the one with fewer letters of the first group in which they differ asks.
    """
    top = letters[:levels]
    yield top, BOTH, word, n, letters
    for more in range(levels):
        above = top[:more] + bytes([min(top[more] + 1, 255)]) + top[more + 1 :]
        if above == top:
            continue
        yield above, DEFICIT, word, n, letters
        for fewer in range(more + 1, levels):
            if top[fewer]:
                yield above[:fewer] + bytes([top[fewer] - 1]) + above[fewer + 1 :], NOTHING, word, n, letters


def _answers(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    found: list[tuple] = []
    for _, branch in groupby(_rows(batches), key=itemgetter(0)):
        trie = None
        for budget, part in groupby(branch, key=itemgetter(1)):
            words = ((letters, word, n) for _, _, word, n, letters in part)
            if budget == BOTH:
                words = list(words)
                trie = _trie(words, levels)
            elif trie is None:
                break
            for word in words:
                found += _search(trie, word, budget, levels)
                if len(found) > 10_000:
                    yield _batch(found, _NEAR)
                    found = []
    yield _batch(found, _NEAR)


def _trie(words: list[tuple], level: int) -> dict | list:
    """Words by their counts from ``level`` on; a few words are a leaf."""
    if len(words) <= LEAF_WORDS or level == GROUPS:
        return words
    node: dict[int, list[tuple]] = {}
    for word in words:
        node.setdefault(word[0][level], []).append(word)
    return {count: _trie(below, level + 1) for count, below in node.items()}


def _search(trie: dict | list, asking: tuple, budget: int, level: int) -> Iterator[tuple]:
    """Near words of one word, each pair in both directions."""
    letters, word, n = asking
    open_nodes = [(trie, level, budget)]
    while open_nodes:
        node, level, budget = open_nodes.pop()
        if isinstance(node, list):
            for other_letters, other, other_n in node:
                # With its whole budget left, a word could meet others that ask for it as well.
                if (budget != BOTH or (other_letters, other) > (letters, word)) and one_letter_apart(word, other):
                    yield word, n, other, other_n
                    yield other, other_n, word, n
            continue
        count = letters[level]
        steps = [(count, budget)]
        if budget == BOTH:
            steps.append((count + 1, DEFICIT))
        elif budget == DEFICIT:
            steps.append((count - 1, NOTHING))
        open_nodes += [(node[c], level + 1, left) for c, left in steps if c in node]


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one letter put in, taken out or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]
