"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from tallybook.llm import spelling_variants as V


def _near(a, b):
    """One letter put in, taken out or replaced, by making all of them."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected(words, times):
    out = {}
    for word, n in words.items():
        near = [(-words[other], other) for other in words if _near(word, other)]
        best = min(near, default=(0, None))
        out[word] = (best[1] if near and -best[0] >= times * n else None, len(near))
    roots = {}
    for word in words:
        root = word
        while out[root][0]:
            root = out[root][0]
        roots[word] = root
    return {w: (out[w][0], roots[w], words[w], out[w][1], words.get(out[w][0])) for w in words}


@pytest.mark.parametrize("branch_words", [50_000, 3])
def test_forms_match_all_pairs(spark, monkeypatch, branch_words):
    monkeypatch.setattr(V, "BRANCH_WORDS", branch_words)
    rng = random.Random(4)
    words = {"".join(rng.choice("aabeéz") for _ in range(rng.randint(3, 6))): rng.choice([1, 2, 5, 9, 40, 200, 1_000]) for _ in range(500)}
    words |= {"a" * 300: 7, "a" * 301: 50, "a" * 300 + "b": 50, "слово": 3, "слова": 30, "": 2, "q": 20}
    table = spark.createDataFrame([*words.items(), (None, 3), ("lost", None)], "word string, n int")
    got = {r.word: tuple(r)[1:] for r in V.spelling_variants(table).collect()}
    assert got == _expected(words, 5)
    assert V.spelling_variants(table.limit(0)).count() == 0


def test_counts_take_whole_texts(spark):
    texts = ["Colour COLOUR été-ÉTÉétés colour1colour", None, "", "short " * 9, "x" * 70_000 + " colour"]
    docs = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string")
    want = Counter(run.translate(str.maketrans(V.UPPER, V.LOWER)) for text in texts for run in re.findall(V.LETTERS + "{5,}", text or ""))
    assert dict(V.count_words(docs, min_letters=5, min_count=1).collect()) == want
