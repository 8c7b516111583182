"""Market-basket jobs against brute force on small baskets built here."""

from itertools import combinations

from tallybook.operators import basket
from tallybook.operators.load import load_exports
from tests.builders import money, raw_tables, ts

BASKETS = {
    1: ["A", "B", "C"],
    2: ["A", "B"],
    3: ["A", "B", "C", "D"],
    4: ["C", "D"],
    5: ["A", "A", "B"],   # a product twice on one invoice counts once
    6: ["E"],
    7: ["F", "G"],
    8: ["F", "G"],
    9: ["G", "F"],
    10: ["H"],
}


def _tables(spark):
    # Products and the buyer below are made up for the tests.
    products = [(p, f"Part {p}", "Monday, January 1, 2001", 1, 1, "$1.00", money("0.00"), None) for p in "ABCDEFGH"]
    invoices = [(n, 1, "1/1/2004", ts("2004-01-01")) for n in BASKETS]
    lines = [
        (n, i + 1, p, 1, money("1.00"), ts("2004-01-01")) for n, items in BASKETS.items() for i, p in enumerate(items)
    ]
    buyers = [(1, "Ames", "Ann", None, "615", "844-2573", money("0.00"))]
    return load_exports(raw_tables(spark, buyer=buyers, product=products, invoice=invoices, inv_line=lines)).tables


def _support(items):
    return sum(1 for b in BASKETS.values() if set(items) <= set(b))


def test_frequent_itemsets_match_brute_force(spark):
    got = {tuple(r["items"]): r["baskets"] for r in basket.frequent_itemsets(_tables(spark), 0.3).collect()}
    products = sorted({p for b in BASKETS.values() for p in b})
    expected = {}
    for size in range(1, len(products) + 1):
        for combo in combinations(products, size):
            s = _support(combo)
            if s >= 0.3 * len(BASKETS):
                expected[combo] = s
    assert got == expected


def test_frequent_pairs_match_brute_force(spark):
    got = {(r.prod_a, r.prod_b): (r.baskets, r.conf_ab, r.conf_ba) for r in basket.frequent_product_pairs(_tables(spark), 0.2).collect()}
    products = sorted({p for b in BASKETS.values() for p in b})
    expected = {}
    for a, b in combinations(products, 2):
        s = _support((a, b))
        if s >= 0.2 * len(BASKETS):
            expected[(a, b)] = (s, s / _support((a,)), s / _support((b,)))
    assert got == expected


def test_components_follow_paths_of_strong_edges(spark):
    got = dict(basket.co_purchase_components(_tables(spark), min_invoices=2).collect())
    # Edges with at least two shared invoices: A-B (4), A-C (2), B-C (2), C-D (2), F-G (3).
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E", "F": "F", "G": "F", "H": "H"}


def _lines(spark, baskets):
    # Only the line table matters here; its rows are made up for the tests.
    rows = [(n, i + 1, p, 1, money("1.00"), ts("2004-01-01")) for n, items in enumerate(baskets) for i, p in enumerate(items)]
    return raw_tables(spark, inv_line=rows)


def test_a_long_path_is_one_component(spark):
    path = [f"P{k:03}" for k in range(150)]
    got = basket.co_purchase_components(_lines(spark, [p for pair in zip(path, path[1:]) for p in [pair]]), min_invoices=1)
    assert {r.component for r in got.collect()} == {"P000"} and got.count() == 150


def test_many_products_repeated_on_few_invoices(spark):
    products = [f"P{k:03}" for k in range(30)]
    pairs = basket.frequent_product_pairs(_lines(spark, [products] * 3), 0.9)
    assert pairs.count() == 30 * 29 // 2
    got = basket.co_purchase_components(_lines(spark, [products] * 3))
    assert {r.component for r in got.collect()} == {"P000"}


def test_pairs_are_formed_in_parts_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(basket, "ROWS_AT_ONCE", 10)
    parts, form = [], basket.product_pairs
    monkeypatch.setattr(basket, "product_pairs", lambda pairs, least: (parts.append(pairs.rdd.getNumPartitions()), form(pairs, least))[1])
    lines = _lines(spark, [["A", "B", "C", "D", "E"]] * 8)
    assert {r.component for r in basket.co_purchase_components(lines).collect()} == {"A"}
    assert basket.frequent_product_pairs(lines, 0.9).count() == 10 and parts == [4, 4]
