"""Returns, recommendations, accounts and documents against brute force on small made-up tables."""

import random
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybook.operators import accounts, returns
from tallybook.operators.load import load_exports
from tallybook.plans import sales
from tallybook.sources import read_raw_exports
from tests.builders import money, raw_tables, sales_fixture, ts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return load_exports(read_raw_exports(spark, data_dir("odd"))).tables


def _sales(spark, lines, buyers=()):
    """Published tables from (invoice, buyer, date as month/day/year, [(product, units, price)])."""
    codes = sorted({p for _, _, _, items in lines for p, _, _ in items})
    products = [(p, f"Part {p}", "Monday, January 1, 2001", 1, 1, "$1.00", money("0.00"), None) for p in codes]
    people = buyers or [(k, "Ames", "Ann", None, "615", "844-2573", money("0.00")) for k in sorted({b for _, b, _, _ in lines})]
    invoices = [(n, b, day, ts("2004-01-01")) for n, b, day, _ in lines]
    rows = [(n, k, p, u, money(price), ts("2004-01-01")) for n, _, _, items in lines for k, (p, u, price) in enumerate(items, 1)]
    return load_exports(raw_tables(spark, buyer=people, product=products, invoice=invoices, inv_line=rows)).tables


def test_returns_match_every_earlier_purchase_tried(spark):
    rng = random.Random(7)
    lines = []
    for n in range(300):
        items = [(rng.choice("AB"), rng.choice([1, 2, 3, -1, -2, 0]), f"{rng.randint(1, 9)}.50") for _ in range(rng.randint(1, 4))]
        lines.append((n, rng.choice([1, 1, 1, 2, 3]), f"{rng.randint(1, 6)}/{rng.randint(1, 28)}/2003", items))
    t = _sales(spark, lines)
    rows = t.inv_line.join(t.invoice.drop("batch_ts"), "inv_number").collect()
    bought = defaultdict(list)
    for r in rows:
        if r.num_units > 0:
            bought[r.cus_id, r.prod_code].append((r.inv_date, r.inv_number, r.line_number, r.unit_price))
    expected = set()
    for r in rows:
        if r.num_units < 0:
            day, number, line, price = max((b for b in bought[r.cus_id, r.prod_code] if b[0] <= r.inv_date), default=(None,) * 4)
            match = (number, line, (r.inv_date - day).days, r.unit_price - price) if day else (None,) * 4
            expected.add((r.inv_number, r.line_number, r.cus_id, r.prod_code, -r.num_units, *match))
    got = [tuple(r) for r in returns.return_matches(t).collect()]
    assert set(got) == expected and len(got) == len(expected) > 100
    assert any(row[5] is None for row in expected)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_names_match_all_pairs(spark):
    rng = random.Random(9)
    names = {("Dö", "Ran"), (" do", "RAN "), ("Ødo", "ran"), ("A", "B"), ("B", "A"), ("İda", "Åsa")}
    names |= {("".join(rng.choice("abé") for _ in range(rng.randint(1, 4))), "".join(rng.choice("abÀ'") for _ in range(rng.randint(1, 4)))) for _ in range(120)}
    rows = [(k, last, first, None, "615", "844-2573", money("0.00")) for k, (first, last) in enumerate(sorted(names) + [("dö", "RÁN")])]
    groups = defaultdict(list)
    for k, last, first, *_ in rows:
        plain = unicodedata.normalize("NFD", f"{first.strip(' ')} {last.strip(' ')}".lower())
        groups["".join(c for c in plain if not unicodedata.combining(c))].append(k)
    pairs = [(a, b) for a in groups for b in groups if min(groups[a]) < min(groups[b]) and _distance(a, b) <= 2]
    expected = {(min(groups[a]), min(groups[b]), _distance(a, b), len(groups[a]), len(groups[b])) for a, b in pairs}
    got = [tuple(r) for r in accounts.misspelt_accounts(raw_tables(spark, buyer=rows).buyer).collect()]
    assert set(got) == expected and len(got) == len(expected) > 50


def test_lists_of_misspelt_names_are_not_broadcast(spark):
    # They are over a hundred times as large as the accounts, from which Spark guesses their size.
    rows = [(k, "Ames", "Ann", None, "615", "844-2573", money("0.00")) for k in range(3)]
    pairs = accounts.misspelt_accounts(raw_tables(spark, buyer=rows).buyer)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_merged_accounts_keep_all_totals(odd):
    moved = accounts.account_map(odd.buyer)
    merged = accounts.merge_accounts(odd, moved)
    rows = accounts.merged_counts(merged, moved).collect()
    assert moved.count() > 0 and sum(r.merged_accounts for r in rows) == odd.buyer.count()
    assert sum(r.balance for r in rows) == odd.buyer.agg(F.sum("balance")).first()[0]
    assert sum(r.invoices for r in rows) == odd.invoice.count() == merged.invoice.join(merged.buyer, "cus_id", "left_semi").count()
    assert accounts.account_map(merged.buyer).count() == 0
    old = {r.cus_id: (r.last_name, r.phone_num) for r in odd.buyer.collect()}
    assert all(old[r.cus_id] == (r.last_name, r.phone_num) for r in merged.buyer.collect())


def test_documents_hold_every_line_once(spark, odd):
    t = load_exports(sales_fixture(spark)).tables
    got = {r.inv_number: r for r in sales.invoice_documents(t).collect()}
    assert len(got) == 6 and got[102].lines == [] and got[102].invoice_total == Decimal("0.00")
    assert [tuple(line) for line in got[105].lines] == [
        (1, "HK-9B", "HEX KEY SET, 9-PC., MÉTRIC", 3, Decimal("4.99"), Decimal("14.97")),
        (2, "HK-9C", "Hex key set, 9-pc., metric ", 5, Decimal("12.00"), Decimal("60.00")),
    ]
    assert (got[105].customer_name, got[105].invoice_total) == ("Ann Ames", Decimal("74.97"))
    entries = sales.invoice_documents(odd).select("inv_number", F.explode("lines").alias("line")).select("inv_number", "line.line_number")
    assert sorted(entries.collect()) == sorted(odd.inv_line.select("inv_number", "line_number").collect())


def test_cohorts_count_each_buyer_once_a_month(odd):
    months = defaultdict(set)
    for r in odd.invoice.collect():
        months[r.cus_id].add(r.inv_date.year * 12 + r.inv_date.month - 1)
    active, sizes = defaultdict(int), defaultdict(int)
    for seen in months.values():
        sizes[min(seen)] += 1
        for month in seen:
            active[min(seen), month - min(seen)] += 1
    got = {(r.cohort.year * 12 + r.cohort.month - 1, r.months_since): (r.active_buyers, r.cohort_buyers) for r in sales.cohort_retention(odd).collect()}
    assert got == {key: (n, sizes[key[0]]) for key, n in active.items()}


def test_implausible_units_against_sorted_lists(odd):
    sizes = defaultdict(list)
    lines = odd.inv_line.collect()
    for r in lines:
        sizes[r.prod_code].append(abs(r.num_units))
    usual = {p: sorted(s)[(len(s) - 1) // 2] for p, s in sizes.items()}
    for times in (2, 10):
        expected = {(r.inv_number, r.line_number, r.prod_code, r.num_units, usual[r.prod_code]) for r in lines if 0 < usual[r.prod_code] * times <= abs(r.num_units)}
        assert {tuple(r) for r in sales.implausible_units(odd, times).collect()} == expected
        assert times > 2 or expected
