"""Summaries against plain loops over the rows of the odd tables, and forecasts on made-up habits."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tallybook.operators import feeds, profile, retention
from tallybook.operators.load import load_exports
from tallybook.plans import sales
from tallybook.sources import read_raw_exports
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_exports(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def tables(raw):
    return load_exports(raw).tables


@pytest.fixture(scope="module")
def rows(tables):
    return {name: df.collect() for name, df in tables.items()}


@pytest.fixture(scope="module")
def sold(rows):
    """Every line with its invoice, product and buyer."""
    invoices = {r.inv_number: r for r in rows["invoice"]}
    products = {r.prod_code: r for r in rows["product"]}
    buyers = {r.cus_id: r for r in rows["buyer"]}
    return [(r, invoices[r.inv_number], products[r.prod_code], buyers[invoices[r.inv_number].cus_id]) for r in rows["inv_line"]]


def _grouped(sold, key):
    out = defaultdict(list)
    for row in sold:
        out[key(*row)].append(row)
    return out


def _amount(group):
    return sum(line.num_units * line.unit_price for line, *_ in group)


def _check(df, expected):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected) > 0 and set(got) == set(expected)


def test_monthly_customer_sales(tables, sold):
    groups = _grouped(sold, lambda line, inv, *_: (inv.cus_id, inv.inv_date.replace(day=1)))
    _check(sales.monthly_customer_sales(tables), [(*k, len({r[1].inv_number for r in g}), len(g), _amount(g)) for k, g in groups.items()])


def test_product_sales_summary(tables, sold):
    groups = _grouped(sold, lambda line, *_: line.prod_code)
    expected = [
        (k, len(g), sum(r[0].num_units for r in g), _amount(g), len({r[1].inv_number for r in g}), len({r[1].cus_id for r in g}))
        for k, g in groups.items()
    ]
    _check(sales.product_sales_summary(tables), expected)


def test_vendor_sales_summary(tables, sold, rows):
    names = {r.vend_id: r.vend_name for r in rows["vendor"]}
    groups = _grouped([r for r in sold if r[2].vend_id is not None], lambda line, inv, product, _: product.vend_id)
    expected = [(k, names[k], len({r[0].prod_code for r in g}), sum(r[0].num_units for r in g), _amount(g)) for k, g in groups.items()]
    _check(sales.vendor_sales_summary(tables), expected)


def test_customer_purchase_span(tables, rows):
    days = defaultdict(list)
    for r in rows["invoice"]:
        days[r.cus_id].append(r.inv_date)
    _check(sales.customer_purchase_span(tables), [(k, min(d), max(d), len(d), len(set(d))) for k, d in days.items()])


def test_stock_value_by_vendor(tables, rows):
    groups = defaultdict(list)
    for r in rows["product"]:
        groups[r.vend_id].append(r)
    assert None in groups
    expected = [(k, len(g), sum(r.onhand_units for r in g), sum(r.onhand_units * r.price for r in g)) for k, g in groups.items()]
    _check(sales.stock_value_by_vendor(tables), expected)


def test_sales_by_buyer_area(tables, sold):
    groups = _grouped(sold, lambda line, inv, product, buyer: buyer.area_code)
    _check(sales.sales_by_buyer_area(tables), [(k, len({r[3].cus_id for r in g}), _amount(g)) for k, g in groups.items()])


def test_restock_needs(tables, sold, rows):
    after = max(r.inv_date for r in rows["invoice"]) - dt.timedelta(days=90)
    units = Counter()
    for line, inv, *_ in sold:
        units[line.prod_code] += line.num_units * (inv.inv_date > after)
    _check(sales.restock_needs(tables), [(r.prod_code, r.onhand_units, r.min_units, units[r.prod_code]) for r in rows["product"] if units[r.prod_code] > r.onhand_units])


def test_invoice_correction_history(raw):
    versions = defaultdict(dict)
    for r in raw.invoice.collect():
        versions[r.inv_number][r.batch_ts] = (r.cus_id, r.inv_date)
    expected = []
    for k, v in versions.items():
        if len(v) > 1:
            (buyer, day), (new_buyer, new_day) = v[min(v)], v[max(v)]
            expected.append((k, len(v), min(v), max(v), buyer != new_buyer, day != new_day))
    _check(feeds.invoice_correction_history(raw.invoice), expected)


def _utc_day(moment):
    return moment.astimezone(dt.timezone.utc).date()


def test_duplicate_deliveries(raw):
    expected = []
    for name in ("invoice", "inv_line"):
        days = defaultdict(list)
        for r in raw.get(name).collect():
            days[_utc_day(r.batch_ts)].append(tuple(r))
        expected += [(name, day, len(d), len(set(d)), len(d) - len(set(d))) for day, d in days.items() if len(d) > len(set(d))]
    _check(feeds.duplicate_deliveries(raw.invoice, raw.inv_line), expected)


def test_late_arrivals(raw, tables, rows):
    first = {}
    for r in raw.invoice.collect():
        first[r.inv_number] = min(r.batch_ts, first.get(r.inv_number, r.batch_ts))
    late = Counter((_utc_day(first[r.inv_number]) - r.inv_date).days for r in rows["invoice"])
    _check(feeds.late_arrivals(raw.invoice, tables.invoice), list(late.items()))


def test_profiles_against_sorted_values(raw):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.profile_exports(raw).collect()}
    assert len(got) == sum(len(df.columns) for _, df in raw.items())
    for name, df in raw.items():
        table = df.collect()
        for column in df.columns:
            values = [r[column] for r in table]
            counts = Counter(v for v in values if v is not None)
            # Code-point order is the order of UTF-8 bytes.
            top = min(counts, key=lambda v: (-counts[v], v))
            text = lambda v: v.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else str(v)
            blank = sum(isinstance(v, str) and not v.strip(" ") for v in values)
            expected = (len(values), values.count(None), blank, len(counts), text(min(counts)), text(max(counts)), text(top), counts[top])
            assert got[name, column] == expected, (name, column)


def test_forecast_tells_regular_buyers_from_rare_ones(spark):
    rng = random.Random(5)
    start, days = dt.date(2000, 1, 1), []
    for buyer in range(300):
        if buyer % 2:
            days += [(buyer, start + dt.timedelta(days=30 * k + rng.randint(0, 25))) for k in range(48)]
        else:
            days += [(buyer, start + dt.timedelta(days=rng.randint(0, 1_460))) for _ in range(rng.randint(1, 2))]
    last = max(day for _, day in days) - dt.timedelta(days=90)
    known = spark.createDataFrame([d for d in days if d[1] <= last], "cus_id long, inv_date date")
    chances = {r.cus_id: r.chance for r in retention.repeat_purchase_forecast(known).collect()}
    again = {buyer for buyer, day in days if day > last}
    share = len(again & chances.keys()) / len(chances)
    error = lambda chance: sum((chance(b) - (b in again)) ** 2 for b in chances) / len(chances)
    assert chances.keys() == {b for b, day in days if day <= last}
    assert error(chances.get) <= 0.5 * error(lambda _: share)
    assert retention.repeat_purchase_forecast(known.limit(0)).count() == 0
    assert [r.chance for r in retention.repeat_purchase_forecast(known.limit(1)).collect()] == [0.5]
