"""Questions to past states against loading the data of each moment anew."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybook.operators import history
from tallybook.operators.load import load_exports
from tallybook.sources import read_raw_exports
from tests.builders import UTC, money, raw_tables
from tests.conftest import data_dir


def _at(day, hour=0):
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up feeds around the end of January: corrections of date, buyer, units and product, and late lines.
    products = [(p, f"Part {p}", "Monday, January 1, 2001", 1, 1, "$1.00", money("0.00"), None) for p in "AB"]
    buyers = [(k, "Ames", "Ann", None, "615", "844-2573", money("0.00")) for k in (1, 2)]
    invoices = [
        (1, 1, "1/30/2003", _at("2003-01-30")),
        (2, 1, "1/31/2003", _at("2003-01-31")), (2, 1, "2/1/2003", _at("2003-02-01")),    # moved to February exactly at the close
        (3, 9, "1/5/2003", _at("2003-01-05")), (3, 2, "1/5/2003", _at("2003-02-07")),      # unknown buyer, mended later
        (4, 1, "1/6/2003", _at("2003-01-06")), (4, 1, "bad", _at("2003-03-01")),           # lost by a bad correction
        (5, 1, "2/2/2003", _at("2003-01-20")), (5, 1, "1/2/2003", _at("2003-01-21")),
    ]
    lines = [(n, 1, "A", n, money("1.50"), _at("2003-01-20", n)) for n in range(1, 6)]
    lines += [
        (1, 1, "A", 10, money("1.50"), _at("2003-02-10")),
        (1, 2, "B", 1, money("7.00"), _at("2003-02-10")),
        (5, 1, "X", 5, money("1.50"), _at("2003-02-03")),
        (5, 1, "B", 6, money("1.50"), _at("2003-02-04")), (5, 1, "B", 6, money("1.50"), _at("2003-02-04")),
    ]
    return raw_tables(spark, buyer=buyers, product=products, invoice=invoices, inv_line=lines)


def _state(raw, moment=None):
    """Every line with date and amount, from loading only what had arrived before the moment."""
    if moment:
        for name in ("invoice", "inv_line"):
            raw = raw.with_table(name, raw.get(name).filter(F.col("batch_ts") < F.lit(moment)))
    t = load_exports(raw).tables
    return t.inv_line.drop("batch_ts").join(t.invoice.drop("batch_ts"), "inv_number").collect()


def test_months_equal_a_load_at_each_close(raw):
    expected = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for month, close in ((1, "2003-02-01"), (2, "2003-03-01")):
        for at, rows in ((0, _state(raw, _at(close))), (2, _state(raw))):
            for row in rows:
                if row.inv_date.month == month:
                    expected[dt.date(2003, month, 1)][at] += 1
                    expected[dt.date(2003, month, 1)][at + 1] += row.num_units * row.unit_price
    got = {r.month: list(r)[1:5] for r in history.sales_restatement(raw).collect()}
    assert got == dict(expected) and len(got) == 2
    assert all(r.change == r.final_amount - r.closing_amount for r in history.sales_restatement(raw).collect())


def test_restatement_of_the_odd_tables_ends_with_todays_sales(spark):
    given = read_raw_exports(spark, data_dir("odd"))
    rows = history.sales_restatement(given).collect()
    today = _state(given)
    assert sum(r.final_amount for r in rows) == sum(r.num_units * r.unit_price for r in today)
    assert sum(r.final_lines for r in rows) == len(today)
    month = max(r.month for r in rows)
    close = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    known = [r for r in _state(given, _at(close.isoformat())) if r.inv_date.replace(day=1) == month]
    last = next(r for r in rows if r.month == month)
    assert (last.closing_lines, last.closing_amount) == (len(known), sum(r.num_units * r.unit_price for r in known))


def test_changes_turn_the_earlier_state_into_the_later(raw):
    moments = [_at(day) for day in ("2003-01-20", "2003-02-01", "2003-02-08", "2003-04-01")]
    values = lambda r: (r.cus_id, r.inv_date, r.prod_code, r.num_units, r.unit_price)
    for earlier, later in zip(moments, moments[1:]):
        state, goal = ({(r.inv_number, r.line_number): values(r) for r in _state(raw, m)} for m in (earlier, later))
        for row in history.changes_between(raw, earlier, later).collect():
            key = (row.inv_number, row.line_number)
            assert (row.change == "added") == (key not in state) and (row.change == "changed") <= (state.get(key) != values(row))
            state[key] = values(row)
            if row.change == "removed":
                assert set(state.pop(key)) == {None}
        assert state == goal
    assert history.changes_between(raw, moments[1], moments[1]).count() == 0
