import datetime as dt
from decimal import Decimal

import pytest

from tallybook.operators.load import load_exports
from tallybook.plans import reports as R
from tests.builders import sales_fixture


@pytest.fixture(scope="module")
def tables(spark):
    return load_exports(sales_fixture(spark)).tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_invoice_totals_in_order(tables):
    assert rows(R.invoice_totals(tables)) == [
        (100, "$108.90"), (101, "$7.00"), (103, "$34.97"), (104, "$-34.97"), (105, "$74.97"),
    ]


def test_customer_invoice_totals_in_order(tables):
    assert rows(R.customer_invoice_totals(tables)) == [
        (1, 100, "$108.90"), (1, 105, "$74.97"), (2, 101, "$7.00"), (5, 103, "$34.97"), (6, 104, "$-34.97"),
    ]


def test_purchase_listing_orders_by_folded_description(tables):
    got = rows(R.purchase_listing(tables))
    assert len(got) == 10
    assert got[0] == (1, 100, "January 5, 2004", "Hand saw", 4, "$20.00")
    assert [r[3] for r in got[1:3]] == ["Hex key set, 9-pc., metric"] * 2
    assert [(r[0], r[1]) for r in got] == sorted((r[0], r[1]) for r in got)


def test_purchase_subtotals_add_up_to_invoice_totals(tables):
    subtotal = sum(Decimal(r[5][1:]) for r in rows(R.purchase_subtotals(tables)))
    totals = sum(Decimal(r[1][1:]) for r in rows(R.invoice_totals(tables)))
    assert subtotal == totals == Decimal("190.87")


def test_customer_purchase_summary(tables):
    assert rows(R.customer_purchase_summary(tables)) == [
        (1, "$0.00", "$183.87"), (2, "$345.86", "$7.00"), (5, "$216.55", "$34.97"), (6, "$100.01", "$-34.97"),
    ]


def test_active_and_inactive_split_the_buyers(tables):
    active = [r[0] for r in rows(R.active_customers(tables))]
    inactive = [r[0] for r in rows(R.inactive_customers(tables))]
    assert active == [1, 2, 3, 5, 6]
    assert inactive == [4]


def test_balance_summaries(tables):
    assert rows(R.balance_summary(tables)) == [(Decimal("649.92"), Decimal("-12.50"), Decimal("345.86"), Decimal("108.32"))]
    assert rows(R.inactive_balance_summary(tables)) == [(Decimal("0.00"),) * 4]


def test_inactive_balance_summary_is_one_null_row_when_all_have_invoices(tables):
    only_active = tables.with_table("buyer", tables.buyer.filter("cus_id <> 4"))
    assert rows(R.inactive_balance_summary(only_active)) == [(None, None, None, None)]


def test_purchase_stats_round_half_cents_away_from_zero(tables):
    got = {r[0]: r[1:] for r in rows(R.customer_purchase_stats(tables))}
    assert got == {
        1: (Decimal("183.87"), 5, Decimal("36.77")),
        2: (Decimal("7.00"), 1, Decimal("7.00")),
        5: (Decimal("34.97"), 2, Decimal("17.49")),
        6: (Decimal("-34.97"), 2, Decimal("-17.49")),
    }


def test_invoice_counts_ignore_empty_invoices(tables):
    got = sorted(rows(R.customer_invoice_counts(tables)))
    assert got == [(1, 2, Decimal("183.87")), (2, 1, Decimal("7.00")), (5, 1, Decimal("34.97")), (6, 1, Decimal("-34.97"))]


def test_product_reports_split_the_buyers(tables):
    without = sorted(r[0] for r in rows(R.customers_without_product(tables)))
    buyers = rows(R.product_buyer_summary(tables))
    assert without == [2, 3, 4, 5, 6]
    assert buyers == [(1, "Ann", "Ames", 3, 6, 5)]
    assert rows(R.customers_without_product(tables, "no such thing")) and len(rows(R.customers_without_product(tables, "no such thing"))) == 6


def test_high_volume_threshold_is_inclusive(tables):
    assert sorted(rows(R.high_volume_customers(tables))) == [(1, "Ann Ames", 15), (2, "Ann Ames", 7)]


def test_product_lookups(tables):
    assert sorted(r[0] for r in rows(R.products_without_vendor(tables))) == ["HK-9B", "NOVEND"]
    assert rows(R.product_vendor_lookup(tables)) == [("HK-9", "Hex key set, 9-pc., metric", 10, "Bryson, Inc.", "Y")]


def test_products_stocked_before_bounds_and_order(tables):
    got = rows(R.products_stocked_before(tables))
    assert [r[0] for r in got] == ["SAW", "HK-9C", "NOVEND", "HK-9"]
    assert got[-1][2] == dt.date(2001, 12, 31)


def test_a_run_of_reports_sorts_purchases_and_sums_up_invoices_once(tables):
    with R.shared_steps(tables) as shared:
        for name, job, params in R.NIGHTLY_REPORTS:
            assert sorted(rows(job(shared, **params)), key=str) == sorted(rows(job(tables, **params)), key=str), name
        for job in (R.purchase_listing, R.purchase_subtotals, R.invoice_totals, R.customer_purchase_stats):
            assert "InMemoryTableScan" in job(shared)._jdf.queryExecution().executedPlan().toString()
        assert [r[:2] for r in rows(R.purchase_listing(shared))] == [r[:2] for r in rows(R.purchase_listing(tables))]
