import random

import pytest
from pyspark.sql import functions as F

from tallybook.operators.load import load_exports
from tallybook.operators.ranking import strictly_better_counts, top_by_value
from tallybook.plans import reports, sales
from tests.builders import sales_fixture


@pytest.fixture(scope="module")
def tables(spark):
    return load_exports(sales_fixture(spark)).tables


def test_top_by_value_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 5, 4, 3, 3, 3, 1])], "id int, v int")
    ranks = lambda k: sorted((r.v, r.rank) for r in top_by_value(df, "v", k).collect())
    assert ranks(1) == [(5, 1), (5, 1)]
    assert ranks(2) == [(5, 1), (5, 1)]
    assert ranks(3) == [(4, 3), (5, 1), (5, 1)]
    assert ranks(4) == [(3, 4), (3, 4), (3, 4), (4, 3), (5, 1), (5, 1)]


def test_strictly_better_counts_match_brute_force(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 40) for _ in range(500)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    present = [v for v in values if v is not None]
    for larger_is_better in (True, False):
        got = dict(strictly_better_counts(df, "v", larger_is_better, partitions=7).collect())
        for v, better in got.items():
            expected = sum(1 for x in present if (x > v if larger_is_better else x < v))
            assert better == expected


def test_invoice_size_histogram_counts_empty_invoices(tables):
    assert dict(sales.invoice_size_histogram(tables).collect()) == {0: 1, 1: 1, 2: 3, 3: 1}


def test_activity_by_year_matches_active_customers_per_year(tables):
    rows = sales.customer_activity_by_year(tables).collect()
    assert {r.year for r in rows} == {2004}
    assert len(rows) == tables.buyer.count()
    active = sorted(r.cus_id for r in rows if r.active)
    per_year = reports.active_customers(tables.with_table("invoice", tables.invoice.filter(F.year("inv_date") == 2004)))
    assert active == [r.cus_id for r in per_year.collect()]


def test_balance_aging_bands(tables):
    without_two = tables.with_table("invoice", tables.invoice.filter("cus_id <> 2"))
    got = {r.cus_id: (r.days_since_invoice, r.age_band) for r in sales.customer_balance_aging(without_two).collect()}
    assert got == {2: (None, "never"), 3: (29, "0-30"), 5: (2, "0-30"), 6: (1, "0-30")}


def test_off_list_and_unsold(tables):
    got = {r.prod_code: (r.lines_below, r.lines_at, r.lines_above, str(r.price_gap)) for r in sales.off_list_sales(tables).collect()}
    assert got["HK-9"] == (1, 1, 0, "0.95")
    assert got["SAW"] == (3, 1, 0, "127.97")
    assert sales.unsold_products(tables).count() == 0
    without_saws = tables.with_table("inv_line", tables.inv_line.filter("prod_code <> 'SAW'"))
    assert [r.prod_code for r in sales.unsold_products(without_saws).collect()] == ["SAW"]


def test_reorder_lists(tables):
    short = {r.prod_code: (r.shortfall, r.vend_name) for r in sales.reorder_candidates(tables).collect()}
    assert short == {"HK-9C": (2, "Gomez Bros."), "SAW": (8, "Gomez Bros.")}
    value = {r.vend_id: (r.products_short, r.units_short, str(r.reorder_value)) for r in sales.vendor_reorder_value(tables).collect()}
    assert value == {11: (2, 10, "184.00")}
