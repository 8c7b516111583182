import datetime as dt
from decimal import Decimal

from tallybook.operators.load import load_exports
from tests.builders import money, raw_tables, ts


def _exports(spark):
    # Names, phone numbers and products below are made up for the tests.
    buyers = [
        (1, "Ames", "Ann", "A", "615", "844-2573", money("1.00")),
        (2, None, "Bo", "B", "615", "844-2573", money("1.00")),          # missing surname
        (3, "Cole", "Cy", "C", "6155", "844-2573", money("1.00")),       # area code too long
        (4, "Dunn", "Di", "AB", "615", "844-2573", money("1.00")),       # initial too long
        (5, "Eve", "Ed", "NULL", "615", "844-2573", money("-3.00")),     # marker initial becomes null
    ]
    vendors = [
        (10, "Bryson, Inc.", "Smith", "615", "223-3234", "TN", "Y"),
        (11, "Gomez", "Ortega", "615", "223-3234", " TN", "N"),           # state with a space: 3 chars
        (12, "Hart", "  ", "615", "223-3234", "KY", "N"),                 # blank contact
        (13, "Ivy", "Ng", "615", "223-3234", "tn", "y"),                  # lower case is kept
    ]
    products = [
        ("P1", "Hammer", "Thursday, November 1, 2001", 5, 2, "$1.00", money("0.00"), 10),
        ("P2", "Saw", "Thursday, November 1, 2001", 5, 2, "$1.00", money("0.00"), 77),      # unknown vendor
        ("P3", "Rasp", "Thursday, November 1, 2001", 5, 2, "$1.999", money("0.00"), None),  # bad price
        ("P4", "File", "Friday, February 30, 2004", 5, 2, "$1.00", money("0.00"), None),    # bad date
        ("TOOLONG99", "Vise", "Thursday, November 1, 2001", 5, 2, "$1.00", money("0.00"), None),
        ("P5", None, "Thursday, November 1, 2001", 5, 2, "$1.00", money("0.00"), None),     # missing
        ("P6", "Clamp", "Thursday, November 1, 2001", 5, 2, "$1.00", money("0.00"), 11),    # vendor rejected
    ]
    invoices = [
        (200, 1, "1/1/2004", ts("2004-01-01")),
        (200, 1, "1/1/2004", ts("2004-01-01")),   # copy
        (200, 1, "1/2/2004", ts("2004-01-09")),   # correction, latest
        (201, 1, "1/1/2004", ts("2004-01-01")),
        (201, 1, "2/30/2004", ts("2004-01-09")),  # latest version is bad: invoice rejected
        (202, 99, "1/1/2004", ts("2004-01-01")),  # unknown buyer
        (203, None, None, ts("2004-01-01")),      # missing
        (204, 1, " 03/04/2004 ", ts("2004-03-04")),
        (205, 2, "3/4/2004", ts("2004-03-04")),   # buyer was rejected
    ]
    lines = [
        (200, 1, "P1", 1, money("1.00"), ts("2004-01-01")),
        (200, 1, "P1", 2, money("1.00"), ts("2004-01-09")),   # newer version wins
        (200, 2, "p1", 1, money("1.00"), ts("2004-01-01")),   # code in other case is unknown
        (201, 1, "P1", 1, money("1.00"), ts("2004-01-01")),   # invoice rejected
        (204, 1, None, 1, money("1.00"), ts("2004-03-04")),   # missing code
        (204, 2, "P1", 0, money("1.00"), ts("2004-03-04")),   # zero units are valid
        (204, 3, "P1", -2, money("1.00"), ts("2004-03-04")),
        (204, 3, "P1", -2, money("1.00"), ts("2004-03-04")),  # copy
    ]
    return raw_tables(spark, buyer=buyers, vendor=vendors, product=products, invoice=invoices, inv_line=lines)


def _reasons(loaded, table):
    return sorted((r.key_text, r.reason) for r in loaded.rejected[table].collect())


def test_master_loads(spark):
    loaded = load_exports(_exports(spark))
    buyers = {r.cus_id: r for r in loaded.tables.buyer.collect()}
    assert sorted(buyers) == [1, 5]
    assert buyers[5].mid_initial is None
    assert _reasons(loaded, "buyer") == [("2", "missing"), ("3", "too_long"), ("4", "too_long")]
    assert sorted((r.vend_id, r.state, r.prev_order) for r in loaded.tables.vendor.collect()) == [(10, "TN", "Y"), (13, "tn", "y")]
    assert _reasons(loaded, "vendor") == [("11", "too_long"), ("12", "missing")]
    products = {r.prod_code: r for r in loaded.tables.product.collect()}
    assert sorted(products) == ["P1"]
    assert products["P1"].stocking_date == dt.date(2001, 11, 1) and products["P1"].price == Decimal("1.00")
    assert _reasons(loaded, "product") == [
        ("P2", "unknown_parent"), ("P3", "bad_number"), ("P4", "bad_date"), ("P5", "missing"),
        ("P6", "unknown_parent"), ("TOOLONG99", "too_long"),
    ]


def test_invoice_versions(spark):
    loaded = load_exports(_exports(spark))
    invoices = {r.inv_number: r for r in loaded.tables.invoice.collect()}
    assert sorted(invoices) == [200, 204]
    assert invoices[200].inv_date == dt.date(2004, 1, 2)
    assert invoices[204].inv_date == dt.date(2004, 3, 4)
    assert _reasons(loaded, "invoice") == [("201", "bad_date"), ("202", "unknown_parent"), ("203", "missing"), ("205", "unknown_parent")]


def test_line_versions_and_parents(spark):
    loaded = load_exports(_exports(spark))
    lines = sorted((r.inv_number, r.line_number, r.num_units) for r in loaded.tables.inv_line.collect())
    assert lines == [(200, 1, 2), (204, 2, 0), (204, 3, -2)]
    assert _reasons(loaded, "inv_line") == [("200|2", "unknown_parent"), ("201|1", "unknown_parent"), ("204|1", "missing")]


def test_copies_change_nothing(spark):
    raw = _exports(spark)
    doubled = raw.with_table("invoice", raw.invoice.unionByName(raw.invoice)).with_table(
        "inv_line", raw.inv_line.unionByName(raw.inv_line)
    )
    a, b = load_exports(raw).tables, load_exports(doubled).tables
    for name in ("invoice", "inv_line"):
        assert sorted(a.get(name).collect()) == sorted(b.get(name).collect())
