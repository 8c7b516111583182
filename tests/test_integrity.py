"""Integrity checks: nothing on clean data, exactly the injected faults otherwise."""

from tallybook.operators import integrity, matching
from tests.builders import money, raw_table, sales_fixture, ts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_exports_have_no_violations(spark):
    raw = sales_fixture(spark)
    assert _rows(integrity.check_not_null(raw)) == []
    assert _rows(integrity.check_primary_keys(raw)) == []
    assert _rows(integrity.check_foreign_keys(raw)) == []
    assert _rows(integrity.check_column_types(raw)) == []


def test_injected_faults_are_found_exactly(spark):
    raw = sales_fixture(spark)
    # Made-up faulty rows added for the test.
    raw = raw.with_table(
        "buyer",
        raw.buyer.unionByName(
            raw_table(spark, "buyer", [(7, "X" * 101, None, "  ", "615", "844-25733", money("1.00"))])
        ),
    ).with_table(
        "invoice",
        raw.invoice.unionByName(
            raw_table(spark, "invoice", [(100, 1, "1/5/2004", ts("2004-01-09")), (200, 42, "2/30/2004", ts("2004-01-09"))])
        ),
    ).with_table(
        "inv_line",
        raw.inv_line.unionByName(raw_table(spark, "inv_line", [(100, 1, "hk-9", 1, money("1.00"), ts("2004-01-09"))])),
    )
    assert _rows(integrity.check_not_null(raw)) == [("buyer", "first_name", 1)]
    assert _rows(integrity.check_primary_keys(raw)) == [("inv_line", "100|1", 2, 2), ("invoice", "100", 2, 2)]
    assert _rows(integrity.check_foreign_keys(raw)) == [("inv_line.prod_code", "hk-9", 1), ("invoice.cus_id", "42", 1)]
    assert _rows(integrity.check_column_types(raw)) == [
        ("buyer", "last_name", "too_long", 1),
        ("buyer", "phone_num", "too_long", 1),
        ("invoice", "inv_date", "bad_date", 1),
    ]


def test_name_and_description_groups(spark):
    # Made-up customers and product texts for the test.
    buyers = raw_table(
        spark,
        "buyer",
        [
            (1, "Müller", "Jo", None, "615", "844-2573", money("0.00")),
            (2, " MULLER ", "jo", None, "615", "844-2573", money("0.00")),
            (3, "Muller-Lee", "Jo", None, "615", "844-2573", money("0.00")),
            (4, "Müller", "Jo ", None, "615", "844-2573", money("0.00")),
        ],
    )
    groups = _rows(matching.customer_name_collisions(buyers))
    assert groups == [(1, 1, 3), (2, 1, 3), (4, 1, 3)]
    products = raw_table(
        spark,
        "product",
        [
            (c, d, "Monday, January 1, 2001", 1, 1, "$1.00", money("0.00"), None)
            for c, d in [("A", "Hex key"), ("B", "HEX KEY"), ("C", "Hex kéy"), ("D", "Hex key "), ("E", "Saw"), ("F", None)]
        ],
    )
    assert _rows(matching.description_variants(products)) == [("HEX KEY", 3, 3)]
