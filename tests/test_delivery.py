"""Text files with every kind of text, deliveries without times of arrival, and catalog tables that change together."""

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from tallybook.operators.load import load_exports
from tallybook.plans import delivery, publish, reports, storage
from tallybook.plans.catalog import switch_tables
from tallybook.plans.delivery import load_delivery
from tallybook.schema import TABLE_NAMES
from tallybook.sources import read_delimited_report, write_delimited_export
from tests.builders import money, raw_tables, sales_fixture

# Made-up texts that a comma-separated file could confuse.
TEXTS = ["NULL", '"NULL"', "a,b", 'say ""hi""', '"', "two\nlines", "two\r\nlines", "\r\n", '\r\n"\r\n', "", " ", "null", None, "plain", "a\\", ","]


def _root(spark):
    return os.path.join(storage.output_root(spark), storage.new_run_id())


def test_every_text_comes_back(spark):
    rows = [(k, *text) for k, text in enumerate([(a, b) for a in TEXTS for b in TEXTS])]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    path = os.path.join(_root(spark), "texts")
    write_delimited_export(df.repartition(3), path)
    back = read_delimited_report(spark, path, df.columns)
    assert {(int(r.k), r.a, r.b) for r in back.collect()} == set(rows) and back.count() == len(rows)


def test_records_are_put_together_across_blocks_of_a_file(spark):
    df = spark.createDataFrame([(str(k), TEXTS[k % len(TEXTS)]) for k in range(400)], "k string, text string")
    path = os.path.join(_root(spark), "texts")
    write_delimited_export(df.coalesce(1), path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
        assert {tuple(r) for r in read_delimited_report(spark, path, df.columns).collect()} == set(map(tuple, df.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_an_empty_report_keeps_its_header(spark):
    path = os.path.join(_root(spark), "empty")
    write_delimited_export(spark.createDataFrame([], "a int, b string"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["a,b"]
    assert read_delimited_report(spark, path, ["a", "b"]).count() == 0


def test_text_exports_publish_every_text_alike(spark):
    raw = sales_fixture(spark)
    # Made-up customers and products whose texts hold quotes, commas, line breaks and the word NULL.
    buyers = [(100 + k, text, text, "N", "615", "844-2573", money("1.00")) for k, text in enumerate(TEXTS)]
    products = [(f"P{k}", text, "Monday, January 1, 2001", 1, 1, "$1.00", money("0.00"), None) for k, text in enumerate(TEXTS)]
    more = raw_tables(spark, buyer=buyers, product=products)
    raw = raw.with_table("buyer", raw.buyer.union(more.buyer)).with_table("product", raw.product.union(more.product))
    root = _root(spark)
    for name, df in raw.items():
        write_delimited_export(df, os.path.join(root, "text", f"{name}.csv"))
    counts = publish.csv_ingest(spark, os.path.join(root, "text"), root, "from_text")
    assert sorted(counts.collect()) == sorted(publish.publish_tables(spark, raw, root, "from_tables").collect())
    for name in TABLE_NAMES:
        a, b = (publish.read_published(spark, root, namespace).get(name) for namespace in ("from_text", "from_tables"))
        assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def _delivery(spark, folder, **tables):
    files = {}
    for name, df in raw_tables(spark, **tables).items():
        files[name] = os.path.join(folder, f"{name}-file")
        write_delimited_export(df.drop("batch_ts"), files[name])
    return files


def test_delivery_rejects_rows_that_contradict_each_other(spark):
    # Made-up rows: copies, two versions of one key, and children of rejected parents.
    buyer = lambda k, name: (k, name, "Ann", None, "615", "844-2573", money("0.00"))
    buyers = [buyer(1, "Ames"), buyer(1, "Ames"), buyer(1, "Ames"), buyer(2, "Bell"), buyer(2, "Ball"), buyer(2, "Ball"), buyer(None, "Cole"), buyer(None, "Dunn")]
    products = [("A", "Saw", "Monday, January 1, 2001", 1, 1, "$1.00", money("0.00"), None)]
    invoices = [(1, 1, "1/1/2004", None), (2, 2, "1/1/2004", None), (3, 1, "1/1/2004", None), (3, 1, "1/2/2004", None)]
    lines = [(n, 1, "A", 1, money("1.00"), None) for n in (1, 1, 2, 3)]
    root = _root(spark)
    files = _delivery(spark, root, buyer=buyers, product=products, invoice=invoices, inv_line=lines)
    expected = {"buyer": (1, 4, 3), "vendor": (0, 0, 0), "product": (1, 0, 0), "invoice": (1, 3, 0), "inv_line": (1, 2, 1)}
    for _ in range(2):
        got = {r.table_name: tuple(r)[1:] for r in load_delivery(spark, files, root, "delivery_test").collect()}
        assert got == expected
    reasons = spark.table("delivery_test.quarantine").groupBy("table_name", "reason").count().collect()
    assert {tuple(r) for r in reasons} == {("buyer", "conflict", 2), ("buyer", "missing", 2), ("invoice", "conflict", 2), ("invoice", "unknown_parent", 1), ("inv_line", "unknown_parent", 2)}
    assert spark.table("delivery_test.invoice").columns == ["inv_number", "cus_id", "inv_date"]


def test_readers_never_see_two_deliveries_mixed(spark):
    root, names = _root(spark), ["a", "b"]
    for version in (0, 1):
        for name in names:
            spark.range(3).select("id", F.lit(version).alias(f"in_{name}")).write.parquet(os.path.join(root, str(version), name))
    switch_tables(spark, "switching", os.path.join(root, "0"), names)
    done, failures = threading.Event(), []

    def switch():
        version = 0
        while not done.is_set():
            version = 1 - version
            try:
                switch_tables(spark, "switching", os.path.join(root, str(version)), names)
            except Exception as error:
                failures.append(error)

    writer = threading.Thread(target=switch)
    writer.start()
    try:
        seen = [spark.sql("SELECT in_a, in_b FROM switching.a JOIN switching.b USING (id)").collect() for _ in range(40)]
    finally:
        done.set()
        writer.join()
    assert not failures and all(len(rows) == 3 and {r.in_a for r in rows} == {r.in_b for r in rows} for rows in seen)
    assert {rows[0].in_a for rows in seen} == {0, 1}


def test_reports_of_a_period_take_all_parameters(spark):
    raw, root = sales_fixture(spark), _root(spark)
    run = lambda name, first, last, asked: dict(publish.period_report_run(spark, raw, root, "sales", name, first, last, asked).collect())
    other = reports.with_parameters("Hand saw", "Claw hammer", "hand SAW", 1, 1999)
    got = run("january", dt.date(2004, 1, 5), dt.date(2004, 1, 6), other)
    # Invoices 100, 101 and 102: customers 1, 2 and 3, of whom 1 and 2 bought a saw.
    expected = {"active_customers": 3, "inactive_customers": 3, "purchase_listing": 4, "customers_without_product": 4}
    expected |= {"product_buyer_summary": 0, "product_vendor_lookup": 1, "high_volume_customers": 2, "products_stocked_before": 1}
    assert {name: got[name] for name in expected} == expected


def test_a_period_of_all_invoices_changes_no_report(spark):
    t = load_exports(sales_fixture(spark)).tables
    whole = reports.in_period(t, dt.date(2004, 1, 5), dt.date(2004, 2, 4))
    assert [sorted(df.collect(), key=str) for _, df in whole.items()] == [sorted(df.collect(), key=str) for _, df in t.items()]
    assert reports.in_period(t, dt.date(1990, 1, 1), dt.date(1990, 1, 2)).inv_line.count() == 0
    default = reports.with_parameters(*[reports.DEFAULT_DESCRIPTION] * 3, reports.DEFAULT_MIN_UNITS, reports.DEFAULT_YEAR)
    assert default == reports.NIGHTLY_REPORTS


def test_lines_of_a_period_are_looked_up_once(spark, monkeypatch):
    given, write = [], publish._write_reports
    monkeypatch.setattr(publish, "_write_reports", lambda spark, tables, *rest: (given.append(tables), write(spark, tables, *rest))[1])
    publish.period_report_run(spark, sales_fixture(spark), _root(spark), "sales", "first", dt.date(2004, 1, 5), dt.date(2004, 1, 6), reports.NIGHTLY_REPORTS)
    lines = given[0].inv_line
    assert lines.count() == 4 and "Join" not in lines._jdf.queryExecution().executedPlan().toString()


def test_a_delivery_is_shuffled_once_to_find_its_copies_and_conflicts(spark):
    # Made-up customers: one delivered twice, one in two versions.
    buyers = [(k, name, "Ann", None, "615", "844-2573", money("0.00")) for k, name in ((1, "Ames"), (1, "Ames"), (2, "Bell"), (2, "Ball"))]
    rows, alone, refused = delivery._divided(spark, _delivery(spark, _root(spark), buyer=buyers)["buyer"], "buyer")
    assert [(r.cus_id, r.copies) for r in alone.collect()] == [(1, 2)] and rows.count() == 3
    assert [tuple(r) for r in refused.collect()] == [("2", "conflict")] * 2
    assert all("Exchange" not in df._jdf.queryExecution().executedPlan().toString() for df in (alone, refused))
