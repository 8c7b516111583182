"""Jobs that write: publishing, reruns, resumes, cascades, text round trips and snapshots."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybook.operators import cascade, cleaning, integrity
from tallybook.operators.load import load_exports, load_vendors
from tallybook.plans import publish, reports, storage
from tallybook.schema import TABLE_NAMES
from tallybook.sources import read_delimited_exports, read_delimited_report, read_raw_exports, write_delimited_export
from tests.builders import money, raw_tables, sales_fixture, ts
from tests.conftest import data_dir


def _root(spark):
    return os.path.join(storage.output_root(spark), storage.new_run_id())


def test_publish_counts_add_up_and_rerun_is_stable(spark):
    raw = read_raw_exports(spark, data_dir("odd"))
    root = _root(spark)
    first = {r.table_name: r for r in publish.publish_tables(spark, raw, root, "sales", "run1").collect()}
    for name in TABLE_NAMES:
        r = first[name]
        assert r.accepted + r.rejected + r.superseded == raw.get(name).count()
    assert first["buyer"].superseded == first["vendor"].superseded == first["product"].superseded == 0
    again = {r.table_name: r for r in publish.publish_tables(spark, raw, root, "sales", "run1").collect()}
    assert again == first
    expected = load_exports(raw).tables
    published = publish.read_published(spark, root, "sales")
    for name in TABLE_NAMES:
        assert sorted(published.get(name).collect()) == sorted(expected.get(name).collect())


def test_unfinished_run_is_invisible(spark):
    raw = sales_fixture(spark)
    root = _root(spark)
    publish.publish_tables(spark, raw, root, "sales", "run1")
    # A run whose tables were written but never committed is not what readers see.
    raw.buyer.write.parquet(os.path.join(storage.run_dir(root, "sales", "run2"), "buyer"))
    assert storage.latest_run(spark, root, "sales") == "run1"


def test_registered_tables_are_queryable(spark):
    root = _root(spark)
    publish.publish_tables(spark, sales_fixture(spark), root, "shop", "run1")
    publish.register_tables(spark, root, "shop")
    assert spark.sql("SELECT COUNT(*) FROM shop.inv_line").first()[0] == 10


def test_nightly_run_writes_every_report_and_skips_them_on_rerun(spark):
    raw = sales_fixture(spark)
    root = _root(spark)
    first = dict(publish.nightly_report_run(spark, raw, root, "sales", "night1").collect())
    tables = publish.read_published(spark, root, "sales", "night1")
    assert first == {name: job(tables, **params).count() for name, job, params in reports.NIGHTLY_REPORTS}
    second = dict(publish.nightly_report_run(spark, raw, root, "sales", "night1").collect())
    assert second == first
    folder = os.path.join(root, "sales", "reports", "night1")
    assert sorted(f for f in os.listdir(folder) if f[0] not in "._") == sorted(first)
    parts = [f for name in first for f in os.listdir(os.path.join(folder, name)) if f.startswith("part-")]
    assert parts and all(f.endswith(".gz") for f in parts)
    # Every file reads back equal to its report, quotes and outer spaces included.
    for name, job, params in reports.NIGHTLY_REPORTS:
        report = job(tables, **params)
        texts = report.select(*[F.col(c).cast("string").alias(c) for c in report.columns])
        back = read_delimited_report(spark, os.path.join(folder, name), report.columns)
        assert Counter(back.collect()) == Counter(texts.collect()), name


def test_nightly_run_goes_on_after_a_stop(spark, monkeypatch):
    raw, root = sales_fixture(spark), _root(spark)
    write, written = publish.write_delimited_export, []

    def failing(df, path):
        if len(written) == 3:
            raise OSError("the disk is full")
        write(df, path)
        written.append(path)

    monkeypatch.setattr(publish, "write_delimited_export", failing)
    with pytest.raises(OSError):
        publish.nightly_report_run(spark, raw, root, "sales", "night1")
    folder = os.path.join(root, "sales", "reports", "night1")
    assert len([f for f in os.listdir(folder) if f[0] not in "._"]) == 3
    monkeypatch.setattr(publish, "write_delimited_export", lambda df, path: (write(df, path), written.append(path)))
    publish.nightly_report_run(spark, raw, root, "sales", "night1")
    assert len(written) == len(reports.NIGHTLY_REPORTS)


def test_newest_run_is_the_last_committed(spark):
    root = _root(spark)
    for run in ("run9", "run10"):
        storage.commit(spark, root, "sales", run, f"/{run}", [])
    assert storage.latest_run(spark, root, "sales") == "run10"


def test_single_loads_write_table_and_quarantine(spark):
    # Made-up vendors: one lacks its state, one has a name that is too long.
    vendors = [(1, "Orr", "Ed", "615", "223-3234", "TN", "Y"), (2, "Fay", "Al", "615", "223-3234", None, "N"), (3, "x" * 101, "Bo", "615", "223-3234", "KY", "Y")]
    root = _root(spark)
    table = publish.publish_load(spark, load_vendors(raw_tables(spark, vendor=vendors).vendor), root, "load_vendor", "r")
    assert [r.vend_id for r in table.collect()] == [1]
    rejected = publish.read_quarantine(spark, root, "load_vendor", "r")
    assert sorted((r.key_text, r.reason) for r in rejected.collect()) == [("2", "missing"), ("3", "too_long")]


def test_cascade_leaves_no_broken_reference(spark):
    t = load_exports(read_raw_exports(spark, data_dir("odd"))).tables
    after = cascade.cascade_delete(t, F.col("balance") < 0, F.col("prev_order") == "N")
    assert integrity.check_foreign_keys(after).count() == 0
    kept_products = after.product
    assert kept_products.filter(F.col("vend_id").isNull()).count() == t.product.filter(F.col("vend_id").isNull()).count()
    counts = {r.table_name: (r.kept, r.deleted) for r in cascade.cascade_counts(t, after).collect()}
    assert counts["buyer"][1] == t.buyer.filter(F.col("balance") < 0).count()
    # Nothing travels upward: the surviving invoices are exactly those of surviving buyers.
    assert counts["invoice"][0] == t.invoice.join(after.buyer, "cus_id", "left_semi").count()


def test_null_condition_deletes_nothing(spark):
    t = load_exports(sales_fixture(spark)).tables
    after = cascade.cascade_delete(t, F.lit(None).cast("boolean"), None)
    assert [r.deleted for r in cascade.cascade_counts(t, after).collect()] == [0, 0, 0, 0, 0]


def test_text_exports_round_trip(spark):
    # Made-up rows (not real customers) with the awkward parts of the text form: commas, doubled quotes,
    # space-only and empty cells, a seven-character code.
    buyers = [
        (1, "O'Neil, Jr.", 'Ann "Red"', "  ", "615", "844-2573", money("0.00")),
        (2, "Ames", "", None, "61", "8442573", money("-3.10")),
    ]
    products = [("1234567", 'Saw, 10-in., "pro"', "Monday, January 1, 2001", 1, 1, " $4.99", money("0.05"), None)]
    lines = [(7, 1, "1234567", -2, money("1.25"), ts("2004-01-01", 23))]
    raw = raw_tables(spark, buyer=buyers, product=products, inv_line=lines)
    folder = os.path.join(_root(spark), "text")
    for name, df in raw.items():
        write_delimited_export(df, os.path.join(folder, f"{name}.csv"))
    back = read_delimited_exports(spark, folder)
    for name in TABLE_NAMES:
        assert sorted(back.get(name).collect()) == sorted(raw.get(name).collect()), name


def test_blank_cleaning_is_idempotent(spark):
    raw = read_raw_exports(spark, data_dir("odd"))
    cleaned, changes = cleaning.blank_cells_to_null({"buyer": raw.buyer, "product": raw.product})
    assert changes.count() > 0
    _, again = cleaning.blank_cells_to_null(cleaned)
    assert again.count() == 0


def test_purchase_snapshot_does_not_follow_later_changes(spark):
    t = load_exports(sales_fixture(spark)).tables
    root = _root(spark)
    snap = publish.store_purchase_snapshot(spark, t, root, "sales")
    assert snap.count() == 10
    changed = t.with_table("inv_line", t.inv_line.limit(0))
    assert spark.table("purchases").count() == 10
    assert publish.stage_purchases(changed).count() == 0


def test_text_ingest_fails_on_a_malformed_line(spark, tmp_path):
    from tallybook.sources.delimited import read_delimited_table

    # A made-up export whose second data line has too few fields.
    good = (
        b"CUS_CODE,CUS_LNAME,CUS_FNAME,CUS_INITIAL,CUS_AREACODE,CUS_PHONE,CUS_BALANCE\r\n"
        b'1,"O\'Neil, Jr.",Ann,NULL,615,844-2573,0.00\r\n'
    )
    (tmp_path / "good").mkdir()
    (tmp_path / "good" / "buyer.csv").write_bytes(good)
    rows = read_delimited_table(spark, str(tmp_path / "good" / "buyer.csv"), "buyer").collect()
    assert [tuple(r)[:4] for r in rows] == [(1, "O'Neil, Jr.", "Ann", None)]
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "buyer.csv").write_bytes(good + b"2,Ames,Bo\r\n")
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
        read_delimited_table(spark, str(tmp_path / "bad" / "buyer.csv"), "buyer").collect()
