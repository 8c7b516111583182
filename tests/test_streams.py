"""Streams and line merges end with the batch tables, whatever arrives late or stops halfway."""

import os

import pytest

from tallybook.operators.load import load_exports
from tallybook.plans import publish, reports, sales, storage
from tallybook.streaming import changelog, jobs, merge, upserts
from tests.builders import money, raw_tables, ts


@pytest.fixture(scope="module")
def raw(spark):
    # Names, phone numbers and products below are made up for the tests.
    buyers = [(1, "Ames", "Ann", None, "615", "844-2573", money("0.00")), (2, "Bo", "Bea", None, "615", "844-2573", money("0.00"))]
    products = [(p, "Tool", "Monday, January 1, 2001", 1, 1, "$5.00", money("0.00"), None) for p in ("P1", "P2")]
    invoices = [
        (10, 1, "1/5/2004", ts("2004-01-05")),
        (11, 2, "1/5/2004", ts("2004-01-05")),
        (12, 1, "1/6/2004", ts("2004-01-06")),
        (10, 1, "1/7/2004", ts("2004-01-08")),  # moves to another day
        (12, 1, "2/30/2004", ts("2004-01-08")),  # an impossible date takes it out
        (13, 9, "1/9/2004", ts("2004-01-09")),  # unknown buyer
    ]
    lines = [
        (10, 1, "P1", 2, money("5.00"), ts("2004-01-05")),
        (10, 2, "P2", 1, money("9.00"), ts("2004-01-05")),
        (11, 1, "P1", 1, money("4.50"), ts("2004-01-05")),
        (12, 1, "P2", 3, money("9.00"), ts("2004-01-06")),
        (10, 1, "P1", 3, money("5.00"), ts("2004-01-08")),  # corrected units
        (11, 1, "p1", 1, money("4.50"), ts("2004-01-08")),  # newer version with an unknown product
        (11, 2, "P2", -1, money("9.00"), ts("2004-01-09")),
        (13, 1, "P1", 1, money("5.00"), ts("2004-01-09")),
    ]
    return raw_tables(spark, buyer=buyers, product=products, invoice=invoices, inv_line=lines)


def _deliver(raw, base, name, since, until):
    for table in ("invoice", "inv_line"):
        df = raw.get(table)
        df.filter((df.batch_ts >= since) & (df.batch_ts < until)).write.parquet(os.path.join(base, table, name))


def test_streams_match_the_batch_tables_across_a_stop(spark, raw):
    t = load_exports(raw).tables
    base = os.path.join(storage.output_root(spark), storage.new_run_id())
    folders = jobs.StreamFolders(os.path.join(base, "streams"))
    feeds = [os.path.join(base, n, "*") for n in ("invoice", "inv_line")]
    _deliver(raw, base, "late", ts("2004-01-06"), ts("2004-01-08", 23))  # the older rows arrive after these
    jobs.update_sales(spark, *feeds, t.buyer, t.product, folders)
    _deliver(raw, base, "old", ts("2004-01-01"), ts("2004-01-06"))
    _deliver(raw, base, "new", ts("2004-01-08", 23), ts("2004-02-01"))
    # A stop in the middle of an epoch: rows are in the log, but the stream didn't record them.
    part = spark.read.parquet(os.path.join(base, "inv_line", "old")).limit(2)
    changelog.append_unit(part, folders.log("inv_line"), 1)
    jobs.update_sales(spark, *feeds, t.buyer, t.product, folders)
    jobs.update_sales(spark, *feeds, t.buyer, t.product, folders)
    totals = sorted(tuple(r) for r in upserts.invoice_totals(spark, folders.sales).collect())
    assert totals == [(10, money("24.00")), (11, money("-9.00"))]
    assert totals == sorted((r.inv_number, r.invoice_total) for r in reports.invoice_amounts(t).collect())
    assert sorted(upserts.daily_sales(spark, folders.sales).collect()) == sorted(sales.daily_sales(t).collect())
    headers = jobs.stream_invoices(spark, feeds[0], t.buyer, folders)
    assert sorted(headers.collect()) == sorted(t.invoice.collect())
    assert sorted(jobs.stream_invoice_lines(spark, feeds[1], headers, t.product, folders).collect()) == sorted(t.inv_line.collect())
    run = storage.latest_run(spark, folders.base, "invoice")
    assert sorted(r.key_text for r in storage.read_table(spark, folders.base, "invoice", run, publish.QUARANTINE).collect()) == ["12", "13"]


def test_updates_open_only_touched_ranges_and_are_merged(spark, raw):
    t = load_exports(raw).tables
    base = os.path.join(storage.output_root(spark), storage.new_run_id())
    headers, lines, sums = (os.path.join(base, n) for n in ("invoices", "lines", "sums"))
    update = lambda: upserts.update_sales(spark, headers, lines, t.buyer, t.product, sums, merge_after=2)
    read = []
    for unit, day in enumerate(["2004-01-05", "2004-01-06", "2004-01-08", "2004-01-09"]):
        for log, feed in ((headers, raw.invoice), (lines, raw.inv_line)):
            changelog.append_unit(feed.filter(feed.batch_ts == ts(day)), log, unit)
        if unit == 2:
            # A newer version of invoice 10, put where only invoices from 7,000,000 on belong: nobody may read it.
            stray = spark.createDataFrame([(10, 2, "1/1/2004", ts("2004-02-01"))], raw.invoice.schema)
            stray.write.parquet(os.path.join(headers, f"{changelog.UNIT_COLUMN}=0", f"{changelog.RANGE_COLUMN}=7"))
        update()
        update()
        read.append(len(upserts.committed(spark, sums).updates))
    assert read == [1, 2, 1, 2]
    assert sorted(upserts.daily_sales(spark, sums).collect()) == sorted(sales.daily_sales(t).collect())
    assert sorted(upserts.invoice_totals(spark, sums).collect()) == sorted(reports.invoice_amounts(t).select("inv_number", "invoice_total").collect())


def test_batches_of_one_month_merge_in_several_runs(spark, raw):
    t = load_exports(raw).tables
    root = os.path.join(storage.output_root(spark), storage.new_run_id())
    apply = lambda lines, **k: merge.merge_line_batches(spark, lines, t.invoice, t.product, root, "m", **k)
    apply(raw.inv_line.filter(raw.inv_line.batch_ts < ts("2004-01-06")))
    # A write that broke off: its rows are there, but its batch isn't listed as applied.
    raw.inv_line.limit(1).write.parquet(os.path.join(root, "m", "line_batches", "lines-half"))
    apply(raw.inv_line, stop_after=1)
    final = apply(raw.inv_line)
    assert sorted(final.collect()) == sorted(t.inv_line.collect())
    assert sorted(apply(raw.inv_line).collect()) == sorted(t.inv_line.collect())
    rejected = storage.read_table(spark, root, "m", storage.latest_run(spark, root, "m"), publish.QUARANTINE)
    assert sorted(r.key_text for r in rejected.collect()) == ["11|1", "12|1", "13|1"]
