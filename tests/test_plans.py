"""Physical plans: built-in expressions only, no Cartesian products, pushed filters."""

import os

import pytest

from tallybook.plans import publish, reports, sales, storage
from tallybook.sources import read_raw_exports
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def published(spark):
    root = os.path.join(storage.output_root(spark), storage.new_run_id())
    publish.publish_tables(spark, read_raw_exports(spark, data_dir("sf0.001")), root, "sales", "plans")
    return publish.read_published(spark, root, "sales")


JOBS = [(name, job, params) for name, job, params in reports.NIGHTLY_REPORTS] + [
    (name, getattr(sales, name), {})
    for name in ("daily_sales", "product_sales_summary", "vendor_sales_summary", "top_products_by_revenue", "invoice_size_histogram")
]


@pytest.mark.parametrize("name,job,params", JOBS, ids=[j[0] for j in JOBS])
def test_no_python_and_no_cartesian_product(published, name, job, params):
    plan = _plan(job(published, **params))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (name, forbidden)


def test_stocking_bound_reaches_the_scan(published):
    plan = _plan(reports.products_stocked_before(published, 2002))
    assert "PushedFilters: [IsNotNull(stocking_date), LessThan(stocking_date,2002-01-01)]" in plan


def test_product_buyer_summary_reads_lines_once(published):
    plan = _plan(reports.product_buyer_summary(published))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum("num_units" in s for s in scans) == 1


def test_lines_are_shuffled_three_times_for_invoice_totals(spark):
    from tallybook import queries as Q

    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(Q.invoice_totals(spark, data_dir("sf0.001"))).splitlines()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Exchanges above the scan of the lines: the path from the root down to it.
    scan = next(i for i, line in enumerate(plan) if "FileScan parquet" in line and "line_number" in line)
    depth, exchanges = plan[scan].index("FileScan"), 0
    for line in reversed(plan[:scan]):
        at = len(line) - len(line.lstrip(" :+-*(0123456789)"))
        if at < depth:
            depth, exchanges = at, exchanges + ("Exchange hashpartitioning" in line)
    assert exchanges == 3


def test_documents_take_their_lines_last(published):
    joins = [line for line in _plan(sales.invoice_documents(published)).splitlines() if "Join" in line]
    assert "inv_number" in joins[0] and "LeftOuter" in joins[0]
