"""Jobs started from the command line, over text exports and arriving files."""

import pytest

from tallybook import queries
from tallybook.__main__ import main
from tallybook.operators.load import load_exports
from tallybook.plans import sales
from tallybook.sources import write_delimited_export
from tests.builders import sales_fixture


@pytest.fixture(scope="module")
def text_exports(spark, tmp_path_factory):
    """The exports as text files; invoices and lines come without their time of arrival."""
    folder = tmp_path_factory.mktemp("exports")
    for name, df in sales_fixture(spark).items():
        write_delimited_export(df.drop("batch_ts"), str(folder / f"{name}.csv"))
    return str(folder)


def _result(spark, tmp_path, *args):
    out = str(tmp_path / "out")
    main([*args, "--out", out])
    return spark.read.parquet(out).collect()


def test_text_exports_are_published(spark, text_exports, tmp_path):
    counts = {r["table_name"]: (r["accepted"], r["rejected"]) for r in _result(spark, tmp_path, "publish_tables", text_exports)}
    assert counts == {"buyer": (6, 0), "vendor": (2, 0), "product": (5, 0), "invoice": (6, 0), "inv_line": (10, 0)}


def test_a_job_refuses_what_it_does_not_ask_for(text_exports):
    with pytest.raises(SystemExit):
        main(["invoice_totals", text_exports, "--year", "2001"])


def test_arriving_files_update_daily_sales(spark, tmp_path):
    raw, folder = sales_fixture(spark), tmp_path / "feeds"
    for name in ("buyer", "vendor", "product"):
        raw.get(name).write.parquet(str(folder / f"{name}.parquet"))
    for late in (False, True):
        for name in ("invoice", "inv_line"):
            part = raw.get(name).filter(f"(inv_number >= 103) = {late}")
            part.write.mode("append").parquet(str(folder / f"{name}_feed"))
        got = queries.stream_sales(spark, str(folder))
    expected = sales.daily_sales(load_exports(raw).tables)
    assert sorted(got.select(expected.columns).collect()) == sorted(expected.collect())
