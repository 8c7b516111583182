"""Every job with a SQL statement returns exactly what the statement returns."""

import pytest

from tallybook import queries as Q
from tallybook import sql_statements
from tests.comparison import differences
from tests.conftest import data_dir

JOBS = [n for n in sql_statements.available() if hasattr(Q, n)]

# Jobs that write tables are checked once, on the odd tables, to keep the suite short.
WRITING = {"publish_tables", "stage_purchases", "cascade_delete", "merge_line_batches", "nightly_report_run"}


@pytest.mark.parametrize("name", [n for n in JOBS if n not in WRITING])
def test_agrees_on_small_tables(spark, name):
    source = data_dir("sf0.001")
    assert differences(getattr(Q, name)(spark, source), sql_statements.statement(name), source) == {}


@pytest.mark.parametrize("name", JOBS)
def test_agrees_on_odd_tables(spark, name):
    source = data_dir("odd")
    assert differences(getattr(Q, name)(spark, source), sql_statements.statement(name), source) == {}
