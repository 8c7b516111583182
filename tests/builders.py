"""Small raw tables written out row by row for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallybook.schema import RAW, Tables

UTC = dt.timezone.utc


def ts(day: str, hour: int = 22) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, 0, tzinfo=UTC)


def money(x: str | None) -> Decimal | None:
    return None if x is None else Decimal(x)


def raw_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW[name].struct())


def raw_tables(spark: SparkSession, **rows: list[tuple]) -> Tables:
    return Tables(**{n: raw_table(spark, n, rows.get(n, [])) for n in ("buyer", "vendor", "product", "invoice", "inv_line")})


def sales_fixture(spark: SparkSession) -> Tables:
    """A small raw export covering the report corner cases.

    Names, phone numbers and products are made up for the tests.
    """
    buyers = [
        (1, "Ames", "Ann", "A", "615", "844-2573", money("0.00")),       # buys the hex key set
        (2, "Ames", "Ann", None, "615", "894-1238", money("345.86")),    # same name as 1
        (3, "Brook", "Bo", "", "713", "894-1238", money("-12.50")),      # only invoice has no lines
        (4, "Cole", "Cy", "NULL", "615", "222-1672", money("0.00")),     # no invoice at all
        (5, "Dunn", "Di", "  ", "904", "442-3381", money("216.55")),     # half-cent mean
        (6, "Evans", "Ed", "E", "615", "297-1228", money("100.01")),     # negative half-cent mean
    ]
    vendors = [
        (10, "Bryson, Inc.", "Smithson", "615", "223-3234", "TN", "Y"),
        (11, "Gomez Bros.", "Ortega", "615", "889-2546", "KY", "N"),
    ]
    products = [
        ("HK-9", "Hex key set, 9-pc., metric", "Thursday, December 31, 2001", 8, 5, "$9.95", money("0.00"), 10),
        ("HK-9B", "HEX KEY SET, 9-PC., MÉTRIC", "Friday, January 1, 2002", 20, 5, " $4.99", money("0.05"), None),
        ("HK-9C", "Hex key set, 9-pc., metric ", "Monday, January 1, 2001", 3, 5, "12.00", money("0.00"), 11),
        ("SAW", "Hand saw", "Tuesday, March 3, 1998", 2, 10, "$20.00", money("0.10"), 11),
        ("NOVEND", "Claw hammer", "Wednesday, June 6, 2001", 40, 10, "$7.50", money("0.00"), None),
    ]
    invoices = [
        (100, 1, "1/5/2004", ts("2004-01-05")),
        (101, 2, "1/6/2004", ts("2004-01-06")),
        (102, 3, "1/6/2004", ts("2004-01-06")),
        (103, 5, "2/2/2004", ts("2004-02-02")),
        (104, 6, "2/3/2004", ts("2004-02-03")),
        (105, 1, "2/4/2004", ts("2004-02-04")),
    ]
    lines = [
        (100, 1, "HK-9", 2, money("9.95"), ts("2004-01-05")),
        (100, 2, "HK-9", 1, money("9.00"), ts("2004-01-05")),     # same product twice, below list
        (100, 3, "SAW", 4, money("20.00"), ts("2004-01-05")),
        (101, 1, "SAW", 7, money("1.00"), ts("2004-01-06")),      # exactly 7 units
        (103, 1, "NOVEND", 1, money("17.48"), ts("2004-02-02")),
        (103, 2, "NOVEND", 1, money("17.49"), ts("2004-02-02")),  # mean 17.485
        (104, 1, "SAW", -1, money("17.48"), ts("2004-02-03")),
        (104, 2, "SAW", -1, money("17.49"), ts("2004-02-03")),    # mean -17.485
        (105, 1, "HK-9B", 3, money("4.99"), ts("2004-02-04")),
        (105, 2, "HK-9C", 5, money("12.00"), ts("2004-02-04")),
    ]
    return raw_tables(spark, buyer=buyers, vendor=vendors, product=products, invoice=invoices, inv_line=lines)
