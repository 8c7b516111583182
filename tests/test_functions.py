import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallybook.functions import (
    blank_to_null,
    long_date,
    matches_text,
    mean_to_cent,
    money_text,
    month_day_year,
    plain_price,
    spelled_date,
    utc_date,
)


def _one(spark, value, schema, expr):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_month_day_year_accepts_padding_and_spaces(spark):
    assert _one(spark, "1/5/2004", "string", month_day_year) == dt.date(2004, 1, 5)
    assert _one(spark, "01/05/2004", "string", month_day_year) == dt.date(2004, 1, 5)
    assert _one(spark, "  12/31/2003 ", "string", month_day_year) == dt.date(2003, 12, 31)


def test_month_day_year_rejects_impossible_and_other_forms(spark):
    for bad in ["2/30/2002", "13/1/2002", "2002-01-05", "1/5/02", "", None, "1/5/2004x"]:
        assert _one(spark, bad, "string", month_day_year) is None, bad


def test_long_date_ignores_weekday_but_checks_calendar(spark):
    assert _one(spark, "Thursday, November 1, 2001", "string", long_date) == dt.date(2001, 11, 1)
    # The weekday is wrong here (1 November 2001 was a Thursday) and is ignored.
    assert _one(spark, "Monday, November 1, 2001", "string", long_date) == dt.date(2001, 11, 1)
    for bad in ["Friday, February 30, 2002", "2001-11-01", "", "November 1, 2001", "Thursday, Novembre 1, 2001", None]:
        assert _one(spark, bad, "string", long_date) is None, bad


def test_plain_price(spark):
    assert _one(spark, "$18.99", "string", plain_price) == Decimal("18.99")
    assert _one(spark, " $4.5 ", "string", plain_price) == Decimal("4.50")
    assert _one(spark, "12", "string", plain_price) == Decimal("12.00")
    for bad in ["$999999999.99", "$1.999", "$$1.00", "1,000.00", "", "abc", None]:
        assert _one(spark, bad, "string", plain_price) is None, bad


def test_money_text(spark):
    assert _one(spark, Decimal("-4.50"), "decimal(10,2)", money_text) == "$-4.50"
    assert _one(spark, Decimal("0"), "decimal(10,2)", money_text) == "$0.00"
    assert _one(spark, Decimal("1234567.10"), "decimal(31,2)", money_text) == "$1234567.10"


def test_mean_to_cent_rounds_halves_away_from_zero(spark):
    rows = [(Decimal("34.97"), 2), (Decimal("-34.97"), 2), (Decimal("100.00"), 20001), (Decimal("0"), 0)]
    df = spark.createDataFrame(rows, "total decimal(31,2), n bigint")
    got = [r[0] for r in df.select(mean_to_cent(F.col("total"), F.col("n"))).collect()]
    assert got == [Decimal("17.49"), Decimal("-17.49"), Decimal("0.00"), None]


def test_blank_to_null(spark):
    df = spark.createDataFrame([("",), ("   ",), ("NULL",), ("null",), (" A",), (None,)], "v string")
    plain = [r[0] for r in df.select(blank_to_null("v")).collect()]
    marked = [r[0] for r in df.select(blank_to_null("v", marker=True)).collect()]
    assert plain == [None, None, "NULL", "null", " A", None]
    assert marked == [None, None, None, "null", " A", None]


def test_matches_text_ignores_case_and_accents_not_spaces(spark):
    values = ["Hex key set, 9-pc., metric", "HEX KEY SET, 9-PC., MÉTRIC", "Hex key set, 9-pc., metric ", "Hex key set 9-pc. metric"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(matches_text("v", "Hex key set, 9-pc., metric")).collect()]
    assert got == [True, True, False, False]


def test_spelled_and_utc_dates(spark):
    assert _one(spark, dt.date(2001, 8, 3), "date", spelled_date) == "August 3, 2001"
    instant = dt.datetime(2004, 1, 5, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-5)))
    assert _one(spark, instant, "timestamp", utc_date) == dt.date(2004, 1, 6)
