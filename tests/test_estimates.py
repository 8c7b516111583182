"""Approximate jobs stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from tallybook import queries as Q
from tests.comparison import duckdb_rows
from tallybook.sql_statements import with_load_rules
from tests.conftest import data_dir


def _exact(sql, source):
    return dict(duckdb_rows(with_load_rules(sql), source)[1])


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_buyer_estimates(spark):
    source = data_dir("sf0.01")
    exact = _exact(
        "SELECT l.prod_code, COUNT(DISTINCT i.cus_id) FROM pub_inv_line l JOIN pub_invoice i USING (inv_number) GROUP BY 1",
        source,
    )
    est = dict(Q.approx_distinct_buyers(spark, source).collect())
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)
    exact_days = _exact(
        "SELECT i.inv_date, COUNT(DISTINCT i.cus_id) FROM pub_inv_line l JOIN pub_invoice i USING (inv_number) GROUP BY 1",
        source,
    )
    est_days = dict(Q.approx_daily_buyers(spark, source).collect())
    assert est_days.keys() == exact_days.keys()
    assert all(_within(est_days[k], exact_days[k]) for k in exact_days)


def test_quantiles_have_rank_within_one_percent(spark):
    source = data_dir("sf0.01")
    totals = sorted(
        v for (v,) in duckdb_rows(
            with_load_rules("SELECT SUM(num_units * unit_price) FROM pub_inv_line GROUP BY inv_number"), source
        )[1]
    )
    n = len(totals)
    for q, value in Q.approx_invoice_total_quantiles(spark, source).collect():
        below = sum(1 for t in totals if t < value)
        at_or_below = sum(1 for t in totals if t <= value)
        assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n


def test_top_products_cover_every_heavy_product(spark):
    source = data_dir("sf0.01")
    exact = _exact("SELECT prod_code, COUNT(*) FROM pub_inv_line GROUP BY 1", source)
    total = sum(exact.values())
    got = dict(Q.approx_top_products(spark, source).collect())
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= got.keys()
    assert all(exact[k] >= 0.005 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())


def test_demand_forecast_beats_repeating_the_last_month(spark):
    import datetime as dt

    from tallybook.operators import forecast

    t = Q.published(spark, data_dir("sf0.01"))
    full = forecast.monthly_units(t)
    last = full.agg(F.max("month")).first()[0]
    held_out = (last.replace(day=1) - dt.timedelta(days=40)).replace(day=1)
    train = t.with_table("invoice", t.invoice.filter(F.col("inv_date") < F.lit(held_out)))
    train = train.with_table("inv_line", t.inv_line.join(train.invoice.select("inv_number"), "inv_number", "left_semi"))
    predicted = forecast.demand_forecast(train)
    naive = forecast.monthly_units(train).groupBy("prod_code").agg(F.max_by("units", "month").alias("naive"))
    actual = full.filter(F.col("month") >= F.lit(held_out))
    scored = actual.join(predicted, "prod_code").join(naive, "prod_code").agg(
        F.avg(F.abs(F.col("units") - F.col("units_forecast"))).alias("model"),
        F.avg(F.abs(F.col("units") - F.col("naive"))).alias("naive"),
        F.min("units_forecast").alias("lowest"),
    ).first()
    assert scored["lowest"] >= 0
    assert scored["model"] <= scored["naive"]
