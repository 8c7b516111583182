"""The published invoices and lines as they were known at earlier times.

The feeds keep every version that arrived, so a past state needs no second load: a version was current
from its arrival to that of the next one.  One ordered pass over each feed gives these spans,
and a question about many moments joins its moments to the spans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions import amount, month_day_year
from tallybook.operators.load import load_buyers, load_exports, load_products, load_vendors
from tallybook.schema import RAW, Tables


def version_spans(feed: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Every version of a feed's rows with ``until``, the arrival of the next one (null if it is current).

    Copies within one arrival count once, and the same row stands for them as in the load.
    """
    others = [F.col(c).desc_nulls_last() for c in sorted(feed.columns) if c not in key and c != "batch_ts"]
    arrivals = Window.partitionBy(*key).orderBy("batch_ts", *others)
    spans = feed.withColumn("until", F.lead("batch_ts").over(arrivals))
    return spans.filter(F.col("until").isNull() | (F.col("until") > F.col("batch_ts")))


def _current(at: Column, since: str, until: str) -> Column:
    """Whether a version was the newest one that had arrived before ``at`` (null: today)."""
    then = (F.col(since) < at) & (F.col(until).isNull() | (F.col(until) >= at))
    return F.when(at.isNull(), F.col(until).isNull()).otherwise(then)


def sales_restatement(raw: Tables) -> DataFrame:
    """Each month's lines and amount as known when the month closed, and as known today.

    A month closes as the next one begins (UTC).  At that moment only invoices dated in the month
    matter for it, so each version of an invoice is asked about one closing time, not about all, and the work doesn't
    grow with the number of months.
    """
    buyers = load_buyers(raw.buyer).accepted.select("cus_id")
    products = load_products(raw.product, load_vendors(raw.vendor).accepted).accepted.select("prod_code")

    dated = version_spans(raw.invoice, RAW["invoice"].key).withColumn("month", F.trunc(month_day_year("inv_date"), "month"))
    valid = dated.filter("month is not null").join(buyers, "cus_id", "left_semi")
    close = F.add_months("month", 1).cast("timestamp")
    moments = F.explode(F.array(close, F.lit(None).cast("timestamp")))
    asked = valid.select("inv_number", "month", "batch_ts", "until", moments.alias("at"))
    invoices = asked.filter(_current(F.col("at"), "batch_ts", "until")).select("inv_number", "month", "at")

    lines = version_spans(raw.inv_line, RAW["inv_line"].key).filter("num_units is not null and unit_price is not null")
    lines = lines.join(products, "prod_code", "left_semi")
    known = lines.join(invoices, "inv_number").filter(_current(F.col("at"), "batch_ts", "until"))

    closing, value = F.col("at").isNotNull(), amount()
    zero = F.lit(0).cast("decimal(31,2)")
    months = known.groupBy("month").agg(
        F.count_if(closing).alias("closing_lines"),
        F.coalesce(F.sum(F.when(closing, value)), zero).alias("closing_amount"),
        F.count_if(~closing).alias("final_lines"),
        F.coalesce(F.sum(F.when(~closing, value)), zero).alias("final_amount"),
    )
    return months.withColumn("change", (F.col("final_amount") - F.col("closing_amount")).cast("decimal(32,2)"))


def purchases_before(raw: Tables, moment: dt.datetime) -> DataFrame:
    """Every published line with its invoice's buyer and date, from what had arrived before ``moment``."""
    arrived = {name: raw.get(name).filter(F.col("batch_ts") < F.lit(moment)) for name in ("invoice", "inv_line")}
    t = load_exports(raw.with_table("invoice", arrived["invoice"]).with_table("inv_line", arrived["inv_line"])).tables
    return t.inv_line.drop("batch_ts").join(t.invoice.drop("batch_ts"), "inv_number")


def changes_between(raw: Tables, earlier: dt.datetime, later: dt.datetime) -> DataFrame:
    """Purchases added, changed or removed between two moments, with their values at the later one.

    A new version with the same values is no change.
    """
    key, values = ["inv_number", "line_number"], ["cus_id", "inv_date", "prod_code", "num_units", "unit_price"]
    old, new = (
        purchases_before(raw, moment).select(*key, F.struct(*values).alias(name)) for moment, name in ((earlier, "old"), (later, "new"))
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = old.join(new, key, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(*key, change.alias("change"), "new.*")
