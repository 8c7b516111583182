"""Returned items matched to the purchase they undo: an as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.schema import Tables

_KEY = ("cus_id", "prod_code")


def return_matches(t: Tables) -> DataFrame:
    """Each returned line with the buyer's latest earlier purchase of the product, if there is one.

    A purchase on the day of the return counts as earlier; of several on one day the last by invoice
    and line stands.  Purchases are never paired with returns: within a month, each return takes the newest
    purchase before it in one ordered pass, and the newest one of earlier months comes from
    a table with one row a month.  So a buyer with very many purchases of one product is divided by months.
    Lines of buyers and products without any return are dropped first.
    """
    headers = t.invoice.select("inv_number", "cus_id", "inv_date")
    lines = t.inv_line.select("inv_number", "line_number", "prod_code", "num_units", "unit_price").filter("num_units <> 0")
    sold = lines.join(headers, "inv_number").withColumn("month", F.trunc("inv_date", "month"))
    returned = sold.filter("num_units < 0").select(*_KEY).distinct()
    line = F.struct("inv_date", "inv_number", "line_number", "unit_price")
    moves = sold.join(returned, list(_KEY), "left_semi").withColumn("bought", F.when(F.col("num_units") > 0, line))

    so_far = Window.partitionBy(*_KEY, "month").orderBy("inv_date", F.col("num_units") < 0, "inv_number", "line_number")
    in_month = moves.withColumn("match", F.last("bought", ignorenulls=True).over(so_far)).filter("num_units < 0")

    months = moves.groupBy(*_KEY, "month").agg(F.max("bought").alias("newest"))
    before = Window.partitionBy(*_KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(*_KEY, "month", F.last("newest", ignorenulls=True).over(before).alias("carried"))

    match = F.coalesce("match", "carried")
    return in_month.join(carried, [*_KEY, "month"]).withColumn("match", match).select(
        "inv_number",
        "line_number",
        "cus_id",
        "prod_code",
        (-F.col("num_units").cast("bigint")).alias("units_returned"),
        F.col("match.inv_number").alias("bought_inv_number"),
        F.col("match.line_number").alias("bought_line_number"),
        F.date_diff("inv_date", F.col("match.inv_date")).alias("days_since"),
        (F.col("unit_price") - F.col("match.unit_price")).cast("decimal(11,2)").alias("price_gap"),
    )
