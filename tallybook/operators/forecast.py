"""Next-month unit forecasts per product from monthly history.

History is units per product and calendar month, months without lines counting 0,
from the first to the last month with published invoices.  For each product the
forecast is the mean of its last k months, with k chosen from ``ORDERS`` by a backtest
on the product's own history: at each month with ``max(ORDERS)`` months before it, the
k-month mean is scored against the next ``HORIZON`` months, and the k with the smallest
mean absolute error wins (k = 1 repeats the last month).  All of it is window
functions over a product's monthly series, whose length is the number of months, not
the number of lines, so even the busiest product is one short series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.schema import Tables

ORDERS = (1, 2, 3, 6, 12)
HORIZON = 3


def monthly_units(t: Tables) -> DataFrame:
    """Dense monthly unit series: one row per sold product and month of the invoicing span."""
    span = t.invoice.agg(
        F.trunc(F.min("inv_date"), "month").alias("first"), F.trunc(F.max("inv_date"), "month").alias("last")
    )
    months = F.sequence(span.select("first").scalar(), span.select("last").scalar(), F.expr("INTERVAL 1 MONTH"))
    per_invoice = t.inv_line.groupBy("inv_number", "prod_code").agg(F.sum("num_units").alias("units"))
    sold = (
        per_invoice.join(t.invoice.select("inv_number", "inv_date"), "inv_number")
        .groupBy("prod_code", F.trunc("inv_date", "month").alias("month"))
        .agg(F.sum("units").alias("units"))
    )
    grid = sold.select("prod_code").distinct().select("prod_code", F.explode(months).alias("month"))
    return grid.join(sold, ["prod_code", "month"], "left").select(
        "prod_code", "month", F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("units")
    )


def _least_index(values: list[Column]) -> Column:
    """Position (0-based) of the smallest value; the first one wins ties."""
    best = F.least(*values)
    out = F.lit(len(values) - 1)
    for i in reversed(range(len(values))):
        out = F.when(values[i] == best, F.lit(i)).otherwise(out)
    return out


def demand_forecast(t: Tables) -> DataFrame:
    """Forecast of next month's units for every sold product (non-negative)."""
    series = monthly_units(t)
    w = Window.partitionBy("prod_code").orderBy("month")
    indexed = series.withColumn("idx", F.row_number().over(w) - 1).withColumn(
        "last_idx", F.max("idx").over(Window.partitionBy("prod_code"))
    )
    ordered = Window.partitionBy("prod_code").orderBy("idx")
    cols = {}
    for k in ORDERS:
        past = F.avg("units").over(ordered.rowsBetween(-k, -1))
        errors = [F.abs(F.lead("units", h).over(ordered) - past) for h in range(HORIZON)]
        cols[f"err_{k}"] = sum(errors[1:], errors[0]) / F.lit(HORIZON)
        cols[f"mean_{k}"] = F.avg("units").over(ordered.rowsBetween(-(k - 1), 0))
    scored = indexed.withColumns(cols)
    origin = (F.col("idx") >= F.lit(max(ORDERS))) & (F.col("idx") + F.lit(HORIZON - 1) <= F.col("last_idx"))
    per_product = scored.groupBy("prod_code").agg(
        *[F.avg(F.when(origin, F.col(f"err_{k}"))).alias(f"err_{k}") for k in ORDERS],
        *[F.max_by(F.col(f"mean_{k}"), F.col("idx")).alias(f"mean_{k}") for k in ORDERS],
        F.max("month").alias("last_month"),
    )
    errs = [F.coalesce(F.col(f"err_{k}"), F.lit(float("inf"))) for k in ORDERS]
    choice = _least_index(errs)
    forecast = F.lit(None).cast("double")
    for i, k in enumerate(ORDERS):
        forecast = F.when(choice == F.lit(i), F.col(f"mean_{k}")).otherwise(forecast)
    # Without enough history for a backtest, the longest available mean is used.
    forecast = F.coalesce(F.when(F.least(*errs) < F.lit(float("inf")), forecast), F.col(f"mean_{max(ORDERS)}"))
    return per_product.select(
        "prod_code",
        F.add_months("last_month", 1).alias("month"),
        F.greatest(forecast, F.lit(0.0)).alias("units_forecast"),
    )
