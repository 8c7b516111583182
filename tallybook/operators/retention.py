"""The chance that a customer buys again, learned from how earlier habits went on."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.plans.storage import materialize

# Days looked back on, besides the whole history.
SPANS = (90, 180, 365)
FEATURES = ["last", "first", "days", *[f"days_{n}" for n in SPANS]]


def _habits(days: DataFrame, start: dt.date) -> DataFrame:
    """Buyers with purchases before ``start``: how long ago the first and last were, and on how many days they bought."""
    ago = F.date_diff(F.lit(start), "inv_date")
    past = days.filter(F.col("inv_date") < F.lit(start)).withColumn("ago", ago)
    measures = {"last": F.min("ago"), "first": F.max("ago"), "days": F.count("ago")}
    measures |= {f"days_{n}": F.count_if(F.col("ago") <= n) for n in SPANS}
    return past.groupBy("cus_id").agg(*[F.log1p(value).alias(name) for name, value in measures.items()])


def repeat_purchase_forecast(invoices: DataFrame, days_ahead: int = 90) -> DataFrame:
    """Chance of each buyer to purchase in the ``days_ahead`` days after the latest invoice of all.

    A logistic regression learns from the last ``days_ahead`` days how habits before them went on, and is then applied to
    today's habits.  If nobody bought before those days there is nothing to learn from, and each chance is one half.
    """
    days = materialize(invoices.select("cus_id", "inv_date").distinct(), "purchase-days")
    latest = days.agg(F.max("inv_date")).first()[0] or dt.date(1970, 1, 1)
    start = latest + dt.timedelta(days=1)
    held_out = start - dt.timedelta(days=days_ahead)

    again = days.filter(F.col("inv_date") >= F.lit(held_out)).select("cus_id").distinct().withColumn("again", F.lit(1.0))
    known = materialize(_habits(days, held_out).join(again, "cus_id", "left").fillna(0.0, ["again"]), "earlier-habits")
    today = _habits(days, start)
    if known.isEmpty():
        chance = today.withColumn("chance", F.lit(0.5))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="habits")
        model = LogisticRegression(featuresCol="habits", labelCol="again", regParam=0.001).fit(vectors.transform(known))
        chance = model.transform(vectors.transform(today)).withColumn("chance", vector_to_array("probability")[1])
    return chance.select("cus_id", F.lit(start).alias("period_start"), "chance")
